"""Tests that predictions, the largest table in most jobs, are written without unused columns."""

from shelfcast.columns import FORECAST_COLUMNS
from shelfcast.config import ModelConfig
from shelfcast.models.linear import LeastSquares
from shelfcast.plans import modelling
from tests.test_merged_rows import sales

STUMP_CONFIG = ModelConfig("lgbm", {"max_depth": 1, "n_estimators": 1})


def read_stored_columns(df):
    return tuple(df.sparkSession.read.parquet(*df.inputFiles()).columns)


def test_forecast_writes_only_returned_columns(spark, messy_dir):
    forecast_df = modelling.train_and_forecast(spark, messy_dir, STUMP_CONFIG)
    assert read_stored_columns(forecast_df) == FORECAST_COLUMNS


def test_saved_model_scoring_writes_only_returned_columns(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(modelling, "STANDARD_MODEL", ModelConfig(LeastSquares))
    scored_df = modelling.score_saved_model(spark, messy_dir)
    expected = (*FORECAST_COLUMNS, "original_prediction")
    assert read_stored_columns(scored_df) == tuple(scored_df.columns) == expected
