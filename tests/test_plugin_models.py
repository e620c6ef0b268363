"""Tests for using models other than the built-in trees through the common training API."""

from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import avg, col, lit

from shelfcast.config import ModelColumns, ModelConfig
from shelfcast.models import FittedModel, Regressor
from shelfcast.models.base import NoTrainRowsError
from shelfcast.models.intervals import IntervalRegressor
from shelfcast.models.linear import LeastSquares
from shelfcast.models.per_group import PerGroupRegressor
from shelfcast.models.training import fit_and_score, build_regressor
from shelfcast.operators.selection import Split
from shelfcast.sources.small_tables import create_small_table
from tests.comparison import row_multiset
from tests.samples import week

SINGLE_PREDICTOR_COLUMNS = ModelColumns((), ("x",), "units")


class ScaledMeanRegressor(Regressor):
    def __init__(self, scale=1.0):
        self.params = {"scale": scale}

    def fit(self, train_df, columns):
        return ConstantModel(
            train_df.agg(avg(columns.target)).first()[0] * self.params["scale"]
        )


@dataclass
class ConstantModel(FittedModel):
    value: float

    def predict(self, df):
        return df.withColumn("prediction", lit(self.value))


def assert_save_load_round_trip(spark, model, df, model_dir):
    model.save(spark, model_dir)
    assert row_multiset(FittedModel.load(spark, model_dir).predict(df)) == row_multiset(
        model.predict(df)
    )


def test_custom_model_receives_configured_parameters(spark):
    df = create_small_table(spark, [(0.0, 1), (0.0, 3)], "x double, units bigint")
    forecast = fit_and_score(
        Split(df, df, SINGLE_PREDICTOR_COLUMNS),
        ModelConfig(ScaledMeanRegressor, {"scale": 2}),
    )
    assert (forecast.model, forecast.mse) == (ConstantModel(4.0), 5.0)


def test_invalid_model_configs_are_rejected(spark):
    with pytest.raises(ValueError, match="not a model name"):
        build_regressor(ModelConfig(object()))
    with pytest.raises(ValueError, match="not an instance"):
        build_regressor(ModelConfig(ScaledMeanRegressor(), {"scale": 2}))
    with pytest.raises(ValueError, match="Unknown model parameters"):
        build_regressor(ModelConfig(LinearRegression(), {"depth": 2}))


def test_least_squares_skips_constant_and_collinear_predictors(spark):
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=(2, 300))
    y = 1 + 2 * a - b + rng.normal(size=300)
    rows = np.column_stack([np.full(300, 0.1), a, 3 * a + 7, b, y]).tolist()
    df = create_small_table(
        spark, rows, "fixed double, a double, echo double, b double, units double"
    )

    model = LeastSquares().fit(
        df, ModelColumns((), ("fixed", "a", "echo", "b"), "units")
    )

    intercept, slope_a, slope_b = np.linalg.lstsq(
        np.column_stack([np.ones(300), a, b]), y
    )[0]
    assert model.intercept == pytest.approx(intercept)
    assert model.slopes == pytest.approx(
        {"fixed": 0, "a": slope_a, "echo": 0, "b": slope_b}
    )


def test_mllib_estimator_uses_one_hot_features(spark, tmp_path):
    effects = {"tea": 1.0, "jam": 4.0, None: 0.0}
    rows = [
        (sku, x, effect + 2 * x)
        for sku, effect in effects.items()
        for x in (0.0, 1.0, 3.0)
    ]
    train_df = create_small_table(spark, rows, "sku string, x double, units double")
    test_df = create_small_table(
        spark, [("new", 2.0, 4.0), ("jam", 5.0, 14.0)], train_df.schema.toDDL()
    )
    split = Split(train_df, test_df, ModelColumns(("sku",), ("x",), "units"))

    forecast = fit_and_score(
        split, ModelConfig(LinearRegression(), {"solver": "normal"})
    )

    assert forecast.mse == pytest.approx(0, abs=1e-12)
    assert_save_load_round_trip(spark, forecast.model, test_df, tmp_path)


def test_fit_raises_on_empty_training_set(spark):
    empty_df = create_small_table(spark, [], "x double, units bigint")
    for model in (LeastSquares, LinearRegression()):
        with pytest.raises(NoTrainRowsError):
            build_regressor(ModelConfig(model)).fit(empty_df, SINGLE_PREDICTOR_COLUMNS)


def test_each_group_is_scored_by_its_own_model(spark, tmp_path):
    schema = "dept string, x double, units bigint"
    train_rows = [("a", 0.0, 0), ("a", 1.0, 1), (None, 0.0, 10), (None, 1.0, 5)]
    test_df = create_small_table(
        spark, [(dept, 2.0, 0) for dept in ("a", "a", None, "new")], schema
    )

    model = PerGroupRegressor(LeastSquares(), "dept").fit(
        create_small_table(spark, train_rows, schema), SINGLE_PREDICTOR_COLUMNS
    )

    predictions = row_multiset(model.predict(test_df), "dept", "prediction")
    assert predictions == {("a", 2.0): 2, (None, 0.0): 1, ("new", None): 1}
    assert_save_load_round_trip(spark, model, test_df, tmp_path)


def test_intervals_cover_held_out_weeks_and_widen_with_demand(spark, tmp_path):
    rng = np.random.default_rng(0)
    rows = [
        (week(week_index), rate, int(rng.poisson(rate)))
        for week_index in range(30)
        for rate in [0.2, 5.0, 40.0] * 150
    ]
    df = create_small_table(spark, rows, "date date, x double, units bigint")
    holdout_df = df.where(col("date") >= week(20))

    model = IntervalRegressor(LeastSquares()).fit(
        df.where(col("date") < week(20)), SINGLE_PREDICTOR_COLUMNS
    )

    scored = model.predict(holdout_df).toPandas()
    assert scored.prediction.between(scored.lower_bound, scored.upper_bound).all()
    covered = scored.units.between(scored.lower_bound, scored.upper_bound)
    assert covered.groupby(scored.x).mean().between(0.86, 0.99).all()
    low_rate_width, mid_rate_width, high_rate_width = (
        (scored.upper_bound - scored.lower_bound).groupby(scored.x).mean()
    )
    assert (
        low_rate_width <= 1 and 5 <= mid_rate_width <= 8 and 17 <= high_rate_width <= 24
    )
    assert_save_load_round_trip(spark, model, holdout_df, tmp_path)


def test_intervals_can_be_fitted_on_single_week(spark):
    df = create_small_table(
        spark, [(week(0), 1.0, 2)], "date date, x double, units bigint"
    )
    scored_df = (
        IntervalRegressor(LeastSquares()).fit(df, SINGLE_PREDICTOR_COLUMNS).predict(df)
    )
    assert row_multiset(scored_df, "lower_bound", "prediction", "upper_bound") == {
        (2, 2, 2): 1
    }
