"""Tests that models and diagnostics avoid unnecessary scans of the training data."""

from dataclasses import replace
from datetime import date

from pyspark.sql.functions import col, expr, raise_error, when

from shelfcast.config import ModelColumns
from shelfcast.models import diagnostics
from shelfcast.models.base import Regressor
from shelfcast.models.intervals import IntervalRegressor
from shelfcast.models.linear import LeastSquares, LinearModel
from shelfcast.models.per_group import PerGroupRegressor
from shelfcast.operators.grid import WeekGrid
from tests.test_merged_rows import COLUMNS, STUMP, sales, with_read_counter


def count_distinct_values(train_df, columns, settings):
    importance_df = diagnostics.compute_predictor_importance(
        train_df, columns, settings
    )
    return dict(importance_df.select("predictor", "distinct_values").collect())


def test_predictor_importance_and_distinct_counts_use_single_scan(spark):
    train_df, read_counter = with_read_counter(sales(spark, 300, 7))
    assert count_distinct_values(train_df, COLUMNS, STUMP.settings) == {
        "store": 7,
        "season": 2,
        "price": 2,
    }
    assert read_counter.value == 300


def test_distinct_counts_exclude_missing_value_sentinel(spark):
    columns = ModelColumns(("store",), ("season",), "units")
    settings = replace(STUMP.settings, missing_value=-1)
    assert count_distinct_values(sales(spark, 300, 7), columns, settings) == {
        "store": 7,
        "season": 2,
    }


def test_interval_regressor_with_known_grid_scans_only_to_fit_and_calibrate(spark):
    history_grid = WeekGrid(date(2020, 1, 6), 15)
    start_date = date(2020, 1, 7)
    end_date = date(2020, 3, 20)
    sales_df = sales(spark, 300, 7).withColumn(
        "date", history_grid.dates_of(expr("int(units % 15)"))
    )
    sales_df = sales_df.filter(col("date").between(start_date, end_date))
    train_df, read_counter = with_read_counter(sales_df)

    model = IntervalRegressor(
        LeastSquares(), grid=history_grid.between(start_date, end_date)
    ).fit(train_df, COLUMNS)

    assert read_counter.value == 2 * sales_df.count()
    assert history_grid.between(start_date, end_date) == WeekGrid.spanning(sales_df)
    assert (
        model.bounds == IntervalRegressor(LeastSquares()).fit(sales_df, COLUMNS).bounds
    )


class ConstantRegressor(Regressor):
    def fit(self, train_df, columns):
        return LinearModel(1.0, {})


def test_listed_groups_are_found_without_full_training_scan(spark):
    fail_on_last_row = when(col("units") < 299, col("season")).otherwise(
        raise_error("last row")
    )
    train_df = sales(spark, 300, 7).withColumn("season", fail_on_last_row)
    model = PerGroupRegressor(
        ConstantRegressor(), "season", listed_in=sales(spark, 3, 7)
    ).fit(train_df, COLUMNS)
    assert set(model.models) == {None, "1", "2"}


def test_listed_group_without_training_rows_has_no_model(spark):
    sales_df = sales(spark, 3, 7)
    model = PerGroupRegressor(ConstantRegressor(), "season", listed_in=sales_df).fit(
        sales_df.filter("units < 2"), COLUMNS
    )
    predictions_df = model.predict(sales_df).select("season", "prediction")
    assert dict(predictions_df.collect()) == {None: 1.0, 1: 1.0, 2: None}
