"""Tests that compare job output on small datasets with hand-calculated values.

In the four-week corner shop dataset, store 10 sells 2, 0, 1, 0 units of SKU 1 and 0, 0, 0, 1 of
SKU 2, and store 20 sells 0, 1, 0, 0 of SKU 3.
"""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pytest import approx

from shelfcast.config import ModelConfig
from shelfcast.forecasting.reconciliation import reconcile
from shelfcast.forecasting.stock import poisson_quantile
from shelfcast.models.linear import LeastSquares
from shelfcast.plans import analysis, forecasts, modelling
from shelfcast.sources.small_tables import create_small_table
from tests.samples import (
    SMALL_DATASET,
    FIRST_MONDAY,
    NAN,
    calendar_days,
    week,
    write_tables,
)


def write_sales_dataset(data_dir, sales, feed=(), stock=()):
    """Write a dataset from (sku, store, week, units) sales tuples, each with an optional discount."""

    def generate_lines(records):
        for sku, store, week_index, units, *discount in records:
            yield from [
                ("1", str(week_index), sku, "nan", (*discount, NAN)[0], store)
            ] * units

    tables = {
        "calendar_days": calendar_days(FIRST_MONDAY, 125),
        "transaction_lines": list(generate_lines(sales)),
        "transaction_feed": [
            (line_id, datetime(2021, 1, 1), *row)
            for line_id, row in enumerate(generate_lines(feed))
        ],
        "weekly_stock": [
            (sku, store, str(week_index), quantity)
            for sku, store, week_index, quantity in stock
        ],
    }
    return write_tables(data_dir, SMALL_DATASET | tables)


def rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()))


def test_holiday_uplift_counts_only_active_weeks(spark, corner_shop_dir):
    assert rows(analysis.holiday_uplift(spark, corner_shop_dir)) == [
        ("1", 2, 0.5, 2.0, 0.25)
    ]


def test_sku_store_factors_estimate_demand_for_new_listings(spark, tmp_path):
    sales = [
        ("1", "10", 0, 2),
        ("1", "20", 1, 6),
        ("2", "10", 1, 4),
        ("2", "20", 0, 12),
    ]
    feed = [("3", "20", 5, 1), ("3", "20", 3, 1), ("9", "10", 4, 1), ("1", "10", 2, 1)]
    assert rows(
        forecasts.sku_store_factors(
            spark, write_sales_dataset(tmp_path / "full", sales)
        )
    ) == [
        ("sku", "1", 2, 2.0),
        ("sku", "2", 2, 4.0),
        ("store", "10", 2, 0.5),
        ("store", "20", 2, 1.5),
    ]
    # Store 20 sells three times as much as store 10, where SKU 3 sells one unit a week.
    missing_pair_dir = write_sales_dataset(
        tmp_path / "gap", [*sales, ("3", "10", 0, 2)], feed
    )
    assert rows(forecasts.new_listing_estimates(spark, missing_pair_dir)) == [
        ("3", "20", week(3), approx(3, rel=1e-4)),
        ("9", "10", week(4), None),
    ]


def test_price_elasticity_compares_weeks_within_each_store(spark, tmp_path):
    elastic_sales = [
        ("1", "10", 0, 1),
        ("1", "10", 1, 4, 0.5),
        ("1", "10", 2, 16, 0.75),
    ]
    other_sales = [
        ("1", "20", 0, 30),
        ("1", "20", 1, 2, 1.0),
        ("2", "10", 0, 1),
        ("2", "20", 0, 3, 0.5),
    ]
    assert rows(
        analysis.price_elasticity(
            spark, write_sales_dataset(tmp_path, elastic_sales + other_sales)
        )
    ) == [
        ("1", 4, 2, approx(-2)),
        ("2", 2, 2, None),
    ]


def test_top_down_forecast_allocates_prior_year_total_by_recent_shares(spark, tmp_path):
    sales = [
        ("1", "10", 0, 50),
        ("1", "10", 1, 3),
        ("2", "10", 1, 1),
        ("2", "10", 52, 8),
    ]
    forecast_df = forecasts.top_down_forecast(
        spark, write_sales_dataset(tmp_path, sales)
    ).filter("forecast > 0")
    assert rows(
        forecast_df, "sku", "date", "group_forecast", "member_share", "forecast"
    ) == [
        ("1", week(53), 4, 0.25, 1.0),
        ("2", week(53), 4, 0.75, 3.0),
    ]


def test_series_exactly_at_threshold_are_intermittent_or_erratic(spark, tmp_path):
    """Sales in 25 of 33 weeks give an average demand interval of 1.32; sizes 3 and 17 give a squared CV of 0.49."""
    units_by_sku = {
        "a": [1] * 25,
        "b": [1] * 26,
        "c": [3, 17] * 13,
        "d": [4, 17] * 13,
        "e": [3, 17],
    }
    units_by_sku["f"] = [1] * 33
    sales = [
        (sku, "10", *sale)
        for sku, units in units_by_sku.items()
        for sale in enumerate(units)
    ]
    patterns_df = analysis.series_intermittency(
        spark, write_sales_dataset(tmp_path, sales)
    )
    assert [pattern for _, pattern in rows(patterns_df, "sku", "demand_pattern")] == (
        "intermittent smooth erratic smooth lumpy smooth".split()
    )


def test_stockout_imputes_expected_demand_and_increases_order(spark, tmp_path):
    """Store 10 has a baseline of 3. Store 20 sells 8 against a baseline of 2, giving a factor of 18 / 12."""
    sales = [("1", "10", 0, 6, 0.1), ("1", "20", 0, 2), ("1", "20", 2, 8)]
    stock = [
        ("1", "10", 1, 4),
        ("1", "10", 2, 5),
        ("1", "10", 2, -1),
        ("2", "10", 2, 0),
    ]
    data_dir = write_sales_dataset(tmp_path, sales, stock=stock)

    adjusted_df = forecasts.stockout_adjusted_demand(spark, data_dir)
    assert adjusted_df.count() == 6
    imputed_df = adjusted_df.filter("adjusted_units != units")
    assert rows(imputed_df) == [("1", "10", week(2), 0, -1, True, 4.5)]
    assert rows(forecasts.replenishment_orders(spark, data_dir)) == [
        ("1", "10", week(3), 3.5, 12, 0, 12),
        ("1", "20", week(3), approx(10 / 3), 11, None, None),
    ]
    config = ModelConfig(
        LeastSquares, target="adjusted_units", inference=ModelConfig().train
    )
    (total,) = (
        modelling.train_and_forecast(spark, data_dir, config)
        .agg(F.sum("prediction"))
        .first()
    )
    assert total == approx(6 + 4.5 + 2 + 8)


@pytest.mark.parametrize("mean", [0.05, 0.06, 1.0, 999.5, 20_000.0])
def test_poisson_quantile_handles_small_and_large_means(spark, mean):
    (quantile,) = spark.range(1).select(poisson_quantile(lit(mean), 0.95)).first()
    probabilities = [
        math.exp(n * math.log(mean) - mean - math.lgamma(n + 1))
        for n in range(quantile + 1)
    ]
    assert sum(probabilities[:-1]) < 0.95 <= sum(probabilities)


def test_reconcile_weights_adjustments_by_error_and_keeps_forecasts_non_negative(spark):
    schema = "market string, name string, forecast double, sse double"
    groups = [("up", "A", 10.0, 2.0), (None, "B", 3.0, 1.0), ("fixed", "C", 2.0, 0.0)]
    members = [
        ("up", "a1", 1.0, 1.0),
        ("up", "a2", 3.0, 3.0),
        ("fixed", "c1", 2.0, 0.0),
    ]
    members += [(None, "b1", 1.0, 8.0), (None, "b2", 2.0, 1.0), (None, "b3", 8.0, 1.0)]
    members += [(None, "b4", 1.0, 0.0)]
    forecast_dfs = (
        create_small_table(spark, records, schema) for records in (groups, members)
    )
    assert dict(
        rows(reconcile(*forecast_dfs, ["market"]), "name", "forecast")
    ) == approx(
        {
            "A": 8,
            "a1": 2,
            "a2": 6,
            "B": 6,
            "b1": 0,
            "b2": 0,
            "b3": 5,
            "b4": 1,
            "C": 2,
            "c1": 2,
        }
    )
