"""Baseline forecasts for benchmarking models. Each needs only a few aggregates per series."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    try_element_at,
    when,
)

from shelfcast.functions.dates import WEEKS_PER_QUARTER, WEEKS_PER_YEAR
from shelfcast.operators.grid import WEEK, GridSales, mean_units_up_to, units_in
from shelfcast.operators.series import WeeklySeries

MOVING_AVERAGE_WEEKS = 8


def forecast_seasonal_naive(
    sales: GridSales, horizon: int = WEEKS_PER_QUARTER
) -> DataFrame:
    """Forecast each future week as the units sold 52 weeks earlier, or 0 if unavailable."""
    grid = sales.grid
    prior_year_weeks = [grid.weeks + step - WEEKS_PER_YEAR for step in range(horizon)]
    steps_df = sales.per_series(last_year=units_in(prior_year_weeks)).select(
        *sales.keys, posexplode("last_year").alias("step", "forecast")
    )
    return steps_df.select(
        *sales.keys,
        grid.dates_of(col("step") + grid.weeks).alias("date"),
        (col("step") + 1).alias("horizon"),
        "forecast",
    )


def forecast_moving_average(
    sales: GridSales,
    origin_weeks: Iterable[int],
    horizon: int = 4,
    weeks: int = MOVING_AVERAGE_WEEKS,
) -> DataFrame:
    """Forecast the weeks after each origin as its trailing mean; skip origins with no history."""
    return (
        sales.per_series(starts=_aggregate_trailing_means(origin_weeks, weeks))
        .transform(_explode_forecast_weeks, horizon)
        .select(
            *sales.keys,
            sales.grid.dates_of(col("week")).alias("date"),
            sales.grid.dates_of(col("origin")).alias("origin_date"),
            col("mean").alias("forecast"),
        )
    )


def backtest_baselines(
    sales: WeeklySeries, num_origins: int = 4, horizon: int = WEEKS_PER_QUARTER
) -> DataFrame:
    """Run a rolling-origin backtest of the naive, moving-average and seasonal naive baselines."""
    grid = sales.grid
    origin_weeks = [
        grid.last_week - horizon * fold for fold in range(1, num_origins + 1)
    ]
    sales_entry = when(col(WEEK).isNotNull(), struct(WEEK, "units"))
    test_df = sales.per_series(
        sold=map_from_entries(collect_list(sales_entry)),
        starts=_aggregate_trailing_means(origin_weeks, MOVING_AVERAGE_WEEKS),
    ).transform(_explode_forecast_weeks, horizon)

    def get_units(week: Column) -> Column:
        return coalesce(try_element_at("sold", week), lit(0)).cast("double")

    baselines = {
        "last": get_units(col("origin")),
        f"mean_{MOVING_AVERAGE_WEEKS}": col("mean"),
        "seasonal": get_units(col("week") - WEEKS_PER_YEAR),
    }
    errors_df = test_df.select(
        grid.dates_of(col("origin")).alias("origin_date"),
        *(
            (get_units(col("week")) - forecast).alias(name)
            for name, forecast in baselines.items()
        ),
    )
    error = col("error")
    return (
        errors_df.unpivot("origin_date", list(baselines), "method", "error")
        .groupBy("origin_date", "method")
        .agg(
            count("*").alias("test_rows"),
            avg(error * error).alias("mse"),
            avg(F.abs(error)).alias("mae"),
        )
    )


def _aggregate_trailing_means(origin_weeks: Iterable[int], weeks: int) -> Column:
    """Aggregate to an array of (origin, mean) structs with each origin's trailing mean units."""
    return array(
        *(
            struct(
                lit(origin).alias("origin"),
                mean_units_up_to(origin, weeks).alias("mean"),
            )
            for origin in sorted(set(origin_weeks))
        )
    )


def _explode_forecast_weeks(series: DataFrame, horizon: int) -> DataFrame:
    """Explode ``starts`` into one (``origin``, ``mean``, ``week``) row per origin and step."""
    origin = col("origin")
    return (
        series.select("*", inline("starts"))
        .filter(origin >= 0)
        .withColumn("week", explode(sequence(origin + 1, origin + horizon)))
    )
