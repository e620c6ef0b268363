"""Stockout-adjusted demand and replenishment orders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shelfcast.columns import SERIES_KEYS, WEEK_KEYS
from shelfcast.functions.dates import WEEKS_PER_QUARTER
from shelfcast.operators.grid import WeekGrid
from shelfcast.operators.series import WeeklySeries
from shelfcast.operators.tasks import by_series
from shelfcast.sources.small_tables import broadcast_if_small, lookup_bytes
from shelfcast.sources.workspace import materialize

ADJUSTED_UNITS = "adjusted_units"

# Added to the numerator and denominator of a SKU's weekly factor, shrinking it towards 1 when
# data is sparse.
_PRIOR_UNITS = 10
# Leading sort key for series, since comparing one integer is much faster than two strings.
_SERIES_HASH = "_series_hash"


def adjust_for_stockouts(
    sales: DataFrame,
    stock: DataFrame,
    grid: WeekGrid,
    tasks: int | None = None,
    first_week: int = 0,
) -> DataFrame:
    """Return zero-filled weekly sales with ``on_hand``, ``out_of_stock`` and ``adjusted_units``.

    A week is out of stock if nothing sold and its minimum stock count is at most 0. Its demand is
    imputed as the series' baseline (the mean over earlier weeks with sales or stock) times the
    SKU's ratio of actual to baseline units that week, across the stores where it was available.
    Later weeks never affect a row.

    Weeks before ``first_week`` contribute to the baselines but are not returned.
    """
    units = col("units")
    on_hand = col("on_hand")
    baseline = col("base")
    # Union sales with stock counts so that zero-filling happens after the last shuffle and sort.
    reported_df = (
        sales.select(*WEEK_KEYS, "units")
        .unionByName(stock.select(*WEEK_KEYS, "on_hand").dropna(), True)
        .dropna(subset=SERIES_KEYS)
        .withColumn(_SERIES_HASH, xxhash64(*SERIES_KEYS))
        .transform(by_series, tasks)
        .groupBy(_SERIES_HASH, *WEEK_KEYS)
        .agg(F.sum(units).alias("units"), F.min(on_hand).alias("on_hand"))
    )
    keys = (_SERIES_HASH, *SERIES_KEYS)
    series_window = Window.partitionBy(*keys).orderBy("date")
    prior_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_available = (units > 0) | (on_hand > 0)
    mean_units = avg(
        when(is_available & grid.holds(col("date")), coalesce(units, lit(0)))
    )
    sparse_df = reported_df.withColumns(
        {
            "base": mean_units.over(prior_window),
            "sales": F.count(units).over(full_window),
        }
    )
    series = WeeklySeries.of(
        sparse_df, grid, keys, {"units": 0, "on_hand": None, "base": None}
    )

    output_filter = (col("sales") > 0) & (col("date") >= grid.date_of(first_week))
    dense_df = materialize(
        series.dense().filter(output_filter).drop("sales", _SERIES_HASH)
    )
    factor = (F.sum(units) + _PRIOR_UNITS) / (F.sum(baseline) + _PRIOR_UNITS)
    factors_df = materialize(
        dense_df.filter(is_available & baseline.isNotNull())
        .groupBy("sku", "date")
        .agg(factor.alias("factor"))
    )
    factors_df = broadcast_if_small(
        factors_df, factors_df.agg(lookup_bytes("sku")).first()[0] or 0
    )

    is_out_of_stock = coalesce((units == 0) & (on_hand <= 0), lit(False))
    imputed_units = when(is_out_of_stock, baseline * coalesce("factor", lit(1.0)))
    return dense_df.join(factors_df, ["sku", "date"], "left").select(
        *WEEK_KEYS,
        units,
        on_hand,
        is_out_of_stock.alias("out_of_stock"),
        coalesce(imputed_units, units.cast("double")).alias(ADJUSTED_UNITS),
    )


def compute_replenishment_orders(
    adjusted_df: DataFrame, grid: WeekGrid, weeks_of_cover: float, service_level: float
) -> DataFrame:
    """Compute the order quantity that brings each series' latest stock up to ``target_stock``.

    The target covers ``weeks_of_cover`` weeks of Poisson demand, at the last quarter's mean
    adjusted units, with probability ``service_level``. The quantity is null if the last week has
    no stock count.
    """
    if weeks_of_cover <= 0 or not 0 < service_level < 1:
        raise ValueError(
            "weeks_of_cover must be above 0, and service_level between 0 and 1"
        )
    latest_on_hand = _clip_at_zero(F.max(when(col("date") == grid.end, col("on_hand"))))
    target_stock = poisson_quantile(
        col("weekly_forecast") * weeks_of_cover, service_level
    )
    return (
        adjusted_df.filter(
            col("date") > grid.date_of(grid.last_week - WEEKS_PER_QUARTER)
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            avg(ADJUSTED_UNITS).alias("weekly_forecast"),
            latest_on_hand.alias("on_hand"),
        )
        .select(
            *SERIES_KEYS,
            lit(grid.date_of(grid.weeks)).alias("order_date"),
            "weekly_forecast",
            target_stock.alias("target_stock"),
            "on_hand",
        )
        .withColumn("order_units", _clip_at_zero(col("target_stock") - col("on_hand")))
    )


def poisson_quantile(mean: Column, probability: float) -> Column:
    """Return the smallest integer at which the Poisson CDF is at least ``probability``.

    Sums only the terms within about ten standard deviations of the mean, scaled relative to the
    first term. The usual starting point, P(X = 0), underflows for large means.
    """
    margin = 10 * sqrt(mean) + 20
    min_count = greatest(floor(mean - margin), lit(0))
    counts = sequence(min_count, ceil(mean + margin))

    def build_state(weight: Column, total: Column, quantile: Column) -> Column:
        return struct(
            weight.alias("weight"), total.alias("total"), quantile.alias("short")
        )

    def accumulate_cdf(threshold: Column, finish: Callable[[Column], Column]) -> Column:
        def add_term(acc: Column, count: Column) -> Column:
            total = acc["total"] + acc["weight"]
            quantile = acc["short"] + (total < threshold).cast("int")
            return build_state(acc["weight"] * mean / (count + 1), total, quantile)

        return aggregate(
            counts, build_state(lit(1.0), lit(0.0), min_count), add_term, finish
        )

    return accumulate_cdf(
        lit(0.0),
        lambda first_pass: accumulate_cdf(
            first_pass["total"] * probability, lambda acc: acc["short"]
        ),
    )


def _clip_at_zero(number: Column) -> Column:
    return when(number < 0, 0).otherwise(number)
