"""Per-series exponential smoothing, computed only from the weeks with sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from shelfcast.operators.grid import WEEK, units_between
from shelfcast.operators.series import WeeklySeries

SMOOTHING_ALPHAS = (0.05, 0.1, 0.2, 0.3, 0.5)

# SSE values within this factor of the minimum are treated as tied; the smallest alpha is chosen.
_TIE_TOLERANCE_FACTOR = 1.000000001


def fit_exponential_smoothing(
    sales: WeeklySeries, alphas: Sequence[float] = SMOOTHING_ALPHAS
) -> DataFrame:
    """Return each series' best ``alpha`` by one-step-ahead error, its ``sse`` and final level.

    The level is initialized to the first week's units and updated by ``alpha`` times each error.
    Each series' sales weeks are collected into one array, whose size is bounded by the calendar.
    """
    if not all(0 < alpha <= 1 for alpha in alphas):
        raise ValueError(
            f"Smoothing weights have to lie above 0 and at most at 1: {alphas}"
        )
    week = col(WEEK)
    last_week = sales.grid.last_week
    interior_sale = when(
        (week > 0) & (week < last_week), struct(week.alias("week"), "units")
    )
    observations = sort_array(collect_list(interior_sale))
    if last_week > 0:
        final_units = units_between(last_week, last_week).alias("units")
        observations = array_append(
            observations, struct(lit(last_week).alias("week"), final_units)
        )
    series_df = sales.per_series(first_units=units_between(0, 0), stops=observations)

    fits = array(*(_smooth_series(float(alpha)) for alpha in sorted(alphas)))
    min_sse = array_min(col("fits.sse"))
    best_fit = F.slice(
        F.filter("fits", lambda fit: fit["sse"] <= min_sse * _TIE_TOLERANCE_FACTOR),
        1,
        1,
    )
    return series_df.withColumn("fits", fits).select(*sales.keys, inline(best_fit))


def _smooth_series(alpha: float) -> Column:
    """Smooth one series with the given ``alpha`` and return an (alpha, sse, forecast) struct.

    The aggregation visits only weeks with sales and the last week. The level decays geometrically
    over the zero-sales weeks in between, so their squared errors have a closed-form sum.
    """
    decay_factor = 1.0 - alpha

    def add_decay(observation: Column, index: Column) -> Column:
        previous_week = coalesce(get("stops", index - 1)["week"], lit(0))
        decay = F.pow(lit(decay_factor), observation["week"] - previous_week - 1)
        return struct(
            observation["units"].cast("double").alias("units"), decay.alias("decay")
        )

    def build_state(sse: Column, level: Column) -> Column:
        return struct(
            lit(alpha).alias("alpha"), sse.alias("sse"), level.alias("forecast")
        )

    def update_state(acc: Column, observation: Column) -> Column:
        prev_level = acc["forecast"]
        level = acc["forecast"] * observation["decay"]
        gap_sse = (prev_level * prev_level - level * level) * (
            1 / (1 - decay_factor**2)
        )
        error = observation["units"] - level
        return build_state(acc["sse"] + gap_sse + error * error, level + alpha * error)

    initial_state = build_state(lit(0.0), col("first_units").cast("double"))
    return aggregate(transform("stops", add_decay), initial_state, update_state)


def fit_croston(sales: WeeklySeries, alpha: float = 0.1) -> DataFrame:
    """Fit Croston's method (1972), smoothing demand size and inter-demand interval separately.

    The smoothed value is a weighted sum in which each sale's weight depends only on how many
    sales follow it, so no recursion is needed.
    """
    series_window = Window.partitionBy(*sales.keys)
    ordered_window = series_window.orderBy(sales.date_column)
    row_num = row_number().over(ordered_window)
    num_later_sales = count("*").over(series_window) - row_num
    weight = when(row_num == 1, 1.0).otherwise(alpha) * F.pow(
        lit(1.0 - alpha), num_later_sales
    )
    interval = col(WEEK) - lag(WEEK, default=-1).over(ordered_window)
    return (
        sales.rows.filter(col("units") > 0)
        .withColumns({"weight": weight, "gap": interval})
        .groupBy(*sales.keys)
        .agg(
            count("*").alias("selling_weeks"),
            F.sum(col("weight") * col("units")).alias("demand_size"),
            F.sum(col("weight") * col("gap")).alias("demand_interval"),
        )
        .withColumn("forecast", col("demand_size") / col("demand_interval"))
    )
