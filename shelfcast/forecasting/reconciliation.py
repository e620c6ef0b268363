"""Hierarchical reconciliation, so that series forecasts sum to their group's forecast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, try_divide, when

from shelfcast.forecasting.smoothing import fit_exponential_smoothing
from shelfcast.functions.grouping import join_null_safe, sum_if
from shelfcast.operators.dimensions import attach_hierarchies
from shelfcast.operators.series import WeeklySeries
from shelfcast.sources.small_tables import broadcast_if_small, lookup_bytes
from shelfcast.sources.workspace import materialize

_GROUP_KEYS = ("subclass", "region_id")
_EPSILON = 1e-9


def smooth_and_reconcile(
    sales: WeeklySeries, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Fit exponential smoothing per series and per (subclass, region), then ``reconcile``."""
    sales = sales.transform(materialize)
    subclasses_df = products.select("sku", "subclass").distinct()
    enriched = sales.transform(attach_hierarchies, stores, subclasses_df)
    groups_df = fit_exponential_smoothing(
        enriched.totalled_by(_GROUP_KEYS, units=F.sum("units"))
    )
    members_df = attach_hierarchies(
        fit_exponential_smoothing(sales), stores, subclasses_df
    )
    next_week = lit(sales.grid.date_of(sales.grid.weeks)).alias("date")
    return reconcile(groups_df, members_df, _GROUP_KEYS).select(
        "hierarchy_level",
        *_GROUP_KEYS,
        *sales.keys,
        next_week,
        "base_forecast",
        "forecast",
    )


def reconcile(
    groups_df: DataFrame, members_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union both inputs and adjust ``forecast`` to the closest coherent, non-negative values.

    Minimizes the sum of squared adjustments, each divided by the row's ``sse``. At the optimum,
    each member is adjusted by its ``sse`` times a per-group shift and clipped at 0, and the group
    is adjusted likewise in the opposite direction. Each iteration solves for the shift and
    excludes members clipped at 0, until no more are clipped (Michelot, 1986). An iteration is a
    single aggregation, so a whole group is never collected into one task.
    """
    series_df = members_df.withColumn("hierarchy_level", lit("series"))
    base_df = materialize(
        groups_df.withColumn("hierarchy_level", lit("group"))
        .unionByName(series_df, allowMissingColumns=True)
        .withColumnRenamed("forecast", "base_forecast")
    )
    is_group = col("hierarchy_level") == "group"
    base_forecast = col("base_forecast")
    sign = when(is_group, -1).otherwise(1)
    adjusted = base_forecast + sign * col("sse") * coalesce("shift", lit(0.0))
    is_unclipped = is_group | (adjusted >= 0)
    new_shift = try_divide(
        sum_if(is_unclipped, -sign * base_forecast), sum_if(is_unclipped, "sse")
    )

    shifted_df = base_df.withColumn("shift", lit(None).cast("double"))
    prev_clipped_count = -1
    while True:
        shifts_df = materialize(
            shifted_df.groupBy(*keys).agg(
                least(F.min("shift"), new_shift).alias("shift"),
                count_if(~is_unclipped).alias("aside"),
            )
        )
        clipped_count, size_bytes = shifts_df.agg(
            F.sum("aside"), sum(map(lookup_bytes, keys))
        ).first()
        shifted_df = join_null_safe(
            base_df, broadcast_if_small(shifts_df.drop("aside"), size_bytes or 0), keys
        )
        if clipped_count == prev_clipped_count:
            forecast = when(adjusted < _EPSILON, 0.0).otherwise(adjusted)
            return shifted_df.withColumn("forecast", forecast).drop("shift")
        prev_clipped_count = clipped_count
