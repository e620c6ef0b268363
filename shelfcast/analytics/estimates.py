"""Fast sizing and planning estimates that use mergeable summaries to avoid large shuffles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    when,
    xxhash64,
)

from shelfcast.columns import SERIES_KEYS
from shelfcast.functions.dates import whole_weeks
from shelfcast.functions.pricing import is_promoted
from shelfcast.operators.calendar import attach_week_start
from shelfcast.operators.dimensions import get_memberships
from shelfcast.operators.series import IS_SERIES_START, WeeklySeries

# HyperLogLog with 2^14 registers has a standard error of 0.8%, and is near exact for small counts.
_HLL_LG_CONFIG_K = 14
# A frequent-items sketch with m counters has a maximum error of 3.5 / m of all items (0.043% here).
_MAX_TRACKED_SKUS = 8192


def estimate_zero_filled_size(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Estimate the row count after zero filling, in a single scan without grouping by series."""
    has_keys = col("sku").isNotNull() & col("store_id").isNotNull()
    n_series = hll_sketch_estimate(
        _build_hll_sketch(when(has_keys, xxhash64(*SERIES_KEYS)))
    )
    n_weeks = whole_weeks(datediff(F.max("date"), F.min("date"))) + 1
    return (
        attach_week_start(lines, calendar)
        .agg(
            count("*").alias("line_count"),
            coalesce(n_weeks, lit(0)).cast("bigint").alias("week_count"),
            n_series.alias("series_estimate"),
        )
        .withColumn("row_estimate", col("series_estimate") * col("week_count"))
    )


def estimate_promotion_reach(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return units and approximate distinct customers per promotion category and subclass.

    The row with a null subclass is the category total. One customer HLL sketch is built per SKU,
    then merged into each group that the SKU belongs to.
    """
    subclasses = get_memberships(products, "sku", "subclass")
    sku_groups = subclasses.select(
        "sku", explode(array("subclass", lit(None))).alias("subclass")
    ).distinct()
    return (
        lines.filter(is_promoted() & col("promo_cat").isNotNull())
        .groupBy("promo_cat", "sku")
        .agg(
            count("*").alias("units"),
            _build_hll_sketch(col("customer_id")).alias("customers"),
        )
        .join(sku_groups, "sku")
        .groupBy("promo_cat", "subclass")
        .agg(
            F.sum("units").alias("units"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
        )
    )


def compute_demand_quantiles(
    panel: WeeklySeries,
    keys: Sequence[str] = ("subclass", "region_id"),
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute quantiles of weekly units per series in each group, including zero-sales weeks.

    Units are low-cardinality integers (n distinct values require about n^2 / 2 sales), so a
    histogram is exact and smaller than a quantile sketch. Ranks are computed in descending order,
    so zero-sales weeks can be inferred as the remainder.
    """
    group_window = Window.partitionBy(*keys)
    weeks_at_or_above = F.sum("weeks").over(group_window.orderBy(desc("units")))
    histogram = (
        panel.rows.groupBy(*keys, "units")
        .agg(count("date").alias("weeks"), count_if(IS_SERIES_START).alias("series"))
        .withColumn("row_count", F.sum("series").over(group_window) * panel.grid.weeks)
        .withColumn("below", col("row_count") - weeks_at_or_above)
    )

    def build_quantile(percentile: int) -> Column:
        is_within_rank = col("below") * 100 < col("row_count") * percentile
        return F.max(when(is_within_rank, col("units")).otherwise(0)).alias(
            f"p{percentile}"
        )

    return histogram.groupBy(*keys, "row_count").agg(
        F.max("units").alias("max_units"), *map(build_quantile, percentiles)
    )


def find_frequent_skus(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find SKUs with at least ``min_share`` of all lines, using a fixed-memory sketch.

    The sketch never underestimates counts, so there are no false negatives.
    """
    if not 3.5 / _MAX_TRACKED_SKUS * 2 <= min_share <= 1:
        raise ValueError(
            f"A share of {min_share} is outside what the sketch can resolve"
        )
    n_candidates = lit(math.ceil(2 / min_share))
    top_k = call_function(
        "approx_top_k", col("sku"), n_candidates, lit(_MAX_TRACKED_SKUS)
    )
    return (
        lines.filter(col("sku").isNotNull())
        .agg(top_k.alias("top"), count("*").alias("total_lines"))
        .select(inline("top").alias("sku", "units_estimate"), "total_lines")
        .filter(col("units_estimate") / col("total_lines") >= min_share)
    )


def _build_hll_sketch(value: Column) -> Column:
    return hll_sketch_agg(value, _HLL_LG_CONFIG_K)
