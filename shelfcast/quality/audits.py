"""Data quality audits of the pipeline from transaction lines to model inputs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from shelfcast.columns import SERIES_KEYS, WEEK_KEYS
from shelfcast.functions.grouping import join_null_safe, explode_levels, sum_if
from shelfcast.functions.pricing import is_promoted
from shelfcast.operators.demand import weekly_sales
from shelfcast.operators.dimensions import get_memberships
from shelfcast.operators.grid import WeekGrid
from shelfcast.operators.selection import Split
from shelfcast.sources.workspace import materialize


def audit_dropped_units(
    lines: DataFrame,
    calendar: DataFrame,
    grid: WeekGrid,
    stores: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Count lines by their first drop reason, or as ``kept`` if they reach the feature table."""
    invalid_reason = (
        when(col("date").isNull(), "unknown_week")
        .when(col("sku").isNull() | col("store_id").isNull(), "missing_key")
        .when(~grid.holds(col("date")), "off_grid")
    )
    unmatched_reason = when(col("listed_store").isNull(), "unknown_store").when(
        col("listed_sku").isNull(), "unknown_sku"
    )
    counts = materialize(
        lines.join(broadcast(calendar), "week_index", "left")
        .groupBy(*SERIES_KEYS, invalid_reason.alias("loss"))
        .agg(count("*").alias("units"), bool_or(is_promoted()).alias("promoted"))
        .join(
            _flag_distinct_keys(stores, "store_id", "listed_store"), "store_id", "left"
        )
        .join(_flag_distinct_keys(products, "sku", "listed_sku"), "sku", "left")
        .select(
            *SERIES_KEYS,
            coalesce("loss", unmatched_reason).alias("loss"),
            "units",
            "promoted",
        )
    )

    subclasses = get_memberships(products, "sku", "subclass")
    promoted_skus = (
        counts.filter(col("loss").isNull() & col("promoted")).select("sku").distinct()
    )
    promoted_subclasses = (
        subclasses.join(promoted_skus, "sku").select("subclass").distinct()
    )
    retained_skus = subclasses.join(promoted_subclasses, "subclass")
    feature_outcome = when(col("featured"), "kept").otherwise("no_promoted_subclass")
    outcomes = (
        counts.join(
            _flag_distinct_keys(retained_skus, "sku", "featured"), "sku", "left"
        )
        .groupBy(coalesce("loss", feature_outcome).alias("outcome"))
        .agg(
            F.sum("units").alias("units"),
            count_distinct("sku").alias("sku_count"),
            count_distinct("store_id").alias("store_count"),
        )
    )
    return outcomes.withColumn(
        "unit_share", col("units") / counts.agg(F.sum("units")).scalar()
    )


def find_dimension_conflicts(
    lines: DataFrame, dimensions: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Return dimension keys with conflicting attributes and the number of lines each affects.

    ``dimensions`` maps a label to a conformed dimension table and its join key with ``lines``.
    """

    def find_conflicts(label: str, dimension_df: DataFrame, key: str) -> DataFrame:
        version_counts = (
            dimension_df.distinct().groupBy(key).agg(count("*").alias("versions"))
        )
        line_counts = lines.groupBy(key).agg(count("*").alias("lines"))
        return (
            version_counts.filter(col("versions") > 1)
            .join(line_counts, key, "left")
            .select(
                lit(label).alias("dimension"),
                col(key).alias("member_id"),
                "versions",
                coalesce("lines", lit(0)).alias("affected_lines"),
            )
        )

    conflict_dfs = (
        find_conflicts(label, *dimension) for label, dimension in dimensions.items()
    )
    return reduce(DataFrame.unionByName, conflict_dfs)


def find_mixed_promotions(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the retained and highest-discount promotion categories for series-weeks with several.

    Aggregating categories requires a sort, so it runs only on the few lines that have a category.
    """
    category = col("promo_cat")
    discount = col("discount")
    discount_sort_key = struct(discount.isNull(), -discount, category)
    mixed_weeks = (
        weekly_sales(lines.filter(category.isNotNull()), calendar, "promo_cat")
        .groupBy(*WEEK_KEYS)
        .agg(
            count("*").alias("categories"),
            F.min(category).alias("promo_cat"),
            F.min(discount_sort_key)["promo_cat"].alias("deepest_cat"),
        )
        .filter(col("categories") > 1)
    )
    return join_null_safe(
        weekly_sales(lines, calendar).drop("discount"), mixed_weeks, WEEK_KEYS
    )


def find_unseen_categories(split: Split) -> DataFrame:
    """Return categories in the inference set that have no sales in the training set."""
    units = col(split.columns.target)
    is_train = col("split") == "train"
    levels = {name: name for name in split.columns.categorical}
    return (
        split.labelled()
        .select(
            "split", "date", units, explode_levels(levels, "source_column", "category")
        )
        .filter(col("category").isNotNull())
        .groupBy("source_column", "category")
        .agg(
            when(bool_or(is_train), "only_zeros").otherwise("absent").alias("status"),
            count_if(~is_train).alias("inference_rows"),
            sum_if(~is_train, units).alias("inference_units"),
            F.min(when(~is_train & (units > 0), col("date"))).alias("first_sale_date"),
            bool_or(is_train & (units > 0)).alias("sold_in_train"),
        )
        .filter((col("inference_rows") > 0) & ~col("sold_in_train"))
        .drop("sold_in_train")
    )


def _flag_distinct_keys(df: DataFrame, key: str, flag_column: str) -> DataFrame:
    return df.select(key, lit(True).alias(flag_column)).distinct()
