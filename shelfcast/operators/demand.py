"""Aggregate transaction lines into weekly demand. Each line represents one unit sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfcast.columns import WEEK_KEYS
from shelfcast.functions.text import null_if_missing, null_if_nan
from shelfcast.operators.calendar import attach_week_start
from shelfcast.operators.dimensions import attach_hierarchies, get_memberships
from shelfcast.operators.tasks import by_series
from shelfcast.sources.tables import TRANSACTION_FIELDS


def clean_lines(lines: DataFrame) -> DataFrame:
    """Convert missing-value markers (``nan``, empty strings, NaN discounts) to null."""
    cleaners = {"string": null_if_missing, "double": null_if_nan}
    return lines.withColumns(
        {name: cleaners[dtype](col(name)) for name, dtype in TRANSACTION_FIELDS.items()}
    )


def deduplicate_lines(feed: DataFrame) -> DataFrame:
    """Remove duplicate transaction lines from the feed.

    Redelivered lines are exact duplicates, so grouping by all columns is equivalent to grouping by
    id. It also lets Spark use a hash aggregate that removes duplicates before the shuffle.
    """
    return feed.select("line_id", *TRANSACTION_FIELDS).distinct()


def demand_measures(units: Column) -> list[Column]:
    """Return the aggregates per series and week: total units, min promo category, max discount.

    All three are order-independent and can be reapplied to partial aggregates.
    """
    return [
        F.sum(units).alias("units"),
        F.min("promo_cat").alias("promo_cat"),
        F.max("discount").alias("discount"),
    ]


def weekly_sales(lines: DataFrame, calendar: DataFrame, *split_by: str) -> DataFrame:
    """Aggregate units and maximum discount by sku, store, week and any ``split_by`` columns.

    Null ids are grouped like any other value. Partial aggregation runs before the shuffle, so a
    hot sku or store emits one row per weekly group from each task.
    """
    return (
        attach_week_start(lines, calendar)
        .groupBy(*WEEK_KEYS, *split_by)
        .agg(count("*").alias("units"), F.max("discount").alias("discount"))
    )


def weekly_demand(
    lines: DataFrame,
    calendar: DataFrame,
    tasks: int | None = None,
    *,
    sparse: bool = False,
) -> DataFrame:
    """Compute ``weekly_sales`` along with each week's promotion category.

    Spark needs a sort aggregate for the minimum of a string column. Counting by category first
    keeps the raw lines in a hash aggregate, so only the much smaller weekly result is sorted.
    Pre-aggregation barely reduces ``sparse`` input, so those lines are sorted directly.
    """
    if sparse:
        partial_demand = attach_week_start(lines, calendar).withColumn("units", lit(1))
    else:
        partial_demand = weekly_sales(lines, calendar, "promo_cat")
    return combine_demand(partial_demand, tasks)


def combine_demand(partial_demand: DataFrame, tasks: int | None = None) -> DataFrame:
    """Merge partial aggregates into one row per series and week.

    The result is partitioned by series and sorted by date, so gap filling needs no additional
    shuffle or sort. The length of each series is bounded by the calendar.
    """
    return (
        by_series(partial_demand, tasks)
        .groupBy(*WEEK_KEYS)
        .agg(*demand_measures(col("units")))
    )


def aggregate_sales_by_group(
    sales: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    product_level: str = "subclass",
    location_level: str = "region_id",
) -> DataFrame:
    """Roll up weekly sales to the given hierarchy levels, counting a row once in each group."""
    return (
        attach_hierarchies(
            sales,
            get_memberships(stores, "store_id", location_level),
            get_memberships(products, "sku", product_level),
        )
        .groupBy(product_level, location_level, "date")
        .agg(F.sum("units").alias("units"), F.max("discount").alias("discount"))
    )
