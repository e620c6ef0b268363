"""Jobs that transform the raw tables into the zero-filled weekly panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.demand import aggregate_sales_by_group
from shelfcast.operators.gap_fill import fill_gaps, fill_gaps_within_lifespan
from shelfcast.operators.selection import preview
from shelfcast.plans.dataset import RetailData
from shelfcast.sources.workspace import materialize, save_output


def conform_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location hierarchy: each store with its region."""
    return RetailData.at(spark, data_dir).stores


def conform_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product hierarchy: each SKU's subclass, class, department and base price."""
    return RetailData.at(spark, data_dir).products


def conform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension: each customer with their preferred store."""
    return RetailData.at(spark, data_dir).customers


def weekly_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date for each week index."""
    return RetailData.at(spark, data_dir).calendar


def weekly_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save units sold and promotion details for every SKU, store and week with a sale."""
    return save_output(RetailData.at(spark, data_dir).demand(), out_dir, "demand")


def gap_fill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save weekly demand, zero-filling the weeks in which a series had no sales."""
    return save_output(
        RetailData.at(spark, data_dir).series().dense(), out_dir, "filled"
    )


def sales_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the zero-filled series with their store and product attributes."""
    return save_output(RetailData.at(spark, data_dir).panel().dense(), out_dir, "panel")


def gap_fill_subclass_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled weekly sales aggregated by subclass and region."""
    data = RetailData.at(spark, data_dir)
    grouped = aggregate_sales_by_group(
        data.demand(categories=False), data.stores, data.products
    )
    return fill_gaps(
        materialize(grouped), product_column="subclass", location_column="region_id"
    )


def gap_fill_series_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly demand, zero-filled only between each series' first and last sale."""
    return fill_gaps_within_lifespan(RetailData.at(spark, data_dir).demand())


def stage_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first rows of the zero-filled series in a deterministic order."""
    filled = RetailData.at(spark, data_dir).series().dense()
    return preview(filled, ("date", "sku", "store_id"), rows)
