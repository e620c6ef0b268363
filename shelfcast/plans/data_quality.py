"""Data quality jobs that validate and audit incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import STANDARD_MODEL
from shelfcast.plans.dataset import RetailData
from shelfcast.quality import audits
from shelfcast.quality.deliveries import validate_delivery
from shelfcast.sources.tables import read_table
from shelfcast.sources.workspace import resolve_output_folder


def validate_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a delivery's valid lines, quarantine the invalid ones, and count both per file."""
    lines = read_table(spark, data_dir, "transaction_shards")
    return validate_delivery(lines, resolve_output_folder(spark, out_dir)).summary()


def panel_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many sold units reach the feature table and where the rest are dropped."""
    data = RetailData.at(spark, data_dir)
    return audits.audit_dropped_units(
        data.lines, data.calendar, data.grid, data.stores, data.products
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores, products and customers with conflicting dimension records."""
    data = RetailData.at(spark, data_dir)
    dimensions = {
        "store": (data.stores, "store_id"),
        "product": (data.products, "sku"),
        "customer": (data.customers, "customer_id"),
    }
    return audits.find_dimension_conflicts(data.lines, dimensions)


def mixed_promotion_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series weeks where weekly demand collapses multiple promotion categories into one."""
    data = RetailData.at(spark, data_dir)
    return audits.find_mixed_promotions(data.lines, data.calendar)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs, stores and other categories in the inference set that have no training sales."""
    split = RetailData.at(spark, data_dir).featured().split(STANDARD_MODEL)
    return audits.find_unseen_categories(split)
