"""Schemas and readers for the retail chain's raw tables, stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.files import join_path

# Transaction line fields, in the order the point-of-sale systems write them.
TRANSACTION_FIELDS = {
    "customer_id": "string",
    "week_index": "string",
    "sku": "string",
    "promo_cat": "string",
    "discount": "double",
    "store_id": "string",
}

TABLE_COLUMNS = {
    "transaction_lines": TRANSACTION_FIELDS,
    "transaction_feed": {
        "line_id": "bigint",
        "sent_at": "timestamp_ntz",
        **TRANSACTION_FIELDS,
    },
    "transaction_shards": {
        "shard_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "stores": {
        "store_id": "string",
        "store_label": "string",
        "store_address": "string",
        "store_size": "int",
        "store_region": "bigint",
        "country": "string",
    },
    "customers": {"customer_id": "string", "store_pref": "string"},
    "products": {
        "prod_id": "string",
        "prod_subclass": "bigint",
        "prod_class": "bigint",
        "prod_dept": "bigint",
        "prod_base_price": "double",
    },
    "calendar_days": {"calendar_day": "string", "day_of_week": "int"},
    "item_holidays": {"sku": "string", "holidays": "string"},
    "weekly_stock": {
        "sku": "string",
        "store_id": "string",
        "week_index": "string",
        "on_hand": "int",
    },
}


def table_schema(name: str) -> str:
    return ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_COLUMNS[name].items()
    )


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(table_schema(name)).parquet(table_path(data_dir, name))
