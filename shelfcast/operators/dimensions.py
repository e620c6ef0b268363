"""Build product and location dimensions from raw master data.

Ids are compared as exact strings: ``7`` and ``07`` are different stores. Exact duplicates are
removed, but an id with conflicting attributes keeps one row per variant, since there is no way to
tell which is correct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfcast.functions.text import null_if_empty, null_if_nan


def conform_stores(stores: DataFrame) -> DataFrame:
    """Return the distinct (store_id, region_id) pairs."""
    return (
        _filter_valid_ids(stores, "store_id")
        .select(
            _as_string("store_id").alias("store_id"),
            _as_string("store_region").alias("region_id"),
        )
        .distinct()
    )


def conform_products(products: DataFrame) -> DataFrame:
    """Return the distinct (sku, subclass, class, dept, base_price) rows."""
    return (
        _filter_valid_ids(products, "prod_id")
        .select(
            _as_string("prod_id").alias("sku"),
            *(
                _as_string(f"prod_{level}").alias(level)
                for level in ("subclass", "class", "dept")
            ),
            null_if_nan(col("prod_base_price").try_cast("double")).alias("base_price"),
        )
        .distinct()
    )


def conform_customers(customers: DataFrame) -> DataFrame:
    """Return (customer_id, store_id) for each valid row; ``store_id`` is the preferred store."""
    return _filter_valid_ids(customers, "customer_id").select(
        _as_string("customer_id").alias("customer_id"),
        null_if_empty(_as_string("store_pref")).alias("store_id"),
    )


def get_memberships(dimension: DataFrame, member_key: str, group_key: str) -> DataFrame:
    """Return distinct (member, group) pairs, such as (sku, subclass), excluding null groups."""
    return (
        dimension.filter(col(group_key).isNotNull())
        .select(member_key, group_key)
        .distinct()
    )


def attach_hierarchies(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Join store and product attributes. Unmatched rows are dropped and duplicate keys fan out.

    The store dimension grows with the chain, so neither join has a broadcast hint. Spark broadcasts
    a dimension if its measured size allows, and otherwise shuffles and splits skewed partitions.
    """
    joined_df = sales.join(stores, "store_id").join(products, "sku")
    attributes = [name for name in joined_df.columns if name not in sales.columns]
    return joined_df.select(*sales.columns, *attributes)


def _as_string(name: str) -> Column:
    return col(name).cast("string")


def _filter_valid_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows whose id is null, empty or a repeated header."""
    return df.filter(~_as_string(id_column).isin("", id_column))
