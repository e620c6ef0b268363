"""Helpers for small DataFrames, with size checks before collecting or broadcasting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 48


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from Python rows via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_small(table: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows. Raise ``ValueError`` rather than truncate if they exceed ``limit``."""
    rows = table.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but found more")
    return rows


def broadcast_if_small(table: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the size is within the limit; larger tables use a shuffle join."""
    return table.hint("broadcast") if size_bytes <= BROADCAST_LIMIT_BYTES else table


def measure_and_broadcast(table: DataFrame) -> DataFrame:
    """Estimate a table's size across all columns and add a broadcast hint if it is small."""
    concatenated_df = table.select(concat_ws("", *table.columns).alias("row"))
    (size_bytes,) = concatenated_df.agg(lookup_bytes("row")).first()
    return broadcast_if_small(table, size_bytes or 0)


def lookup_bytes(key_column: str) -> Column:
    """Return an aggregate estimating the size in bytes of a key-to-number lookup table."""
    key_bytes = octet_length(col(key_column).cast("string"))
    return F.sum(coalesce(key_bytes, lit(0)) + _ROW_OVERHEAD_BYTES)
