"""Global row numbering for tables that are too large for a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, monotonically_increasing_id, shiftright

from shelfcast.sources.workspace import materialize

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_column: str,
    checkpoint: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add consecutive, zero-based row numbers in the given order.

    Rows are range-partitioned and numbered per partition; only the partition counts are collected.
    ``checkpoint`` saves the partitions first, so a task retry cannot change their boundaries.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_INDEX_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    preceding_counts = (row_counts.get(i, 0) for i in range(max(row_counts, default=0)))
    offsets = lit(list(accumulate(preceding_counts, initial=0)))
    local_index = col("_place").bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return sorted_df.withColumn(
        output_column, get(offsets, partition_id) + local_index
    ).drop("_place")
