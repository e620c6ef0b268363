"""Weighted rendezvous hashing: each key is assigned to the shard with the highest score.

A score depends only on the key, the shard id and the shard's weight. Adding a shard therefore only
moves rows into that shard, and removing a shard only reassigns its own rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    lit,
    log,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
    zip_with,
)

from shelfcast.operators.ranking import add_row_numbers
from shelfcast.sources.stages import save_table

# Either a count of equally weighted shards, numbered from 0, or a mapping of shard id to weight.
Shards = int | Mapping[int, float]


def get_shard_for_key(key: Column, shards: Shards) -> Column:
    """Return the shard id for each key, distributing keys in proportion to shard weights.

    Keys are hashed as strings, so widening their type does not change the assignment. Null is
    treated as a regular key.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("Give at least one shard, and only positive, finite weights")

    def score_shard(shard: Column, weight: Column) -> Column:
        hash_bits = shiftrightunsigned(xxhash64(key.cast("string"), shard), 12)
        uniform = (hash_bits + 0.5) / 2.0**52
        return struct((-weight / log(uniform)).alias("bid"), shard.alias("shard"))

    weight_values = [float(weight) for weight in weights.values()]
    return array_max(zip_with(lit(list(weights)), lit(weight_values), score_shard))[
        "shard"
    ]


def assign_shards(
    df: DataFrame, shards: Shards, key_column: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by key hash, giving each shard a deterministic pseudo-random order. They are
    numbered across sorted ranges, so no task processes a whole shard. Rows with equal keys get the
    same shard and adjacent slots. Existing ``shard`` and ``slot`` columns are replaced.
    """
    key = col(key_column)
    sharded = df.select(
        get_shard_for_key(key, shards).alias("shard"),
        xxhash64(key.cast("string")).alias("draw"),
        # Lets range partitioning split a hot key across partitions.
        spark_partition_id().alias("origin"),
        struct("*").dropFields("shard", "slot").alias("record"),
    )
    numbered = add_row_numbers(sharded, ["shard", "draw", "origin"], "position")
    shard_offsets = numbered.groupBy("shard").agg(F.min("position").alias("first"))
    slot = (col("position") - col("first")).alias("slot")
    return numbered.join(broadcast(shard_offsets), "shard").select(
        "record.*", "shard", slot
    )


def write_shards(
    df: DataFrame, path: str, shards: Shards, key_column: str = "doc_id"
) -> DataFrame:
    """Write Parquet partitioned by ``shard`` and read it back. ``path`` must not already exist."""
    sharded = assign_shards(df, shards, key_column)
    return save_table(sharded, path, mode="errorifexists", partition_by=["shard"])
