"""Join helpers that keep partitions balanced when keys are heavily skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from shelfcast.llm.corpus import content_digest, document_id, make_temp_column_name

NUM_SALTS = 1024
# Maximum number of 64-bit rows in a bitmap filter, regardless of how many keys it holds.
BITMAP_FILTER_ROWS = 1 << 19


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``table``, which has one row per key, to ``rows``, whose keys may be skewed.

    ``rows`` is salted by a hash of its ``spread_by`` column. Each ``table`` row is replicated only
    to the salts its key uses, so rare keys add no extra rows. ``rows`` is read twice.
    """
    salt_column = make_temp_column_name(rows, "salt")
    salted = rows.withColumn(
        salt_column, pmod(F.hash(spread_by), lit(NUM_SALTS)).cast("short")
    )
    salts_by_key = salted.groupBy(key).agg(collect_set(salt_column).alias(salt_column))
    replicated = salts_by_key.join(table, key).withColumn(
        salt_column, explode(salt_column)
    )
    return salted.join(replicated, [key, salt_column], how).drop(salt_column)


def filter_by_bitmap(rows: DataFrame, key: Column, lookup_keys: DataFrame) -> DataFrame:
    """Keep rows whose key may be in the single-column ``lookup_keys``, without shuffling them.

    The lookup keys are hashed into a fixed-size bitmap that is safe to broadcast. The false
    positive rate grows with the number of keys, so an exact check must follow.
    """
    return split_by_bitmap(rows, key, lookup_keys)[0]


def split_by_bitmap(
    rows: DataFrame, key: Column, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches, as in ``filter_by_bitmap``, and definite non-matches."""

    def get_word_index(value: Column) -> Column:
        return pmod(shiftright(xxhash64(value), 6), lit(BITMAP_FILTER_ROWS))

    def get_bit_mask(value: Column) -> Column:
        bit_position = xxhash64(value).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_position)

    index_column = make_temp_column_name(rows, "sieve_row")
    bits_column = make_temp_column_name(rows, "sieve_bits")
    lookup_key = lookup_keys[0]
    bitmap = lookup_keys.groupBy(get_word_index(lookup_key).alias(index_column)).agg(
        bit_or(get_bit_mask(lookup_key)).alias(bits_column)
    )
    is_bit_set = (get_word_index(key) == col(index_column)) & (
        col(bits_column).bitwiseAND(get_bit_mask(key)) != 0
    )
    bitmap = broadcast(bitmap)
    return rows.join(bitmap, is_bit_set, "left_semi"), rows.join(
        bitmap, is_bit_set, "left_anti"
    )


def select_retained_rows(
    docs: DataFrame, text: Column, retained_keys: DataFrame, affected_hashes: DataFrame
) -> DataFrame:
    """Return one full row for each ``doc_id`` and text ``digest`` in ``retained_keys``.

    ``affected_hashes`` must contain the ``xxhash64`` of every text that has a row to drop. All
    other texts skip the shuffle. Each task deduplicates its own rows first, so heavily duplicated
    rows do not cause skew.
    """
    key_column = make_temp_column_name(docs, "key")
    candidates, unaffected = split_by_bitmap(docs, xxhash64(text), affected_hashes)
    keyed = candidates.withColumn(
        key_column, struct(document_id(), content_digest(text).alias("digest"))
    )
    lookup_keys = retained_keys.select(struct("doc_id", "digest").alias(key_column))
    return unaffected.union(
        keyed.dropDuplicates([key_column])
        .join(lookup_keys, key_column, "left_semi")
        .drop(key_column)
    )
