"""Exact deduplication by a tree-merge of sorted digest runs.

Each input partition starts as one run of digests. Every round merges ``fan_in`` adjacent runs into
the first of them, as in a binomial tree, leaving one entry per digest. Runs are partitioned by
digest, so even the final run is distributed across tasks, and a text with a billion duplicates
shuffles only one entry per run per round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.corpus import content_digest, document_id, raw_text
from shelfcast.llm.joins import select_retained_rows, salted_join, filter_by_bitmap
from shelfcast.sources.workspace import materialize

Normaliser = Callable[[Column], Column]

COLLISION_MESSAGE = "Two different texts have the same digest"
FAN_IN = 8


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    normalise: Normaliser | None = None,
    fan_in: int = FAN_IN,
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and binary ``digest`` for each row.

    Among texts that are identical after ``normalise``, the ``smallest`` or ``largest`` id is kept.
    Null ids rank last, and exactly one row is kept even if ids are duplicated. Each merge checks
    that lengths and secondary hashes match, and a final pass compares all duplicates byte for
    byte. A digest collision raises an error; it never drops a text.
    """
    rows, groups = _build_digest_groups(
        docs, _content(text_column, normalise), keep, fan_in
    )
    return salted_join(rows, groups.drop("witness"), "digest", spread_by="row").select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("keeper.row")).alias("kept"),
        "digest",
    )


def drop_copies(
    docs: DataFrame,
    keep: str = "smallest",
    normalise: Normaliser | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    text = _content(text_column, normalise)
    _, groups = _build_digest_groups(docs, text, keep, FAN_IN)
    return select_retained_rows(
        docs,
        text,
        groups.select("keeper.doc_id", "digest"),
        _get_duplicate_hashes(groups),
    )


def merge_runs(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge numbered runs into one row per ``digest`` with its minimum ``keeper`` and size."""
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    last_run = runs.agg(F.max("run")).first()[0] or 0
    # Taking the min of a struct forces sort-based aggregation, so runs are merged as streams.
    no_collision = F.min("witness") == F.max("witness")
    aggregations = [
        when(no_collision, F.min("keeper"))
        .otherwise(raise_error(COLLISION_MESSAGE))
        .alias("keeper"),
        F.sum("group_size").alias("group_size"),
        F.min("witness").alias("witness"),
    ]
    stride = 1
    while stride == 1 or stride <= last_run:
        stride *= fan_in
        target_run = col("run") - col("run") % stride
        runs = runs.groupBy(target_run.alias("run"), "digest").agg(*aggregations)
    return runs.drop("run")


def _build_digest_groups(
    docs: DataFrame, text: Column, keep: str, fan_in: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row digests and one collision-checked group row per digest."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")
    texts = docs.select(document_id(), text.alias("text"))
    rows = materialize(
        texts.select(
            "doc_id",
            content_digest(col("text")).alias("digest"),
            struct(octet_length("text"), xxhash64("text").alias("hash")).alias(
                "witness"
            ),
            spark_partition_id().alias("run"),
            monotonically_increasing_id().alias("row"),
        )
    )
    doc_id = col("doc_id")
    id_order = doc_id if keep == "smallest" else bitwise_not(doc_id)
    sort_key = struct(doc_id.isNull(), id_order.alias("order"), doc_id, "row")
    initial_runs = rows.withColumns({"keeper": sort_key, "group_size": lit(1)})
    groups = materialize(merge_runs(initial_runs, fan_in))
    _verify_duplicates(texts, groups)
    return rows, groups


def _get_duplicate_hashes(groups: DataFrame) -> DataFrame:
    return groups.filter(col("group_size") > 1).select("witness.hash")


def _content(text_column: str, normalise: Normaliser | None) -> Column:
    text = raw_text(text_column)
    return normalise(text) if normalise else text


def _verify_duplicates(texts: DataFrame, groups: DataFrame) -> None:
    """Raise on a digest collision. Comparing min and max text allows partial aggregation."""
    candidates = filter_by_bitmap(
        texts, xxhash64("text"), _get_duplicate_hashes(groups)
    )
    collision_flags = candidates.groupBy(content_digest(col("text"))).agg(
        (F.min("text") != F.max("text")).alias("differ")
    )
    if collision_flags.filter("differ").count():
        raise ValueError(COLLISION_MESSAGE)
