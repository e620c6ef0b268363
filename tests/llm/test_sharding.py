from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from shelfcast.llm import queries
from shelfcast.llm.corpus import read_corpus_table
from shelfcast.llm.sharding import assign_shards, get_shard_for_key, write_shards
from tests.comparison import row_multiset


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def count_shard_moves(spark, before, after) -> Counter:
    shard_cols = [get_shard_for_key(col("id"), shards) for shards in (before, after)]
    return row_multiset(spark.range(20_000).select(*shard_cols))


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {3: 1, 10: 2.5, 11: 6.5}
    for (shard, _), count in count_shard_moves(spark, weights, weights).items():
        assert count / 20_000 == pytest.approx(weights[shard] / 10, abs=0.01)


def test_adding_shard_moves_rows_only_to_new_shard(spark):
    moved = {
        pair: count
        for pair, count in count_shard_moves(spark, 9, 10).items()
        if pair[0] != pair[1]
    }
    assert set(moved) == {(shard, 9) for shard in range(9)}
    assert sum(moved.values()) == pytest.approx(2000, rel=0.1)


def test_rows_move_only_from_downweighted_or_removed_shards(spark):
    changes = count_shard_moves(spark, {0: 1, 1: 1, 2: 1, 3: 1}, {0: 1, 2: 0.5, 3: 1})
    assert {old for old, new in changes if old != new} == {1, 2}


def test_edge_case_rows_keep_columns_and_get_contiguous_slots(odd_docs):
    assigned_df = assign_shards(odd_docs.withColumn("shard", lit("stale")), 3)
    assert assigned_df.columns == [*odd_docs.columns, "shard", "slot"]
    assert row_multiset(assigned_df, *odd_docs.columns) == row_multiset(odd_docs)
    assert_contiguous_slots(assigned_df.collect())
    assert len(row_multiset(assigned_df, "doc_id", "shard")) == len(
        row_multiset(odd_docs, "doc_id")
    )


def test_slots_are_independent_of_partitioning_with_skewed_key(spark):
    def build_assignments(num_partitions):
        ids_df = spark.range(0, 3000, 1, num_partitions).selectExpr(
            "if(id % 3 = 0, 0, id) AS doc_id"
        )
        return assign_shards(ids_df, 4)

    assert_contiguous_slots(build_assignments(7).collect())
    assert row_multiset(build_assignments(7)) == row_multiset(build_assignments(2))


def test_write_shards_requires_new_output_path(odd_docs, tmp_path):
    path = tmp_path / "shards"
    assert write_shards(odd_docs, str(path), 1).count() == odd_docs.count()
    assert (path / "shard=0").is_dir()
    with pytest.raises(Exception, match="already exists"):
        write_shards(odd_docs, str(path), 1)


def test_handles_empty_input_and_rejects_invalid_weights(no_docs):
    assert assign_shards(no_docs, 5).count() == 0
    for shards in (0, {0: 0.0}, {0: float("nan")}):
        with pytest.raises(ValueError, match="at least one shard"):
            get_shard_for_key(col("doc_id"), shards)


def test_shard_manifest(spark, corpus_dir):
    docs = read_corpus_table(spark, corpus_dir).collect()
    texts = {row.doc_id: row.text.encode() for row in docs}
    rows = queries.shard_manifest(spark, corpus_dir).collect()
    actual = {row.doc_id: (row.size, row.text_crc32) for row in rows}
    assert actual == {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row.shard for row in rows} == set(range(40))
    assert all(row.grown_shard in (row.shard, 40) for row in rows)
    assert_contiguous_slots(rows)
