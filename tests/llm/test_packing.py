from __future__ import annotations

import bisect
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import packing, queries
from shelfcast.llm.corpus import read_corpus_table, resolve_tokenizer_path
from shelfcast.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from shelfcast.sources.small_tables import create_small_table
from tests.llm.corpora import EDGE_CASE_ROWS

WORD_TOKENIZER = resolve_tokenizer_path("word_bpe_49k.json")


def count_sequences(rows, capacity) -> int:
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def pack_lengths(spark, lengths, capacity, partitions=2):
    rows = [(key, length, "stale", None) for key, length in enumerate(lengths)]
    df = create_small_table(
        spark, rows, "key long, length long, offset string, tie string"
    )
    return pack_pieces(df.repartition(partitions), capacity).collect()


def test_uses_best_fit_and_falls_back_to_next_best_on_conflict(spark):
    rows = pack_lengths(spark, [60, 70, 80, 25, 24, 20], 100)
    lengths_by_sequence = {row.sequence_id: set() for row in rows}
    for row in rows:
        lengths_by_sequence[row.sequence_id].add(row.length)
    assert sorted(map(sorted, lengths_by_sequence.values())) == [
        [20, 80],
        [24, 60],
        [25, 70],
    ]


def test_skewed_lengths_pack_densely_and_independently_of_partitioning(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 128) for _ in range(2000)] + [1] * 1000
    rows = pack_lengths(spark, lengths, 128)
    assert sorted((row.key, row.length) for row in rows) == list(enumerate(lengths))
    assert count_sequences(rows, 128) <= 1.01 * best_fit_decreasing(lengths, 128)
    assert Counter(rows) == Counter(pack_lengths(spark, lengths, 128, partitions=5))


def test_pending_pieces_are_not_rewritten(spark, monkeypatch):
    written_counts = []
    original_sort = packing._range_sorted

    def sort_spy(*args):
        df, runs = original_sort(*args)
        written_counts.append(df.dropna(subset="key").count())
        return df, runs

    monkeypatch.setattr(packing, "_range_sorted", sort_spy)
    lengths = [100] * 3 + [30] * 20 + [7] * 90 + [2] * 300
    pack_lengths(spark, lengths, 128)
    ranked_count, *round_counts = written_counts
    assert len(round_counts) > 2
    assert ranked_count == sum(round_counts) == len(lengths)


def test_packing_is_unchanged_when_length_spans_range_partitions(spark):
    rng = random.Random(2)
    lengths = [rng.randint(1, 64) for _ in range(100)] + [40] * 300 + [9] * 500
    single_partition_rows = pack_lengths(spark, lengths, 64)
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, "false")
    try:
        rows = pack_lengths(spark, lengths, 64)
    finally:
        spark.conf.unset(coalesce_conf_key)
    assert Counter(rows) == Counter(single_partition_rows)
    assert count_sequences(rows, 64) <= 1.01 * best_fit_decreasing(lengths, 64)


def test_single_token_pieces_fill_sequences_to_capacity(spark):
    assert count_sequences(pack_lengths(spark, [1] * 5000, 2048), 2048) == 3


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(Exception, match="from 1 to 10"):
        pack_lengths(spark, [5, length], 10)


def test_edge_case_rows_round_trip_through_packed_sequences(odd_docs):
    packed_pieces = pack_pieces(
        split_into_pieces(odd_docs, WORD_TOKENIZER, 256, end_id=0), 256
    )
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_pieces).collect()
    }
    rows = packed_pieces.collect()
    assert count_sequences(rows, 256) == len(sequences)
    unpacked_pieces = Counter(
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in rows
    )
    assert unpacked_pieces == Counter(reference_pieces(EDGE_CASE_ROWS, 256))


def test_empty_table(no_docs):
    assert (
        pack_pieces(
            split_into_pieces(no_docs, WORD_TOKENIZER, 16, end_id=0), 16
        ).count()
        == 0
    )


def test_packed_pieces_report_matches_reference(spark, corpus_dir):
    docs = read_corpus_table(spark, corpus_dir).select("doc_id", "text").collect()
    rows = queries.packed_pieces(spark, corpus_dir).collect()
    expected = Counter(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in reference_pieces(docs, 2048)
    )
    assert Counter(row[:5] for row in rows) == expected
    baseline_count = best_fit_decreasing([row.length for row in rows], 2048)
    assert count_sequences(rows, 2048) <= 1.01 * baseline_count
