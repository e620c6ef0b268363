"""Compute each document's shingle prefix for a prefix-filtered similarity join.

With shingles ordered by ascending frequency, two sets that meet the threshold share a shingle among
the first ``size - ceil(threshold * size) + 1`` of each. Frequencies are counted over the whole
corpus. One row per shingle would be several times larger than the corpus, so documents are
hash-partitioned into blocks, and each block emits one packed row of partial counts per hash bucket.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from shelfcast.llm.batches import (
    lookup_indices,
    hash_strings,
    mix64,
    lengths_to_offsets,
    get_run_ids,
    pack,
    get_run_positions,
    mark_run_starts,
    split_words,
    unpack,
)
from shelfcast.llm.corpus import content_digest

BLOCK_BYTES = 4 * 1024 * 1024
BITMAP_WORDS = 8

_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PACKED_COUNTS_SCHEMA = "bucket int, block int, keys binary, counts binary"
_PREFIXES_SCHEMA = (
    "doc_id long, digest binary, size long, private long, "
    "prefix array<long>, bitmap array<long>, text string"
)


@dataclass(frozen=True)
class Similarity:
    """Two sets of ``width``-word shingles match at a Jaccard similarity >= ``percent / 100``.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``width`` words yields one shingle. A text with no words yields none and never matches.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100")

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        shifted = (words[offset:] for offset in range(min(self.width, len(words))))
        return set(zip(*shifted, strict=False))

    def links(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )


def prefix_table(texts: DataFrame, similarity: Similarity, n_blocks: int) -> DataFrame:
    """Return ``doc_id``, ``digest``, shingle set ``size`` and prefix for deduplicated ``texts``.

    A prefix starts with the shingles unique to its row, stored only as a count in ``private``.
    ``prefix`` holds the remainder, and ``bitmap`` has one bit toggled per shared shingle.
    ``prefix``, ``bitmap`` and ``text`` are null for rows that cannot match, which is most rows.
    """
    tasks = _PrefixTasks(similarity, n_buckets=n_blocks)
    block_id = pmod(F.hash("text"), lit(n_blocks))
    blocks = texts.withColumns(
        {"digest": content_digest(col("text")), "block": block_id}
    )
    partial_counts = blocks.groupBy("block").applyInArrow(
        lambda docs: tasks.count_block(docs), _PACKED_COUNTS_SCHEMA
    )
    buckets = partial_counts.groupBy("bucket")
    global_counts = buckets.applyInArrow(
        lambda partials: tasks.total_bucket(partials), _PACKED_COUNTS_SCHEMA
    )
    cogrouped = blocks.groupBy("block").cogroup(global_counts.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda docs, totals: tasks.cut_prefixes(docs, totals), _PREFIXES_SCHEMA
    )


class _PrefixTasks:
    """The three ``applyInArrow`` steps: count per block, sum per bucket and extract prefixes.

    Shingles are keyed by bucket and 32 bits of their hash. A collision inflates both counts
    consistently across blocks, which weakens pruning slightly but causes no false negatives.
    """

    def __init__(self, similarity: Similarity, n_buckets: int) -> None:
        self._similarity = similarity
        self._n_buckets = n_buckets

    def count_block(self, docs: pa.Table) -> pa.Table:
        keys = np.sort(self._labels(self._hashed_sets(docs)[0]))
        key_starts = np.flatnonzero(mark_run_starts(keys))
        counts = np.diff(key_starts, append=len(keys))
        keys = keys[key_starts]
        bucket_starts = np.flatnonzero(mark_run_starts(keys >> 32))
        offsets = np.append(bucket_starts, len(keys))
        return pa.table(
            {
                "bucket": (keys[bucket_starts] >> 32).astype(np.int32),
                "block": pa.repeat(docs["block"][0], len(bucket_starts)),
                "keys": _pack_uint32(keys, offsets),
                "counts": _pack_uint32(counts, offsets),
            }
        )

    def total_bucket(self, partial_counts: pa.Table) -> pa.Table:
        """Return, for each block, the global counts of its shingles that occur more than once."""
        keys, counts, offsets = _unpack_counts(partial_counts)
        key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
        totals = np.minimum(np.bincount(key_indices, counts), np.iinfo(np.uint32).max)[
            key_indices
        ]
        is_shared = totals > 1
        shared_offsets = lengths_to_offsets(is_shared)[offsets]
        packed = {
            "keys": _pack_uint32(keys[is_shared], shared_offsets),
            "counts": _pack_uint32(totals[is_shared], shared_offsets),
        }
        columns = {
            "bucket": partial_counts["bucket"],
            "block": partial_counts["block"],
            **packed,
        }
        return pa.table(columns).filter(np.diff(shared_offsets) > 0)

    def cut_prefixes(self, docs: pa.Table, global_counts: pa.Table) -> pa.Table:
        shingles, sizes = self._hashed_sets(docs)
        keys, totals, offsets = _unpack_counts(global_counts)
        buckets = np.repeat(
            global_counts["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        key_indices = lookup_indices(self._labels(shingles), buckets << 32 | keys)
        is_shared = key_indices < len(keys)
        shingles = shingles[is_shared]
        counts = totals[key_indices[is_shared]]
        doc_indices = get_run_ids(sizes)[is_shared]

        n_shared = np.bincount(doc_indices, minlength=len(sizes))
        min_overlap = -(-sizes * self._similarity.percent // 100)
        prefix_lengths = np.clip(n_shared - min_overlap + 1, 0, n_shared)
        # The sort is stable, so shingles with equal counts stay in hash order.
        rarest_first = shingles[np.argsort(doc_indices << 32 | counts, kind="stable")]
        prefixes = rarest_first[
            get_run_positions(n_shared) < prefix_lengths[doc_indices]
        ]
        bitmaps = np.zeros((len(sizes), BITMAP_WORDS), np.uint64)
        word_indices = (shingles >> 6).astype(np.int64) % BITMAP_WORDS
        np.bitwise_xor.at(
            bitmaps, (doc_indices, word_indices), np.uint64(1) << (shingles & 63)
        )

        candidate_indices = pa.array(np.arange(len(sizes)), mask=prefix_lengths == 0)
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "digest": docs["digest"],
                "size": sizes,
                "private": sizes - n_shared,
                "prefix": _to_list_array(prefixes, prefix_lengths).take(
                    candidate_indices
                ),
                "bitmap": _to_list_array(
                    bitmaps, np.full_like(sizes, BITMAP_WORDS)
                ).take(candidate_indices),
                "text": docs["text"].take(candidate_indices),
            }
        )

    def _labels(self, shingles: np.ndarray) -> np.ndarray:
        bucket = (shingles >> 32) * np.uint64(self._n_buckets) >> 32
        return bucket << 32 | shingles & np.uint64(0xFFFFFFFF)

    def _hashed_sets(self, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes and the number of hashes per text."""
        width = self._similarity.width
        words, n_words = split_words(pc.ascii_lower(docs["text"].combine_chunks()))
        # Zero-pad each text so that a short one still yields one full-width shingle.
        offsets = lengths_to_offsets(n_words + width)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[np.arange(len(words)) + get_run_ids(n_words) * width] = hash_strings(
            words
        )
        rolling_hashes = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            rolling_hashes *= _ROLLING_HASH_MULTIPLIER
            rolling_hashes += padded[shift : shift - width]
        n_shingles = np.maximum(n_words - width + 1, np.sign(n_words))
        doc_indices = get_run_ids(n_shingles)
        shingles = mix64(
            rolling_hashes[offsets[doc_indices] + get_run_positions(n_shingles)]
        )
        for start, stop in pairwise(lengths_to_offsets(n_shingles)):
            shingles[start:stop].sort()
        is_first = mark_run_starts(shingles) | mark_run_starts(doc_indices)
        return shingles[is_first], np.bincount(
            doc_indices[is_first], minlength=len(n_shingles)
        )


def _pack_uint32(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pack(values.astype(np.uint32), offsets).cast(pa.binary())


def _unpack_counts(
    packed_counts: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, offsets = unpack(packed_counts["keys"].combine_chunks(), np.uint32)
    return keys, unpack(packed_counts["counts"].combine_chunks(), np.uint32)[0], offsets


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    signed = values.ravel().view(np.int64)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), signed
    )
