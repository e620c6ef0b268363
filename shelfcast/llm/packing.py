"""Best-fit packing of documents into training sequences, in bulk-synchronous rounds.

Pieces are range-sorted once, and gaps (the free space in each sequence) after every round. Scanning
both in descending size order, each gap is pushed onto a stack and each piece pops one. The top of
the stack is the best fit: the smallest sufficient gap not taken by a higher-ranked piece. No task
materializes this stack. Each entry's stack *level* is derived from its rank, and a piece's gap is
the preceding entry on the same level. Pieces that find the stack empty open new sequences or are
deferred, the gaps are updated, and the next round begins.

Deferred pieces are not reshuffled or rewritten. Entries of equal size fall on different levels, so
a common length does not cause skew. The driver collects only one count per size and partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm import batches
from shelfcast.llm.bpe import ID_TYPE, BytePairCodec
from shelfcast.llm.corpus import select_id_and_text, make_temp_column_name
from shelfcast.llm.encoding import encode_batches
from shelfcast.llm.scratch import SaveFn, scratch_tables
from shelfcast.sources.small_tables import create_small_table
from shelfcast.sources.workspace import materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PLACEMENTS_SCHEMA = (
    "key long, sequence_id long, offset long, size int, part int, rank long"
)
_MOVES_SCHEMA = "is_piece boolean, size int, part int, first long, entries long, depth long, change int"


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and packed ``token_ids`` for each piece.

    Each document is tokenized and terminated with ``end_id``, so a null or empty text is one token.
    Only documents longer than ``capacity`` are split. Duplicate rows each produce their own pieces.
    """
    codec = BytePairCodec(tokenizer_path)

    def tokenize_and_split(texts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encode_batches(codec, texts):
            ids, offsets = batches.unpack(batch["token_ids"], ID_TYPE)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_index = batches.get_run_ids(piece_counts)
            piece_index = batches.get_run_positions(piece_counts)
            length = np.minimum(
                doc_lengths[doc_index] - piece_index * capacity, capacity
            )
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_index * capacity,
                    "length": length,
                    "token_ids": batches.pack(
                        terminated_ids, batches.lengths_to_offsets(length)
                    ),
                }
            )

    return select_id_and_text(docs, text_column).mapInArrow(
        tokenize_and_split, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, length_column: str = "length"
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, keeping all other columns.

    Offsets are contiguous from 0. Ties in length are broken by a row hash, so the packing does not
    depend on partitioning. A length that is null or outside 1 to ``capacity`` raises an error.
    Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    key = make_temp_column_name(pieces, "key")
    tiebreaker = make_temp_column_name(pieces, "tie")
    key_columns = {
        key: monotonically_increasing_id(),
        tiebreaker: xxhash64(*_get_hashable_columns(pieces)),
    }
    keyed = materialize(pieces.withColumns(key_columns))
    length = col(length_column)
    size = when(length.between(1, capacity), length.cast("int")).otherwise(
        raise_error(f"Every length must be from 1 to {capacity}")
    )
    entries = keyed.select(size, key, tiebreaker).toDF("size", "key", "tie")
    rounds = [create_small_table(spark, [], _PLACEMENTS_SCHEMA)]
    gaps = []
    n_sequences = 0
    with scratch_tables(spark) as save:
        ranked, pending_runs = _range_sorted(entries, ["tie", "key"], save)
        while pending_runs:
            plan = _PackingRound(pending_runs, gaps, capacity)
            round_placements = plan.settle(ranked, rounds[-1], first_new=n_sequences)
            round_placements, gaps = _range_sorted(
                round_placements, ["sequence_id", "offset"], save
            )
            rounds.append(round_placements)
            pending_runs, n_sequences = plan.still_waiting, n_sequences + plan.opened
        all_rounds = reduce(DataFrame.unionByName, rounds)
        placements = materialize(
            all_rounds.select("key", "sequence_id", "offset").dropna()
        )
    return keyed.join(placements.withColumnRenamed("key", key), key).drop(
        key, tiebreaker
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["token_ids"], lit(b""), lambda acc, x: concat(acc, x)).alias(
            "token_ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


class _Run(NamedTuple):
    """A run of ``entries`` equal-size rows in sorted partition ``part``, from rank ``first``."""

    size: int
    part: int
    first: int
    entries: int

    def split(self, count: int) -> tuple[_Run, _Run]:
        remainder = self._replace(
            first=self.first + count, entries=self.entries - count
        )
        return self._replace(entries=count), remainder


def _range_sorted(
    table: DataFrame, ties: list[str], save: SaveFn
) -> tuple[DataFrame, list[_Run]]:
    """Return the table ranked by descending size, along with its runs.

    The number of runs is at most the number of distinct sizes plus the number of partitions.
    """
    rank_columns = {"part": spark_partition_id(), "rank": monotonically_increasing_id()}
    ranked = save(table.orderBy(desc("size"), *ties).withColumns(rank_columns))
    runs = (
        ranked.filter("size > 0")
        .groupBy("size", "part")
        .agg(F.min("rank"), F.count("*"))
    )
    return ranked, [_Run(*row) for row in runs.collect()]


class _PackingRound:
    """The plan for one packing round, computed from the runs of pieces and gaps.

    A gap is pushed once for each time the longest pending piece fits into it, so that short pieces
    do not each need their own round.
    """

    def __init__(self, pieces: list[_Run], gaps: list[_Run], capacity: int) -> None:
        lengths = [run.size for run in pieces]
        self._capacity = capacity
        self._shortest = min(lengths)
        self._longest = max(lengths)
        self._pieces_per_opened = capacity // self._longest
        runs = [(True, run) for run in pieces] + [(False, run) for run in gaps]
        runs.sort(key=lambda entry: (-entry[1].size, entry[0], entry[1].first))

        self._moves, pops, depth, min_depth = [], [], 0, 0
        for is_piece, run in runs:
            depth_delta = -1 if is_piece else max(run.size // self._longest, 1)
            if is_piece:
                pops.append((run, depth, min_depth))
            else:
                self._moves.append((False, *run, depth, depth_delta))
            depth += run.entries * depth_delta
            min_depth = min(min_depth, depth)
        # Open sequences only for the longer pieces, since short ones may fit in the leftover gaps.
        large_size_runs = [
            (is_piece, run) for is_piece, run in runs if 2 * run.size >= self._longest
        ]
        self.opened = min(
            _min_sequences_needed(large_size_runs, capacity),
            -(min_depth // self._pieces_per_opened),
        )

        self._floor = min(depth - run.entries for run, depth, _ in pops)
        self.still_waiting, new_slots = [], self.opened * self._pieces_per_opened
        # A run's first pieces empty the stack, the next go to new sequences, the rest are deferred.
        for run, depth, min_depth in pops:
            assigned, deferred = run.split(
                min(run.entries, depth - min(min_depth, -new_slots))
            )
            if assigned.entries:
                self._moves.append((True, *assigned, depth, -1))
            if deferred.entries:
                self.still_waiting.append(deferred)

    def settle(
        self, pieces: DataFrame, last_round: DataFrame, first_new: int
    ) -> DataFrame:
        """Assign contiguous offsets. Each sequence's last row holds its remaining gap ``size``."""
        gaps = last_round.filter(col("size") >= self._shortest)
        sentinel_rows = gaps.select(
            "sequence_id", col("size").alias("room"), lit(0).alias("size")
        )
        assignments = self._claims(
            pieces.filter(col("size") <= self._longest), gaps, first_new
        )
        sequence_window = Window.partitionBy("sequence_id").orderBy(
            desc("size"), "rank"
        )
        free_space = col("room") - F.sum("size").over(sequence_window)
        return assignments.unionByName(sentinel_rows, allowMissingColumns=True).select(
            "key",
            "sequence_id",
            (self._capacity - free_space - col("size")).alias("offset"),
            when(
                lead("size").over(sequence_window).isNull(), free_space.cast("int")
            ).alias("size"),
        )

    def _claims(self, pieces: DataFrame, gaps: DataFrame, first_new: int) -> DataFrame:
        """Return each assigned piece with its gap's ``sequence_id`` and free space (``room``)."""
        common_columns = ("size", "part", "rank")
        entries = pieces.select(*common_columns, "key", lit(True).alias("is_piece"))
        entries = entries.union(gaps.select(*common_columns, "sequence_id", lit(False)))
        stack_ops = broadcast(
            create_small_table(entries.sparkSession, self._moves, _MOVES_SCHEMA)
        )
        run_position = col("rank") - col("first")
        depth_before = col("depth") + run_position * col("change")
        depth_after = depth_before + col("change")
        # Skip levels at or below self._floor, since no piece pops them.
        low = greatest(least(depth_before, depth_after), lit(self._floor))
        high = greatest(depth_before, depth_after)
        levels = (
            entries.join(stack_ops, ["is_piece", "size", "part"])
            .filter(run_position.between(0, col("entries") - 1) & (low < high))
            .select(*entries.columns, explode(sequence(low + 1, high)).alias("level"))
        )
        level_window = Window.partitionBy("level").orderBy(desc("size"), "is_piece")
        gap_columns = {
            "gap": lag("key").over(level_window),
            "room": lag("size").over(level_window),
        }
        with_gaps = levels.withColumns(gap_columns)
        # Pieces with no matching gap are on levels 0, -1, -2, ..., longest first.
        new_sequence_index = call_function(
            "div", -col("level"), lit(self._pieces_per_opened)
        )
        return with_gaps.filter("is_piece").select(
            "key",
            "size",
            "rank",
            coalesce("gap", new_sequence_index + first_new).alias("sequence_id"),
            coalesce("room", lit(self._capacity)).alias("room"),
        )


def _min_sequences_needed(runs: list[tuple[bool, _Run]], capacity: int) -> int:
    """Return a lower bound on the number of new sequences needed.

    For each size, compare the space and slots required by pieces at least that large with what the
    gaps at least that large provide. New sequences must cover any shortfall.
    """
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_piece, run in runs:
        counts[int(is_piece), run.size] += run.entries
    gaps, pieces = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
    excess_tokens = np.cumsum(
        ((counts[1] - counts[0]) * np.arange(capacity + 1))[::-1]
    ).max()
    slot_bounds = (
        -((gaps[size::size].sum() - pieces[size]) // (capacity // size))
        for size in np.flatnonzero(counts[1])
    )
    return int(max(0, -(-excess_tokens // capacity), *slot_bounds))


def _get_hashable_columns(table: DataFrame) -> list[Column]:
    return [
        table[index]
        for index, (_, dtype) in enumerate(table.dtypes)
        if "map<" not in dtype
    ]
