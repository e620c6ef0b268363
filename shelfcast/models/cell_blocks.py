"""Cells with binned predictors, packed into NumPy blocks for repeated scans during training."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql.functions import xxhash64

from shelfcast.models.tree_inputs import LABEL, WEIGHT, Cells, TreeInputs

FEWEST_CELLS_PER_TASK = 100_000
MAX_CELLS_PER_TASK = 3_000_000
# A range partition is sorted whole but scanned block by block, so a scan task can handle several.
RANGES_PER_PASS_TASK = 3
CELLS_PER_BLOCK = 250_000
MOST_COUNTED_VALUES = 100_000
MIN_CELLS_PER_COMBINATION = 16

_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2


@dataclass(frozen=True)
class CellBlocks:
    """An RDD of (bundles, weights, hashes, labels) blocks, with the bin metadata.

    Correlated predictors, such as a store and its region, are dictionary-encoded together as a
    *bundle*: one combination ID per cell, and a per-slot lookup from combination ID to bin.

    A category's bin is its code. Numeric predictors are binned by ``thresholds``, which is keyed
    by slot index.
    """

    blocks: RDD
    widths: list[int]
    thresholds: dict[int, np.ndarray]

    @classmethod
    def of(
        cls, inputs: TreeInputs, cells: Cells, max_bin: int, with_hashes: bool
    ) -> CellBlocks:
        """Bin all cells and pack them into blocks. Random sampling requires ``with_hashes``.

        Cells are range-partitioned by the predictor with the most bins, so the per-task histograms
        barely overlap on it and their total size stays close to that of the merged histogram.
        Sorting by that predictor also keeps the number of combinations per block low. Cells are
        shuffled as serialized chunks.
        """
        slots = inputs.slots
        categorical = inputs.columns.categorical
        thresholds = {
            number: _compute_bin_thresholds(cells, slots[number], max_bin)
            for number in range(len(categorical), len(slots))
        }
        widths = [inputs.codes.by_column[name].count for name in categorical]
        widths += [len(edges) + 1 for edges in thresholds.values()]
        block_size = CELLS_PER_BLOCK
        build_bundles = _make_bundler(widths)
        partition_slot = int(np.argmax(widths))
        cores = cells.blocks.sparkSession.sparkContext.defaultParallelism
        num_ranges = _choose_range_count(cells.parts, cores)
        assign_bins = _make_binner(slots, widths, thresholds)
        assign_ranges = _make_range_partitioner(
            _count_cells_by_bin(
                cells, assign_bins, partition_slot, widths[partition_slot]
            ),
            num_ranges,
        )

        def split_by_range(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                weights = batch[WEIGHT].to_numpy()
                columns = [assign_bins(batch, number) for number in range(len(slots))]
                columns.append(weights.astype(np.min_scalar_type(weights.max())))
                columns.append(batch[LABEL].to_numpy())
                columns += (
                    [batch["_hash"].to_numpy().view(np.uint64)] if with_hashes else []
                )
                range_ids = assign_ranges(columns[partition_slot])
                order, sizes = np.argsort(range_ids, kind="stable"), np.bincount(
                    range_ids
                )
                nonempty_ranges = np.flatnonzero(sizes)
                chunks = [
                    pickle.dumps([column.take(indices) for column in columns])
                    for indices in np.split(order, sizes[nonempty_ranges].cumsum()[:-1])
                ]
                yield pa.record_batch(
                    {"range": nonempty_ranges.astype(np.int32), "piece": chunks}
                )

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = (
                pickle.loads(chunk.as_buffer())
                for batch in batches
                for chunk in batch["piece"]
            )
            columns = [np.concatenate(parts) for parts in zip(*chunks)]
            if not columns:
                return
            order = np.argsort(columns[partition_slot], kind="stable")
            for indices in np.array_split(order, math.ceil(len(order) / block_size)):
                block_columns = [column.take(indices) for column in columns]
                bins, (weights, labels, *hashes) = (
                    block_columns[: len(slots)],
                    block_columns[len(slots) :],
                )
                block = (
                    build_bundles(bins),
                    weights,
                    hashes[0] if with_hashes else None,
                    labels,
                )
                yield pa.record_batch({"block": [pickle.dumps(block)]})

        schema = "range int, piece binary"
        if with_hashes:
            chunks_df = cells.table.withColumn("_hash", xxhash64(*slots)).mapInArrow(
                split_by_range, schema
            )
        else:
            chunks_df = cells.map_batches(split_by_range, schema)
        blocks_df = chunks_df.repartitionById(num_ranges, "range").mapInArrow(
            pack_blocks, "block binary"
        )
        blocks_df = blocks_df.coalesce(
            cores * math.ceil(num_ranges / RANGES_PER_PASS_TASK / cores)
        )
        return cls(
            blocks_df.rdd.map(lambda row: pickle.loads(row[0])), widths, thresholds
        )


def _make_binner(
    slots: list[str], widths: list[int], thresholds: dict[int, np.ndarray]
) -> Callable[[pa.RecordBatch, int], np.ndarray]:
    """Return an executor-side function that bins a batch's values for a given slot index."""

    def assign_bins(batch: pa.RecordBatch, number: int) -> np.ndarray:
        values = batch[slots[number]].to_numpy()
        bins = (
            thresholds[number].searchsorted(values) if number in thresholds else values
        )
        return bins.astype(np.min_scalar_type(widths[number]))

    return assign_bins


def _count_cells_by_bin(
    cells: Cells, assign_bins: Callable, number: int, width: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(width, np.int64)
        for batch in batches:
            counts += np.bincount(assign_bins(batch, number), minlength=width)
        nonempty_bins = np.flatnonzero(counts)
        yield pa.record_batch({"bin": nonempty_bins, "cells": counts[nonempty_bins]})

    counts_df = (
        cells.map_batches(count_partition, "bin bigint, cells bigint")
        .groupBy("bin")
        .sum("cells")
    )
    bins, counts = (column.to_numpy() for column in counts_df.toArrow().columns)
    return np.bincount(bins, counts, width)


def _make_range_partitioner(
    bin_sizes: np.ndarray, num_ranges: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return an executor-side function that assigns cells to equal-sized ranges by bin.

    A bin that spans a boundary is split proportionally across the ranges it overlaps.
    """
    boundaries = np.append(0, bin_sizes.cumsum()) * (num_ranges / bin_sizes.sum())

    def assign_ranges(bins: np.ndarray) -> np.ndarray:
        start = boundaries[:-1].take(bins)
        end = boundaries[1:].take(bins)
        golden_sequence = np.arange(len(bins)) * _GOLDEN_RATIO
        positions = start + (golden_sequence - np.floor(golden_sequence)) * (
            end - start
        )
        return positions.clip(max=num_ranges - 1).astype(np.min_scalar_type(num_ranges))

    return assign_ranges


def _make_bundler(widths: list[int]) -> Callable[[list[np.ndarray]], list[tuple]]:
    """Return an executor-side function that greedily groups predictors into bundles.

    Each predictor joins the first bundle whose cardinality would stay low or unchanged.
    """
    min_cells = MIN_CELLS_PER_COMBINATION

    def dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, int]:
        encoded = pa.array(values).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)

    def build_bundles(bins: list[np.ndarray]) -> list[tuple]:
        groups = []
        for slot in sorted(range(len(bins)), key=lambda slot: -widths[slot]):
            for index, (members, combination_ids, previous_cardinality) in enumerate(
                groups
            ):
                joint_ids, cardinality = dictionary_encode(
                    combination_ids * widths[slot] + bins[slot]
                )
                if cardinality <= max(previous_cardinality, len(joint_ids) / min_cells):
                    groups[index] = [*members, slot], joint_ids, cardinality
                    break
            else:
                groups.append(([slot], *dictionary_encode(bins[slot])))
        bundles = []
        for members, combination_ids, cardinality in groups:
            representative_indices = np.empty(cardinality, np.intp)
            representative_indices[combination_ids] = np.arange(len(combination_ids))
            bins_by_slot = {
                slot: bins[slot].take(representative_indices) for slot in members
            }
            bundles.append(
                (combination_ids.astype(np.min_scalar_type(cardinality)), bins_by_slot)
            )
        return bundles

    return build_bundles


def _choose_range_count(cells: int, cores: int) -> int:
    full_wave_tasks = cores * math.ceil(cells / MAX_CELLS_PER_TASK / cores)
    return min(full_wave_tasks, math.ceil(cells / FEWEST_CELLS_PER_TASK))


def _compute_bin_thresholds(cells: Cells, slot: str, max_bin: int) -> np.ndarray:
    """Return a numeric predictor's bin thresholds: the midpoints between its distinct values.

    With more than ``max_bin`` values, midpoints are selected to give bins of roughly equal weight.
    With too many values to collect, approximate quantiles of the cells are used instead.
    """

    def sum_weights_by_value(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch[slot].dictionary_encode()
            weights = np.bincount(encoded.indices.to_numpy(), batch[WEIGHT].to_numpy())
            yield pa.record_batch({"value": encoded.dictionary, "weight": weights})

    weights_df = cells.map_batches(sum_weights_by_value, "value double, weight double")
    value_weights = (
        weights_df.groupBy("value")
        .sum("weight")
        .limit(MOST_COUNTED_VALUES + 1)
        .collect()
    )
    if len(value_weights) > MOST_COUNTED_VALUES:
        probabilities = [step / max_bin for step in range(1, max_bin)]
        return np.unique(cells.table.approxQuantile(slot, probabilities, 1e-4))
    values, weights = np.array(sorted(value_weights), float).T
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bin:
        return midpoints
    cumulative_weights = weights.cumsum()
    weight_per_bin = weights.sum() / max_bin
    thresholds = []
    for midpoint, current_weight, next_weight in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        target_weight = weight_per_bin * (len(thresholds) + 1)
        if abs(current_weight - target_weight) < abs(next_weight - target_weight):
            thresholds.append(midpoint)
    return np.array(thresholds)
