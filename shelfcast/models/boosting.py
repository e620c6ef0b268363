"""Gradient boosting for squared error, with one Spark job per level of each tree.

Tasks aggregate cell weights and residuals by node and bin, and each split is chosen from the merged
histograms. The split rules match MLlib's ``GBTRegressor``, but its split search is quadratic in the
number of categories, whereas this one needs a single sort.

Task code is defined in nested functions so that executors do not need this package installed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel

from shelfcast.models.cell_blocks import CellBlocks
from shelfcast.models.tree_settings import TreeSettings

ROOT = 1
# Each residual RDD derives from the last. Recompute from source at this interval to bound lineage.
TREES_PER_LINEAGE = 40
_ROUNDING_TOLERANCE = 1e-10
_NODES_PER_BYTE = 8


@dataclass(frozen=True)
class NodeSplit:
    """A node's split: the predictor slot, a mask of bins that go left, and variance reduction."""

    slot: int
    goes_left: np.ndarray
    gain: float


@dataclass(frozen=True)
class Tree:
    """A regression tree in which node ``n`` has children ``2n`` and ``2n + 1``.

    ``totals`` holds each node's total weight and weighted residual sum.
    """

    weight: float
    totals: dict[int, np.ndarray] = field(default_factory=dict)
    cuts: dict[int, NodeSplit] = field(default_factory=dict)

    def mean(self, node: int) -> float:
        weight, total = self.totals[node]
        return float(total / weight) if weight else 0.0

    def routes(self) -> dict[int, tuple[int, np.ndarray]]:
        return {
            node: (split.slot, np.packbits(split.goes_left))
            for node, split in self.cuts.items()
        }

    def leaf_values(self) -> dict[int, float]:
        return {
            node: self.weight * self.mean(node)
            for node in self.totals.keys() - self.cuts
        }


def fit_ensemble(cells: CellBlocks, settings: TreeSettings) -> list[Tree]:
    """Fit an ensemble. The first tree fits the labels, and later trees fit the residuals."""
    trees, broadcasts, cached_rdds = [], [], []
    try:
        for tree_index in range(settings.n_estimators):
            if tree_index % TREES_PER_LINEAGE:
                blocks = _update_residuals(cached_rdds[-1], broadcasts[-1:])
            else:
                blocks = _update_residuals(cells.blocks, broadcasts.copy())
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            tree = _grow_tree(blocks, cells, settings, tree_index)
            trees.append(tree)
            broadcasts.append(
                blocks.context.broadcast((tree.routes(), tree.leaf_values()))
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for resource in (*cached_rdds, *broadcasts):
            resource.unpersist()
    return trees


def find_best_split(
    slot: int, histogram: np.ndarray, is_ordered: bool, least_rows: float
) -> NodeSplit | None:
    """Find the best split in a predictor's (weights, sums) histogram. Empty categories go right.

    The optimal subset is always a prefix of the categories sorted by mean (Fisher, 1958).
    """
    weights, sums = histogram
    order = np.flatnonzero(weights)
    if len(order) < 2:
        return None
    if not is_ordered:
        order = order[np.argsort(sums[order] / weights[order], kind="stable")]
    cumulative = histogram[:, order].cumsum(axis=1)
    left = cumulative[:, :-1]
    right = cumulative[:, -1:] - cumulative[:, :-1]
    left_mean = left[1] / left[0]
    right_mean = right[1] / right[0]
    mean_diff = np.abs(left_mean - right_mean)
    is_valid = (np.minimum(left[0], right[0]) >= least_rows) & (
        mean_diff > _ROUNDING_TOLERANCE * np.abs(left_mean)
    )
    if not is_valid.any():
        return None
    gains = np.where(
        is_valid, left[0] * right[0] * (mean_diff / cumulative[0, -1]) ** 2, -1
    )
    best_index = int(gains.argmax())
    goes_left = np.zeros(len(weights), bool)
    goes_left[
        slice(order[best_index] + 1) if is_ordered else order[: best_index + 1]
    ] = True
    return NodeSplit(slot, goes_left, float(gains[best_index]))


def _grow_tree(
    blocks: RDD, cells: CellBlocks, settings: TreeSettings, number: int
) -> Tree:
    """Grow one tree level by level, using histogram subtraction.

    Only the lower-weight child's histogram is computed; its sibling's is derived from the parent's.
    """
    rng = np.random.default_rng([settings.seed % 2**64, number])
    sampling = rng.integers(2**64, dtype=np.uint64) | np.uint64(1), settings.subsample
    # The gradient of squared error is twice the residual.
    tree = Tree(2 * settings.learning_rate if number else 1.0)
    level_hists = _compute_histograms(blocks, cells.widths, tree, [ROOT], sampling)
    tree.totals[ROOT] = level_hists[ROOT][:, : cells.widths[0]].sum(axis=1)
    for depth in range(1, settings.depth + 1):
        smaller_children = []
        for node, histogram in level_hists.items():
            slot_hists = np.split(histogram, np.cumsum(cells.widths)[:-1], axis=1)
            if split := _choose_node_split(slot_hists, cells, settings, rng):
                tree.cuts[node] = split
                children = {2 * node: split.goes_left, 2 * node + 1: ~split.goes_left}
                for child, bin_mask in children.items():
                    tree.totals[child] = slot_hists[split.slot][:, bin_mask].sum(axis=1)
                smaller_children.append(
                    min(children, key=lambda child: tree.totals[child][0])
                )
        if not smaller_children or depth == settings.depth:
            break
        child_hists = _compute_histograms(
            blocks, cells.widths, tree, smaller_children, sampling
        )
        level_hists = child_hists | {
            node ^ 1: level_hists[node // 2] - hist
            for node, hist in child_hists.items()
        }
    return tree


def _choose_node_split(
    slot_hists: list[np.ndarray],
    cells: CellBlocks,
    settings: TreeSettings,
    rng: np.random.Generator,
) -> NodeSplit | None:
    """Choose a node's best split. Ties within rounding tolerance go to the first predictor."""
    sampled_slots = rng.permutation(len(slot_hists))[
        : math.ceil(settings.colsample_bynode * len(slot_hists))
    ]
    candidates = (
        find_best_split(
            slot,
            slot_hists[slot],
            slot in cells.thresholds,
            settings.min_child_samples - 0.5,
        )
        for slot in sorted(sampled_slots.tolist())
    )
    splits = [
        split for split in candidates if split and split.gain >= settings.min_info_gain
    ]
    max_gain = max((split.gain for split in splits), default=0)
    return next(
        (
            split
            for split in splits
            if split.gain >= max_gain * (1 - _ROUNDING_TOLERANCE)
        ),
        None,
    )


def _make_router() -> (
    Callable[..., Iterator[tuple[list[int], np.ndarray | slice, np.ndarray]]]
):
    """Build a function that routes cells to target nodes, yielding (nodes, indices, bits) groups.

    ``indices`` selects the cells that reach the group's common ancestor. For each of them, ``bits``
    flags the target node it reaches, if any. It is a single scalar if no split lies in between.
    Splits are evaluated per bin combination, so each cell needs only one lookup per bundle.
    """

    def goes_left(route: tuple[int, np.ndarray], bins: dict) -> np.ndarray:
        slot, packed_mask = route
        return np.unpackbits(packed_mask).take(bins[slot])

    def compute_node_bits(
        bundles: list[tuple],
        routes: dict,
        ancestor: int,
        nodes: list[int],
        indices: np.ndarray | slice,
    ) -> np.ndarray:
        exclusion_masks = defaultdict(lambda: np.zeros(2, np.uint8))
        for bit, node in enumerate(nodes):
            while node != ancestor:
                node, is_right_child = divmod(node, 2)
                exclusion_masks[node][is_right_child] |= 1 << bit
        bits = np.uint8((1 << len(nodes)) - 1)
        for combination_ids, bins in bundles:
            splits = [split for split in exclusion_masks if routes[split][0] in bins]
            if excluded := [
                exclusion_masks[split].take(goes_left(routes[split], bins))
                for split in splits
            ]:
                bits = bits & (~np.bitwise_or.reduce(excluded)).take(
                    combination_ids[indices]
                )
        return bits

    def route_cells(
        bundles: list[tuple], routes: dict, target_nodes: Sequence[int]
    ) -> Iterator[tuple]:
        stack = [(ROOT, list(target_nodes), slice(None))]
        while stack:
            ancestor, nodes, indices = stack.pop()
            if len(nodes) <= _NODES_PER_BYTE:
                yield nodes, indices, compute_node_bits(
                    bundles, routes, ancestor, nodes, indices
                )
                continue
            combination_ids, bins = next(
                bundle for bundle in bundles if routes[ancestor][0] in bundle[1]
            )
            left_mask = (
                goes_left(routes[ancestor], bins)
                .view(bool)
                .take(combination_ids[indices])
            )
            for child, mask in (
                (2 * ancestor, left_mask),
                (2 * ancestor + 1, ~left_mask),
            ):
                depth = child.bit_length()
                if descendants := [
                    node for node in nodes if node >> node.bit_length() - depth == child
                ]:
                    matches = np.flatnonzero(mask)
                    stack.append(
                        (
                            child,
                            descendants,
                            matches if ancestor == ROOT else indices.take(matches),
                        )
                    )

    return route_cells


def _compute_histograms(
    blocks: RDD,
    bins_per_slot: list[int],
    tree: Tree,
    nodes: list[int],
    sampling: tuple[np.uint64, float],
) -> dict[int, np.ndarray]:
    """Compute each node's (weights, sums) histogram, with all predictors' bins concatenated."""
    route_cells = _make_router()
    routes = tree.routes()
    offsets = np.cumsum([0, *bins_per_slot])
    hash_multiplier, sample_rate = sampling

    def iter_node_indices(
        bundles: list[tuple],
    ) -> Iterator[tuple[int, np.ndarray | slice]]:
        for group, indices, bits in route_cells(bundles, routes, nodes):
            if np.isscalar(bits):
                yield group[0], indices
                continue
            for bit, node in enumerate(group):
                matches = np.flatnonzero(bits == 1 << bit)
                yield node, (
                    matches if isinstance(indices, slice) else indices.take(matches)
                )

    def accumulate_bundle(
        histogram: np.ndarray, bins: dict, combination_stats: list[np.ndarray]
    ) -> None:
        nonempty = np.flatnonzero(combination_stats[0])
        if not len(nonempty):
            return
        stats = [stat.take(nonempty) for stat in combination_stats]
        for slot, column in bins.items():
            bin_ids = column.take(nonempty).astype(np.intp)
            min_bin = bin_ids.min()
            start = offsets[slot] + min_bin
            relative_bins = bin_ids - min_bin
            for totals, stat in zip(histogram, stats):
                bin_sums = np.bincount(relative_bins, stat)
                totals[start : start + len(bin_sums)] += bin_sums

    def aggregate_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        local_hists = {node: np.zeros((2, offsets[-1])) for node in nodes}
        for bundles, weights, hashes, residuals in partition:
            if sample_rate < 1:
                weights = weights * (hashes * hash_multiplier < sample_rate * 2.0**64)
            for node, indices in iter_node_indices(bundles):
                node_weights = weights[indices].astype(float)
                stats = node_weights, node_weights * residuals[indices]
                for combination_ids, bins in bundles:
                    selected_ids = combination_ids[indices].astype(np.intp)
                    accumulate_bundle(
                        local_hists[node],
                        bins,
                        [np.bincount(selected_ids, stat) for stat in stats],
                    )
        for node, histogram in local_hists.items():
            nonempty = np.flatnonzero(histogram[0]).astype(np.int32)
            yield node, nonempty, histogram[:, nonempty]

    histograms = {node: np.zeros((2, offsets[-1])) for node in nodes}
    for node, nonempty, partial_hist in blocks.mapPartitions(
        aggregate_partition
    ).collect():
        histograms[node][:, nonempty] += partial_hist
    return histograms


def _update_residuals(blocks: RDD, trees: list[Broadcast]) -> RDD:
    """Subtract the given trees' predictions from each block's residuals."""
    route_cells = _make_router()

    def subtract_predictions(block: tuple) -> tuple:
        bundles, weights, hashes, residuals = block
        residuals = residuals.copy()
        for routes, leaf_values in (tree.value for tree in trees):
            for leaves, indices, bits in route_cells(bundles, routes, leaf_values):
                value_by_mask = np.zeros(1 << len(leaves))
                value_by_mask[1 << np.arange(len(leaves))] = [
                    leaf_values[leaf] for leaf in leaves
                ]
                residuals[indices] -= value_by_mask.take(bits)
        return bundles, weights, hashes, residuals

    return blocks.map(subtract_predictions)
