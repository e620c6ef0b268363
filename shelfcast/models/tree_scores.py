"""Vectorized scoring of encoded batches, with one table lookup per predictor for all trees.

Each predictor value maps to a bitmask of reachable leaves. The bitwise AND of a row's masks has
exactly one bit set per tree, identifying its exit leaf (QuickScorer; Lucchese et al., 2015).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

StagedPredictor = Callable[[Mapping[int, pa.Array]], Iterator[np.ndarray]]

_LEAVES_PER_BYTE = 8


@dataclass(frozen=True, eq=False)
class Node:
    """A tree node with its ``path`` from the root, as (ancestor, goes left) pairs.

    ``limit`` is the threshold of a numeric split, a boolean mask of the categories that go left
    in a categorical split, or None for a leaf.
    """

    id: int
    number: int
    rows: float
    mean: float
    gain: float
    slot: int
    limit: float | np.ndarray | None
    path: tuple[tuple[Node, bool], ...]


def read_trees(nodes_df: DataFrame) -> list[list[Node]]:
    """Parse MLlib's node table into trees. Node number ``n`` has children ``2n`` and ``2n + 1``."""
    table = (
        nodes_df.select("treeID", "nodeData.*")
        .select("*", "split.*")
        .drop("split")
        .toArrow()
    )
    splits = table["leftCategoriesOrThreshold"]
    records = table.drop_columns("leftCategoriesOrThreshold").to_pylist()
    node_data = {
        (row["treeID"], row["id"]): (row, split) for row, split in zip(records, splits)
    }

    def walk(tree_id: int, node_id: int, number: int, path: tuple) -> Iterator[Node]:
        row, split = node_data[tree_id, node_id]
        if row["leftChild"] < 0:
            split_rule = None
        elif row["numCategories"] < 0:
            split_rule = split[0].as_py()
        else:
            split_rule = np.zeros(row["numCategories"], bool)
            split_rule[split.values.to_numpy().astype(np.intp)] = True
        stats = row["impurityStats"][0], row["prediction"], row["gain"]
        node = Node(node_id, number, *stats, row["featureIndex"], split_rule, path)
        yield node
        if split_rule is not None:
            yield from walk(
                tree_id, row["leftChild"], 2 * number, (*path, (node, True))
            )
            yield from walk(
                tree_id, row["rightChild"], 2 * number + 1, (*path, (node, False))
            )

    return [
        list(walk(tree_id, 0, 1, ()))
        for tree_id in sorted({tid for tid, _ in node_data})
    ]


def build_staged_predictor(
    trees: list[list[Node]], tree_weights: Sequence[float]
) -> StagedPredictor:
    """Build an executor-side function yielding a batch's cumulative predictions after each tree."""
    split_points, num_bins = defaultdict(list), {}
    for node in (node for nodes in trees for node in nodes if node.limit is not None):
        if np.isscalar(node.limit):
            split_points[node.slot].append(node.limit)
        else:
            num_bins[node.slot] = len(node.limit)
    thresholds = {slot: np.unique(points) for slot, points in split_points.items()}
    num_bins |= {slot: len(points) + 1 for slot, points in thresholds.items()}

    def get_left_bin_mask(split: Node) -> np.ndarray:
        if split.slot not in thresholds:
            return split.limit
        return np.append(thresholds[split.slot] <= split.limit, False)

    leaves = [[node for node in nodes if node.limit is None] for nodes in trees]
    offsets = np.cumsum(
        [0, *(-(-len(nodes) // _LEAVES_PER_BYTE) for nodes in leaves)]
    ).tolist()
    scores = np.zeros((offsets[-1], 1 << _LEAVES_PER_BYTE))
    leaf_mask = np.zeros(offsets[-1], np.uint8)
    unreachable = {
        slot: np.zeros((offsets[-1], size), np.uint8) for slot, size in num_bins.items()
    }
    for start, tree_leaves, weight in zip(offsets, leaves, tree_weights):
        for index, leaf in enumerate(tree_leaves):
            byte, bit = start + index // _LEAVES_PER_BYTE, np.uint8(
                1 << index % _LEAVES_PER_BYTE
            )
            scores[byte, bit] = leaf.mean * weight
            leaf_mask[byte] |= bit
            for split, goes_left in leaf.path:
                unreachable[split.slot][byte] |= (
                    get_left_bin_mask(split) != goes_left
                ) * bit
    reachable = {
        slot: np.ascontiguousarray(~masks.T) for slot, masks in unreachable.items()
    }

    def predict_staged(slots: Mapping[int, pa.Array]) -> Iterator[np.ndarray]:
        row_masks = np.tile(leaf_mask, (max(map(len, slots.values())), 1))
        for slot, masks in reachable.items():
            x = slots[slot].to_numpy()
            row_masks &= masks.take(
                thresholds[slot].searchsorted(x) if slot in thresholds else x, 0
            )
        predictions = np.zeros(len(row_masks))
        for start, end in zip(offsets, offsets[1:]):
            for byte in range(start, end):
                predictions = predictions + scores[byte].take(row_masks[:, byte])
            yield predictions

    return predict_staged
