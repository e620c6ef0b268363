"""Tests that routing cells through a tree takes one lookup per node group, not one per split."""

from types import SimpleNamespace

import numpy as np
import pytest

from shelfcast.models import boosting


class ReadCountingArray:
    def __init__(self, values):
        self.values, self.reads = values, 0

    def __getitem__(self, indices):
        self.reads += 1
        return self.values[indices]


@pytest.mark.parametrize(
    ("splits", "most_reads"),
    [
        ([], 0),
        (range(1, 8), 2),
        (range(1, 32), 11),
        ([2**depth for depth in range(12)], 7),
    ],
)
def test_residual_update_subtracts_leaf_values_with_bounded_lookups(splits, most_reads):
    rng = np.random.default_rng(3)
    bundles = [
        (
            ReadCountingArray(rng.integers(50, size=500)),
            {slot: rng.integers(20, size=50)},
        )
        for slot in range(2)
    ]
    node_splits = {node: (i % 2, rng.random(20) < 0.7) for i, node in enumerate(splits)}
    leaves = {
        boosting.ROOT,
        *(2 * node + side for node in node_splits for side in (0, 1)),
    } - set(node_splits)
    routes = {
        node: (slot, np.packbits(left_mask))
        for node, (slot, left_mask) in node_splits.items()
    }
    tree = SimpleNamespace(value=(routes, {leaf: float(leaf) for leaf in leaves}))
    stub_rdd = SimpleNamespace(
        map=lambda func: func((bundles, None, None, np.zeros(500)))
    )

    def find_leaf(cell):
        node = boosting.ROOT
        while node in node_splits:
            slot, left_mask = node_splits[node]
            codes, bins = bundles[slot]
            node = 2 * node + (not left_mask[bins[slot][codes.values[cell]]])
        return node

    *_, residuals = boosting._update_residuals(stub_rdd, [tree])

    assert residuals.tolist() == [-find_leaf(cell) for cell in range(500)]
    assert sum(codes.reads for codes, _ in bundles) <= most_reads
