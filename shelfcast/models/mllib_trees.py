"""Read and write tree ensembles in MLlib's persistence format, which all tree models use."""

from __future__ import annotations

import json
import uuid
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shelfcast.models.base import PREDICTION
from shelfcast.models.boosting import Tree
from shelfcast.models.cell_blocks import CellBlocks
from shelfcast.models.tree_inputs import FEATURES, LABEL, WEIGHT
from shelfcast.sources.files import join_path
from shelfcast.sources.small_tables import create_small_table

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, "
    "leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)
_PARAMS = {
    "featuresCol": FEATURES,
    "labelCol": LABEL,
    "weightCol": WEIGHT,
    "predictionCol": PREDICTION,
    "impurity": "variance",
}


def write_ensemble(
    spark: SparkSession, folder: str, trees: list[Tree], cells: CellBlocks
) -> None:
    """Write the trees to ``folder`` in a format that ``GBTRegressionModel`` can load."""

    def build_metadata(class_name: str, **extra_fields: int) -> str:
        identity = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": uuid.uuid4().hex,
        }
        params = {
            "paramMap": _PARAMS,
            "defaultParamMap": {},
            "numFeatures": len(cells.widths),
        }
        provenance = {"timestamp": 0, "sparkVersion": spark.version}
        return json.dumps(identity | params | provenance | extra_fields)

    def create_writer(rows: list[tuple], schema: str) -> DataFrameWriter:
        return create_small_table(spark, rows, schema).coalesce(1).write

    ensemble_metadata = [(build_metadata("GBTRegressionModel", numTrees=len(trees)),)]
    tree_metadata = [
        (tree_id, build_metadata("DecisionTreeRegressionModel"), tree.weight)
        for tree_id, tree in enumerate(trees)
    ]
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _nodes(tree, cells)
    ]
    create_writer(ensemble_metadata, "value string").text(join_path(folder, "metadata"))
    create_writer(tree_metadata, "treeID int, metadata string, weights double").parquet(
        join_path(folder, "treesMetadata")
    )
    create_writer(nodes, _NODE_SCHEMA).parquet(join_path(folder, "data"))


def read_weights(spark: SparkSession, folder: str) -> tuple[float, ...]:
    """Read the tree weights of the ensemble in ``folder``, ordered by tree ID."""
    tree_metadata = spark.read.parquet(join_path(folder, "treesMetadata")).collect()
    return tuple(weight for _, _, weight in sorted(tree_metadata))


def read_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_NODE_SCHEMA).parquet(join_path(folder, "data"))


def copy_ensemble(spark: SparkSession, source: str, destination: str) -> None:
    """Copy a saved ensemble to a new folder, table by table."""
    spark.read.text(join_path(source, "metadata")).write.text(
        join_path(destination, "metadata")
    )
    for table in ("treesMetadata", "data"):
        spark.read.parquet(join_path(source, table)).write.parquet(
            join_path(destination, table)
        )


def _nodes(tree: Tree, cells: CellBlocks) -> list[dict[str, Any]]:
    """Return MLlib node records in preorder. A node's impurity is its between-leaf variance."""
    node_ids = {
        node: node_id for node_id, node in enumerate(sorted(tree.totals, key=bin))
    }

    def sum_squares(node: int) -> float:
        if node in tree.cuts:
            return sum_squares(2 * node) + sum_squares(2 * node + 1)
        return tree.totals[node][1] * tree.mean(node)

    def encode_split(node: int) -> tuple:
        if node not in tree.cuts:
            return -1, [], -1
        slot = tree.cuts[node].slot
        left_bins = np.flatnonzero(tree.cuts[node].goes_left)
        if slot in cells.thresholds:
            return slot, [cells.thresholds[slot][left_bins[-1]]], -1
        return slot, left_bins.astype(float), cells.widths[slot]

    return [
        {
            "id": node_id,
            "prediction": tree.mean(node),
            "impurity": max(
                sum_squares(node) / (tree.totals[node][0] or 1) - tree.mean(node) ** 2,
                0,
            ),
            "impurityStats": [*tree.totals[node], sum_squares(node)],
            "rawCount": int(tree.totals[node][0]),
            "gain": tree.cuts[node].gain if node in tree.cuts else -1.0,
            "leftChild": node_ids.get(2 * node, -1),
            "rightChild": node_ids.get(2 * node + 1, -1),
            "split": encode_split(node),
        }
        for node, node_id in node_ids.items()
    ]
