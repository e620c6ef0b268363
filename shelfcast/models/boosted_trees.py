"""A global gradient-boosted regression ensemble trained across all series."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfcast.concurrency import map_concurrently
from shelfcast.config import ModelColumns
from shelfcast.models.base import PREDICTION, FittedModel, NoTrainRowsError, Regressor
from shelfcast.models.boosting import fit_ensemble
from shelfcast.models.cell_blocks import CellBlocks
from shelfcast.models.mllib_trees import (
    copy_ensemble,
    read_nodes,
    read_weights,
    write_ensemble,
)
from shelfcast.models.tree_inputs import LABEL, WEIGHT, Cells, TreeInputs
from shelfcast.models.tree_scores import (
    Node,
    StagedPredictor,
    read_trees,
    build_staged_predictor,
)
from shelfcast.models.tree_settings import PRESETS, TreeSettings
from shelfcast.sources.files import join_path
from shelfcast.sources.workspace import create_scratch_folder


class BoostedTrees(Regressor):
    """A built-in regressor configured from one of the ``PRESETS``, with optional overrides."""

    def __init__(self, preset: str = "xgboost", /, **params: Any) -> None:
        if preset not in PRESETS:
            raise ValueError(f"Unknown model {preset!r}; choose from {sorted(PRESETS)}")
        self.preset = preset
        self.settings = PRESETS[preset].updated(params)
        self.params = asdict(self.settings)

    @property
    def name(self) -> str:
        return self.preset

    def fit(self, train: DataFrame, columns: ModelColumns) -> TreeModel:
        return TreeTrainer(train, columns).fit(self.settings)


class TreeTrainer:
    """Fits multiple ensembles to the same data, which is encoded and aggregated only once."""

    def __init__(self, train: DataFrame, columns: ModelColumns) -> None:
        self._train = train
        self._columns = columns
        self._prepared: dict[float | None, tuple[TreeInputs, Cells]] = {}
        self._packed: dict[tuple, CellBlocks] = {}
        self._preparing = Lock()

    def fit(self, settings: TreeSettings) -> TreeModel:
        inputs, cells = self._prepare(settings)
        if not cells.target.rows:
            raise NoTrainRowsError()
        binning = self.in_effect(settings).max_bin, settings.subsample < 1
        with self._preparing:
            if (inputs, binning) not in self._packed:
                self._packed[inputs, binning] = CellBlocks.of(inputs, cells, *binning)
        spark = self._train.sparkSession
        blocks = self._packed[inputs, binning]
        folder = create_scratch_folder(spark)
        write_ensemble(spark, folder, fit_ensemble(blocks, settings), blocks)
        return TreeModel.of(spark, folder, inputs)

    def fit_all(self, candidates: Sequence[TreeSettings]) -> list[TreeModel]:
        return map_concurrently(self._train.sparkSession, self.fit, candidates)

    def cells(self, settings: TreeSettings) -> Cells:
        return self._prepare(settings)[1]

    def in_effect(self, settings: TreeSettings) -> TreeSettings:
        return settings.in_effect(self._prepare(settings)[0].codes.most_categories)

    def _prepare(self, settings: TreeSettings) -> tuple[TreeInputs, Cells]:
        cache_key = settings.missing_value
        with self._preparing:
            if cache_key not in self._prepared:
                self._prepared[cache_key] = TreeInputs.fit(
                    self._train, self._columns, cache_key
                )
        return self._prepared[cache_key]


@dataclass(frozen=True)
class TreeModel(FittedModel):
    """A fitted ensemble, stored in MLlib format in ``trees_folder``, with its category codes."""

    inputs: TreeInputs
    trees_folder: str
    tree_weights: tuple[float, ...]
    saved_nodes: DataFrame

    @classmethod
    def of(
        cls, spark: SparkSession, trees_folder: str, inputs: TreeInputs
    ) -> TreeModel:
        weights = read_weights(spark, trees_folder)
        nodes_df = read_nodes(spark, trees_folder)
        return cls(inputs, trees_folder, weights, nodes_df)

    @cached_property
    def ensemble(self) -> GBTRegressionModel:
        """The native MLlib model, loaded lazily as it holds an object per category and split."""
        reader = GBTRegressionModel.read().session(self.saved_nodes.sparkSession)
        return reader.load(self.trees_folder)

    @cached_property
    def trees(self) -> list[list[Node]]:
        return read_trees(self.saved_nodes)

    @cached_property
    def needed_slots(self) -> dict[int, str]:
        """The feature slots required for scoring (at least one), keyed by index.

        Categorical features that no split uses are skipped. Numeric features need no lookup and
        are always included so that missing values are detected.
        """
        slots = self.inputs.slots
        required = {
            node.slot
            for nodes in self.trees
            for node in nodes
            if node.limit is not None
        }
        required.update(range(len(self.inputs.columns.categorical), len(slots)))
        return {index: slots[index] for index in sorted(required or {0})}

    @cached_property
    def _scores(self) -> StagedPredictor:
        return build_staged_predictor(self.trees, self.tree_weights)

    def prediction(self) -> Column:
        """Return the prediction expression for rows already encoded by ``inputs``."""
        staged_predict = self._scores
        required_slots = self.needed_slots

        @arrow_udf("double")
        def score(*features: pa.Array) -> pa.Array:
            *_, final_predictions = staged_predict(dict(zip(required_slots, features)))
            return pa.array(final_predictions)

        return score(*required_slots.values())

    def predict(self, df: DataFrame) -> DataFrame:
        encoded_df = self.inputs.encode(df, self.needed_slots.values())
        return encoded_df.withColumn(PREDICTION, self.prediction()).drop(
            *self.inputs.slots
        )

    def error_curve(self, cells: Cells) -> list[float | None]:
        """Compute the MSE after each tree for the rows aggregated into ``cells``, in one pass."""
        if not cells.target.rows:
            return [None] * len(self.tree_weights)
        staged_predict = self._scores
        slots = self.inputs.slots

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                label, weight = batch[LABEL].to_numpy(), batch[WEIGHT].to_numpy()
                staged_preds = staged_predict(
                    dict(enumerate(batch.select(slots).columns))
                )
                sse = [(weight * (label - pred) ** 2).sum() for pred in staged_preds]
                yield pa.record_batch({"tree": range(len(sse)), "error": sse})

        partial_sse_df = cells.map_batches(
            sum_squared_errors, "tree bigint, error double"
        )
        between_cell_sse = sorted(partial_sse_df.groupBy("tree").sum("error").collect())
        return [
            error / cells.target.rows + cells.inner_mse for _, error in between_cell_sse
        ]

    def importances(self, train: Cells) -> dict[str, float]:
        """Return each predictor's share of the training error reduction, or all 0 without splits.

        Each tree is weighted by its actual error reduction. MLlib's feature importances ignore the
        learning rate, so they repeatedly credit later trees for the same residual error.
        """
        error_reductions = -np.diff([train.target.variance, *self.error_curve(train)])
        gains_by_tree = np.zeros((len(self.trees), len(self.inputs.slots)))
        for gains, nodes in zip(gains_by_tree, self.trees):
            for split in (node for node in nodes if node.limit is not None):
                gains[split.slot] += split.gain * split.rows
            gains /= gains.sum() or 1.0
        raw_importances = error_reductions.clip(min=0) @ gains_by_tree
        normalized = raw_importances / (raw_importances.sum() or 1.0)
        return dict(
            zip(self.inputs.columns.predictors, normalized.tolist(), strict=True)
        )

    def write_parts(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        copy_ensemble(spark, self.trees_folder, join_path(folder, "trees"))
        return self.inputs.write_parts(folder)

    @classmethod
    def read_parts(cls, spark: SparkSession, folder: str, content: dict) -> TreeModel:
        inputs = TreeInputs.read_parts(spark, folder, content)
        return cls.of(spark, join_path(folder, "trees"), inputs)
