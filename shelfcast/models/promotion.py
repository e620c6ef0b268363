"""Champion/challenger model promotion: the active run and its promotion history."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from shelfcast.config import ModelConfig
from shelfcast.models.base import PREDICTION
from shelfcast.models.evaluation import squared
from shelfcast.models.runs import RunStore, UnknownRunError
from shelfcast.models.tuning import track
from shelfcast.operators.selection import Split
from shelfcast.sources.files import create_json, join_path, list_names, read_json
from shelfcast.sources.workspace import materialize


class ModelRegistry:
    """An append-only log of promotion decisions, stored alongside the runs in ``folder``.

    The latest entry determines the active model. Nothing is overwritten, so earlier models can
    still be loaded and promoted again.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.runs = RunStore(spark, folder)
        self._spark = spark
        self._log = join_path(folder, "decisions")

    def decisions(self) -> list[dict[str, Any]]:
        file_names = list_names(self._spark, self._log)
        return [
            read_json(self._spark, join_path(self._log, name)) for name in file_names
        ]

    def run_id(self) -> str | None:
        decisions = self.decisions()
        return decisions[-1]["in_use"] if decisions else None

    def appoint(self, run_id: str) -> None:
        """Promote a run's model without evaluating it against the champion."""
        self.runs.model_folder(run_id)
        self._record(len(self.decisions()), {"in_use": run_id})

    def challenge(self, split: Split, config: ModelConfig) -> DataFrame:
        """Train and track a challenger, promoting it only if its test MSE is strictly lower.

        Returns the test rows with both models' predictions and a ``challenger_wins`` column.
        """
        history = self.decisions()
        if not history:
            raise UnknownRunError(f"No model has been put in use in {self._log}")
        champion = history[-1]["in_use"]
        challenger = track(self.runs, split, config, keep_predictions=True).run_id
        scored_df = self.runs.predictions(challenger)
        scored_df = scored_df.withColumnRenamed(PREDICTION, "challenger_prediction")
        scored_df = self.runs.load_model(champion).predict(scored_df)
        scored_df = materialize(
            scored_df.withColumnRenamed(PREDICTION, "champion_prediction")
        )

        run_ids = {"champion": champion, "challenger": challenger}
        actual = col(split.columns.target)
        residuals = {role: actual - col(f"{role}_prediction") for role in run_ids}
        metrics = scored_df.agg(
            *(
                avg(squared(residual)).alias(f"{role}_mse")
                for role, residual in residuals.items()
            )
        ).first()
        promoted = None not in metrics and metrics.challenger_mse < metrics.champion_mse
        outcome = {
            "challenger_wins": promoted,
            "in_use": challenger if promoted else champion,
        }
        self._record(len(history), run_ids | metrics.asDict() | outcome)
        return scored_df.withColumn("challenger_wins", lit(promoted))

    def _record(self, version: int, decision: dict[str, Any]) -> None:
        create_json(self._spark, join_path(self._log, f"{version:010d}.json"), decision)
