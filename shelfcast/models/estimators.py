"""Adapter for fitting any MLlib regression estimator on the one-hot design matrix."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, monotonically_increasing_id

from shelfcast.config import ModelColumns
from shelfcast.models.base import (
    PREDICTION,
    FittedModel,
    NoTrainRowsError,
    Regressor,
    to_numeric_input,
)
from shelfcast.models.one_hot import OneHotLayout
from shelfcast.operators.tasks import estimate_task_count
from shelfcast.sources.files import join_path

_FEATURES, _LABEL = "_features", "_label"
_RUNS_PER_TASK = 500


class OneHotRegressor(Regressor):
    """Wraps a copy of an MLlib estimator, with ``params`` overriding its parameters by name."""

    def __init__(
        self, estimator: Estimator, /, missing_value: float | None = None, **params: Any
    ) -> None:
        unknown = sorted(name for name in params if not estimator.hasParam(name))
        if unknown:
            raise ValueError(
                f"Unknown model parameters {unknown} for {type(estimator).__name__}"
            )
        column_params = {
            "featuresCol": _FEATURES,
            "labelCol": _LABEL,
            "predictionCol": PREDICTION,
        }
        self._estimator = estimator.copy(
            {
                estimator.getParam(name): value
                for name, value in {**params, **column_params}.items()
            }
        )
        self._missing_value = missing_value
        self.params = {
            param.name: value
            for param, value in self._estimator.extractParamMap().items()
            if param.name not in column_params
        }

    @property
    def name(self) -> str:
        return type(self._estimator).__name__

    def fit(self, train_df: DataFrame, columns: ModelColumns) -> OneHotModel:
        layout = OneHotLayout.fit(train_df, columns)
        label = to_numeric_input(columns.target).alias(_LABEL)
        encoded_df = layout.encode(
            train_df, _FEATURES, self._missing_value, keep=[label]
        )
        if not (row_count := encoded_df.count()):
            raise NoTrainRowsError()
        if num_tasks := estimate_task_count(train_df.sparkSession, row_count):
            # Estimators hold each partition uncompressed in memory. Repartitioning by chunks of
            # consecutive rows avoids the sort that a round-robin repartition needs.
            chunk_id = monotonically_increasing_id() / max(
                1, row_count // num_tasks // _RUNS_PER_TASK
            )
            encoded_df = encoded_df.repartition(num_tasks, floor(chunk_id))
        model = PipelineModel([self._estimator.fit(encoded_df)])
        return OneHotModel(layout, model, self._missing_value)


@dataclass(frozen=True)
class OneHotModel(FittedModel):
    """A fitted MLlib model and the one-hot layout of its features."""

    layout: OneHotLayout
    model: PipelineModel
    missing_value: float | None

    def predict(self, df: DataFrame) -> DataFrame:
        encoded_df = self.layout.encode(df, _FEATURES, self.missing_value)
        return self.model.transform(encoded_df).drop(_FEATURES)

    def write_parts(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        self.model.save(join_path(folder, "estimator"))
        return {
            "layout": self.layout.write_parts(folder),
            "missing_value": self.missing_value,
        }

    @classmethod
    def read_parts(
        cls, spark: SparkSession, folder: str, metadata: dict
    ) -> OneHotModel:
        layout = OneHotLayout.read_parts(spark, folder, metadata["layout"])
        model = PipelineModel.load(join_path(folder, "estimator"))
        return cls(layout, model, metadata["missing_value"])
