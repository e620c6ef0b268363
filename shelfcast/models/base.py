"""Base classes for regressors and fitted models, including model persistence."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error

from shelfcast.config import ModelColumns
from shelfcast.functions.text import null_if_nan
from shelfcast.sources.files import create_json, exists, join_path, read_json

PREDICTION = "prediction"

_MODEL_METADATA_FILE = "model.json"


class NoTrainRowsError(ValueError):
    def __init__(self) -> None:
        super().__init__("There are no train rows to fit a model on")


class Regressor(ABC):
    """An estimator that produces a ``FittedModel``."""

    params: Mapping[str, Any] = {}

    @property
    def name(self) -> str:
        """The model name recorded in the runs table."""
        return type(self).__name__

    @abstractmethod
    def fit(self, train: DataFrame, columns: ModelColumns) -> FittedModel:
        """Fit a model that predicts ``columns.target`` from the predictors in ``train``."""


class FittedModel(ABC):
    """A fitted model with everything that it needs to score raw feature rows."""

    _kinds: ClassVar[dict[str, type[FittedModel]]] = {}

    def __init_subclass__(cls, **kwargs: Any) -> None:
        super().__init_subclass__(**kwargs)
        FittedModel._kinds[_get_qualified_name(cls)] = cls

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, preserving all input rows and columns."""

    def write_parts(self, spark: SparkSession, folder: str) -> Any:
        """Write large artifacts to ``folder`` and return the rest as JSON-serializable content."""
        raise NotImplementedError(f"{type(self).__name__} cannot be saved")

    @classmethod
    def read_parts(cls, spark: SparkSession, folder: str, content: Any) -> FittedModel:
        """Restore a model from the output of ``write_parts``."""
        raise NotImplementedError(f"{cls.__name__} cannot be loaded")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save to a new folder. Metadata is written last, so a partial save is never loaded."""
        metadata = {
            "kind": _get_qualified_name(type(self)),
            "content": self.write_parts(spark, folder),
        }
        create_json(spark, join_path(folder, _MODEL_METADATA_FILE), metadata)

    @staticmethod
    def load(spark: SparkSession, folder: str) -> FittedModel:
        """Load a saved model. Import its class first, as saved files never trigger imports."""
        if not exists(spark, join_path(folder, _MODEL_METADATA_FILE)):
            raise FileNotFoundError(f"No saved model in {folder}")
        metadata = read_json(spark, join_path(folder, _MODEL_METADATA_FILE))
        if metadata["kind"] not in FittedModel._kinds:
            raise LookupError(
                f"Import {metadata['kind']} before loading the model in {folder}"
            )
        return FittedModel._kinds[metadata["kind"]].read_parts(
            spark, folder, metadata["content"]
        )


def to_numeric_input(name: str, missing_value: float | None = None) -> Column:
    """Cast a column to double. Null and NaN become ``missing_value``, or fail the job if unset."""
    if missing_value is None:
        fallback = raise_error(f"{name} has missing values, which models cannot read")
    else:
        fallback = lit(float(missing_value))
    return coalesce(null_if_nan(col(name).cast("double")), fallback)


def _get_qualified_name(model_class: type) -> str:
    return f"{model_class.__module__}.{model_class.__qualname__}"
