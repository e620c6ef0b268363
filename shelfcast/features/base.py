"""Base classes for features."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession

NUMERIC = "numeric"
CATEGORICAL = "categorical"


class Feature(ABC):
    """A transformation that adds ``output_column`` to the weekly panel.

    ``output_type`` is ``NUMERIC`` or ``CATEGORICAL``, and determines how models treat the column.
    Unless ``reads_other_rows`` is set (e.g. for lags), it may be built on the requested weeks only.
    """

    output_column: str
    output_type: str
    reads_other_rows: bool = True

    @abstractmethod
    def build(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the output column added."""

    def learn(self, history: DataFrame) -> Feature:
        """Return this feature with its statistics fitted on ``history``, for use on new weeks."""
        return self

    def write_statistics(self, path: str) -> None:
        """Save the statistics fitted by ``learn`` to a new directory."""

    def read_statistics(self, spark: SparkSession, path: str) -> Feature:
        """Return this feature with the statistics saved by ``write_statistics``."""
        return self

    def __repr__(self) -> str:
        """Return the class name and settings. Changes to it invalidate a saved feature stage."""
        settings = (
            f"{k}={v!r}" for k, v in vars(self).items() if not k.startswith("_")
        )
        return f"{type(self).__name__}({', '.join(settings)})"


class RowFeature(Feature):
    """A feature defined by a single column expression."""

    @abstractmethod
    def expression(self) -> Column:
        """Return the expression that computes the output column."""

    def build(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.output_column, self.expression())
