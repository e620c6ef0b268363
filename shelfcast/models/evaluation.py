"""Forecast error metrics. All rows are weighted equally, including weeks with zero sales.

Promotions are only observed through sales lines, so a promoted row never has zero units. Because of
this target leakage, models that use promotion features show lower errors than they would in planning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    var_pop,
    when,
)

from shelfcast.columns import SERIES_KEYS
from shelfcast.functions.grouping import explode_levels
from shelfcast.models.base import PREDICTION
from shelfcast.operators.selection import Split


@dataclass(frozen=True)
class TargetSummary:
    """The row count of a dataset, and the mean and variance of its target."""

    rows: int
    mean: float | None
    variance: float | None

    @classmethod
    def of(cls, df: DataFrame, target: str) -> TargetSummary:
        return cls(*df.agg(*cls.aggregates(target)).first())

    @staticmethod
    def aggregates(target: str) -> list[Column]:
        return [count("*"), avg(target), var_pop(target)]

    def mse_of_constant(self, prediction: float) -> float | None:
        """Return the MSE of a constant prediction, or None if there are no rows."""
        return self.variance + (self.mean - prediction) ** 2 if self.rows else None


@dataclass(frozen=True)
class Baseline:
    """The baseline for a split: the inference MSE of always predicting the training mean."""

    train_rows: int
    inference_rows: int
    mse: float | None

    @classmethod
    def of(cls, split: Split) -> Baseline:
        target = split.columns.target
        return cls.between(
            TargetSummary.of(split.train, target),
            TargetSummary.of(split.inference, target),
        )

    @classmethod
    def between(cls, train: TargetSummary, inference: TargetSummary) -> Baseline:
        mse = inference.mse_of_constant(train.mean) if train.rows else None
        return cls(train.rows, inference.rows, mse)


def squared(error: Column) -> Column:
    return error * error


def mean_squared_error(predictions_df: DataFrame, target: str) -> float | None:
    """Return the MSE over all rows that have a prediction, or None if there are none."""
    return predictions_df.agg(avg(squared(col(target) - col(PREDICTION)))).first()[0]


def evaluate_series_mean_baseline(split: Split) -> DataFrame:
    """Return (inference_rows, mse) for predicting each series' training mean, or 0 if it has none.

    Both sets are aggregated to a few moments per series, so no weekly rows are shuffled or joined.
    """
    target = col(split.columns.target)
    train_target, inference_target = (
        when(col("split") == name, target) for name in ("train", "inference")
    )
    bias = avg(inference_target) - coalesce(avg(train_target), lit(0.0))
    per_series_df = (
        split.labelled()
        .groupBy(*SERIES_KEYS)
        .agg(
            count(inference_target).alias("rows"),
            (var_pop(inference_target) + squared(bias)).alias("mse"),
        )
    )
    return per_series_df.agg(
        coalesce(F.sum("rows"), lit(0)).alias("inference_rows"),
        try_divide(F.sum(col("rows") * col("mse")), F.sum("rows")).alias("mse"),
    )


def compute_errors_by_level(
    predictions_df: DataFrame,
    levels: Sequence[str],
    baseline: float,
    target: str = "units",
) -> DataFrame:
    """Compute model and constant-baseline errors overall and per member of each hierarchy level."""
    error = col(target) - col(PREDICTION)
    metrics = {
        "row_count": lit(1),
        "units": col(target),
        "predicted_units": col(PREDICTION),
        "mse": squared(error),
        "mae": F.abs(error),
        "baseline_mse": squared(col(target) - baseline),
    }
    finest_grain_df = predictions_df.groupBy(*levels).agg(
        *(F.sum(x).alias(name) for name, x in metrics.items())
    )
    level_columns = {"all": None, **{name: name for name in levels}}
    members = explode_levels(level_columns, "hierarchy_level", "member_id")
    totals_df = (
        finest_grain_df.select(members, *metrics)
        .groupBy("hierarchy_level", "member_id")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    mean_metrics = ("mse", "mae", "baseline_mse")
    return totals_df.withColumns(
        {name: col(name) / col("row_count") for name in mean_metrics}
    )
