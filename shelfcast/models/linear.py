"""Ordinary least squares on the numeric features, as a minimal example of a custom model."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, covar_pop, lit

from shelfcast.config import ModelColumns
from shelfcast.models.base import (
    PREDICTION,
    FittedModel,
    NoTrainRowsError,
    Regressor,
    to_numeric_input,
)

# A predictor is collinear if earlier ones leave at most this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10


class LeastSquares(Regressor):
    """Unpenalised linear regression with an intercept, fitted from single-pass covariances.

    A predictor that is constant, or collinear with earlier predictors, gets coefficient 0.
    """

    def fit(self, train_df: DataFrame, columns: ModelColumns) -> LinearModel:
        variables = [
            to_numeric_input(name) for name in (*columns.numeric, columns.target)
        ]
        row_count, means, is_nonconstant, covariances = train_df.agg(
            count("*"),
            array(*(avg(x) for x in variables)),
            array(*(F.min(x) < F.max(x) for x in variables)),
            array(*(array(*(covar_pop(x, y) for y in variables)) for x in variables)),
        ).first()
        if not row_count:
            raise NoTrainRowsError()

        # Zero out constant columns, where merging partial aggregates leaves floating-point noise.
        covariance = np.array(covariances) * np.outer(is_nonconstant, is_nonconstant)
        selected = _find_independent_predictors(covariance[:-1, :-1])
        slopes = np.zeros(len(columns.numeric))
        slopes[selected] = np.linalg.solve(
            covariance[np.ix_(selected, selected)], covariance[selected, -1]
        )
        intercept = float(means[-1] - slopes @ means[:-1])
        return LinearModel(intercept, dict(zip(columns.numeric, slopes.tolist())))


@dataclass(frozen=True)
class LinearModel(FittedModel):
    intercept: float
    slopes: dict[str, float]

    def predict(self, df: DataFrame) -> DataFrame:
        terms = (to_numeric_input(name) * slope for name, slope in self.slopes.items())
        return df.withColumn(PREDICTION, sum(terms, lit(self.intercept)))

    def write_parts(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def read_parts(
        cls, spark: SparkSession, folder: str, metadata: dict
    ) -> LinearModel:
        return cls(**metadata)


def _find_independent_predictors(covariance: np.ndarray) -> list[int]:
    """Return the indices of linearly independent predictors, selected greedily in column order."""
    selected: list[int] = []
    for candidate, variance in enumerate(np.diag(covariance)):
        cross_cov = covariance[selected, candidate]
        explained_variance = cross_cov @ np.linalg.solve(
            covariance[np.ix_(selected, selected)], cross_cov
        )
        if variance - explained_variance > _COLLINEARITY_TOLERANCE * variance:
            selected.append(candidate)
    return selected
