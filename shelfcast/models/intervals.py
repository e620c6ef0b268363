"""Prediction intervals calibrated on the actual sales of held-out rows with similar predictions.

Weekly units are small, skewed counts whose variance grows with their mean, so a fixed margin around
the prediction would be too wide for slow sellers and too narrow for promotions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, greatest, least, lit, percentile_approx

from shelfcast.config import ModelColumns
from shelfcast.models.base import PREDICTION, FittedModel, Regressor, to_numeric_input
from shelfcast.operators.grid import WeekGrid
from shelfcast.sources.files import join_path
from shelfcast.sources.workspace import materialize

# Prediction quantiles used as tier boundaries, spaced more closely in the upper tail.
_TIER_QUANTILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.98, 0.99]
_STEPS = 200


class IntervalRegressor(Regressor):
    """Fits ``regressor`` on the earlier training weeks and calibrates intervals on the later ones.

    Pass the ``grid`` of the training data, if known, to avoid an extra scan.
    """

    def __init__(
        self,
        regressor: Regressor,
        coverage: float = 0.9,
        calibration_share: float = 0.2,
        *,
        grid: WeekGrid | None = None,
    ) -> None:
        if not (0 < coverage < 1 and 0 < calibration_share < 1):
            raise ValueError(
                "coverage and calibration_share have to lie between 0 and 1"
            )
        self._regressor = regressor
        self._coverage = coverage
        self._calibration_share = calibration_share
        self._grid = grid
        self.params = {**regressor.params, "coverage": coverage}

    @property
    def name(self) -> str:
        return f"{self._regressor.name} with intervals"

    def fit(self, train_df: DataFrame, columns: ModelColumns) -> IntervalModel:
        fit_df, calibration_df = self._divide(train_df)
        model = self._regressor.fit(fit_df, columns)
        predictions_df = materialize(
            model.predict(calibration_df).select(
                PREDICTION, to_numeric_input(columns.target).alias("actual")
            )
        )
        (prediction_quantiles,) = predictions_df.agg(
            percentile_approx(PREDICTION, _TIER_QUANTILES)
        ).first()
        boundaries = sorted(set(prediction_quantiles))
        actual_quantiles = percentile_approx(
            "actual", [step / _STEPS for step in range(_STEPS + 1)]
        )
        tiers = sorted(
            predictions_df.groupBy(_assign_tier(boundaries))
            .agg(actual_quantiles)
            .collect()
        )
        bounds = [self._narrowest(quantiles) for _, quantiles in tiers]
        # Every boundary is an observed prediction, so only the top tier can be empty.
        return IntervalModel(model, boundaries[: len(bounds) - 1], bounds)

    def _divide(self, train_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split by date into fitting and calibration sets. A single week is used for both."""
        grid = self._grid or WeekGrid.spanning(train_df)
        if grid.weeks < 2:
            return train_df, train_df
        num_fit_weeks = max(1, math.floor(grid.weeks * (1 - self._calibration_share)))
        is_fit_week = col("date") < grid.date_of(num_fit_weeks)
        return train_df.filter(is_fit_week), train_df.filter(~is_fit_week)

    def _narrowest(self, quantiles: list[float]) -> list[float]:
        """Return the narrowest interval between two quantiles that meets the target coverage."""
        intervals = zip(quantiles, quantiles[math.ceil(self._coverage * _STEPS) :])
        return list(min(intervals, key=lambda interval: interval[1] - interval[0]))


@dataclass(frozen=True)
class IntervalModel(FittedModel):
    """Adds ``lower_bound`` and ``upper_bound``, which always enclose the prediction."""

    model: FittedModel
    borders: list[float]
    bounds: list[list[float]]

    def predict(self, df: DataFrame) -> DataFrame:
        lower, upper = (
            get(lit(list(endpoints)), _assign_tier(self.borders))
            for endpoints in zip(*self.bounds)
        )
        return self.model.predict(df).withColumns(
            {
                "lower_bound": least(lower, PREDICTION),
                "upper_bound": greatest(upper, PREDICTION),
            }
        )

    def write_parts(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        self.model.save(spark, join_path(folder, "point-forecast"))
        return {"borders": self.borders, "bounds": self.bounds}

    @classmethod
    def read_parts(
        cls, spark: SparkSession, folder: str, metadata: dict
    ) -> IntervalModel:
        return cls(
            FittedModel.load(spark, join_path(folder, "point-forecast")), **metadata
        )


def _assign_tier(boundaries: list[float]) -> Column:
    return sum(
        ((col(PREDICTION) > boundary).cast("int") for boundary in boundaries), lit(0)
    )
