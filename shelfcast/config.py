"""Forecast configuration: target, predictors and date ranges."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col

from shelfcast.columns import LISTING_KEYS

# Features of the standard forecast: price, cannibalisation, seasonality and promotion.
STANDARD_FEATURES = {
    "discount_rate": {},
    "promoted_percent": {"promoted_hierarchy": "sku", "group_key": "subclass"},
    "week_of_year": {},
    "promo_category": {},
}


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"The date range {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first} to {self.last}"

    @classmethod
    def parse(cls, first: str | date, last: str | date) -> DateRange:
        return cls(date.fromisoformat(str(first)), date.fromisoformat(str(last)))

    def holds(self, date_column: str = "date") -> Column:
        return col(date_column).between(self.first, self.last)

    def overlaps(self, other: DateRange) -> bool:
        return self.first <= other.last and other.first <= self.last


@dataclass(frozen=True)
class ModelColumns:
    """A model's input columns, grouped by role."""

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    target: str

    def __post_init__(self) -> None:
        object.__setattr__(self, "categorical", tuple(self.categorical))
        object.__setattr__(self, "numeric", tuple(self.numeric))
        names = (*self.predictors, self.target)
        if len(set(names)) < len(names):
            raise ValueError(f"A model column has more than one role: {names}")
        if not self.predictors:
            raise ValueError("A model needs at least one predictor")

    @property
    def predictors(self) -> tuple[str, ...]:
        return (*self.categorical, *self.numeric)

    def without(self, *names: str) -> ModelColumns:
        return ModelColumns(
            tuple(name for name in self.categorical if name not in names),
            tuple(name for name in self.numeric if name not in names),
            self.target,
        )


@dataclass(frozen=True)
class ModelConfig:
    """Model settings and the date ranges for training and inference.

    ``model`` is the name of a built-in model, a ``Regressor`` or an MLlib estimator.
    """

    model: Any = "xgboost"
    params: Mapping[str, Any] = field(default_factory=dict)
    hierarchy_columns: tuple[str, ...] = LISTING_KEYS
    target: str = "units"
    train: DateRange = DateRange.parse("2018-01-01", "2020-01-01")
    inference: DateRange = DateRange.parse("2019-11-01", "2020-12-21")

    @classmethod
    def of(cls, config: ModelConfig | Mapping[str, Any]) -> ModelConfig:
        """Build a config from a flat mapping, such as parsed JSON. Missing keys use the defaults.

        Date ranges are set with ``train_startDate``, ``train_endDate``, ``inference_startDate``
        and ``inference_endDate``.
        """
        if isinstance(config, cls):
            return config
        overrides, defaults = dict(config), cls()
        date_ranges = {
            name: DateRange.parse(
                overrides.pop(f"{name}_startDate", default.first),
                overrides.pop(f"{name}_endDate", default.last),
            )
            for name, default in (
                ("train", defaults.train),
                ("inference", defaults.inference),
            )
        }
        unknown_keys = set(overrides) - {
            "model",
            "params",
            "hierarchy_columns",
            "target",
        }
        if unknown_keys:
            raise ValueError(
                f"Unknown model configuration keys: {sorted(unknown_keys)}"
            )
        hierarchy = tuple(
            overrides.pop("hierarchy_columns", defaults.hierarchy_columns)
        )
        return cls(hierarchy_columns=hierarchy, **overrides, **date_ranges)

    def with_params(self, params: Mapping[str, Any]) -> ModelConfig:
        """Return a copy with the model parameters replaced by ``params``."""
        return replace(self, params=dict(params))

    def held_out(self) -> ModelConfig:
        """Return a copy with inference restricted to dates after the training range."""
        holdout_start = max(self.inference.first, self.train.last + timedelta(days=1))
        return replace(self, inference=DateRange(holdout_start, self.inference.last))


# Model used by the tracked, planning and diagnostic jobs: 20 shallow trees.
STANDARD_MODEL = ModelConfig(
    params={"max_depth": 3, "learning_rate": 0.1, "n_estimators": 20}
)
