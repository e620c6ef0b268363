"""Hyperparameters for the boosted-tree models, and the two built-in presets."""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from typing import Any

# Parameter aliases: XGBoost and LightGBM names first, then MLlib names.
PARAM_ALIASES = {
    "eta": "learning_rate",
    "min_child_weight": "min_child_samples",
    "max_leaves": "num_leaves",
    "random_state": "seed",
    "maxDepth": "max_depth",
    "stepSize": "learning_rate",
    "maxIter": "n_estimators",
    "minInstancesPerNode": "min_child_samples",
    "maxBins": "max_bin",
    "subsamplingRate": "subsample",
    "minInfoGain": "min_info_gain",
    "lossType": "objective",
}

# XGBoost, LightGBM and MLlib names for squared error, the only supported objective.
SQUARED_ERROR_OBJECTIVES = (
    "reg:squarederror",
    "reg:linear",
    "regression",
    "regression_l2",
    "l2",
    "mean_squared_error",
    "mse",
    "l2_root",
    "root_mean_squared_error",
    "rmse",
    "squared",
)

# XGBoost and LightGBM parameters with no MLlib equivalent.
UNSUPPORTED_PARAMS = (
    "colsample_bytree",
    "gamma",
    "n_jobs",
    "reg_alpha",
    "reg_lambda",
    "verbose",
    "verbosity",
)

_MAX_TREE_DEPTH = 30


class ModelParameterWarning(UserWarning):
    """Warns that a parameter behaves differently than in other boosting libraries."""


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for training a tree ensemble.

    * ``learning_rate`` is MLlib's step size. The first tree has full weight and later trees fit
      a gradient of twice the residual, so far fewer trees are needed than in other libraries.
      Above 0.5 every step overshoots, and at 1 the error stops decreasing.
    * ``min_child_samples`` is the minimum number of rows per leaf. Without it, categorical splits
      quickly overfit the data of a small retail chain.
    * ``num_leaves`` caps the depth, as MLlib grows trees level-wise: 31 allows 4, and 32 allows 5.
    * ``max_bin`` is raised to the highest categorical cardinality, so no categories are merged.
    * ``subsample`` samples whole cells (groups of rows with identical predictors).
    * ``missing_value`` imputes null numeric predictors, which otherwise raise an error.
    """

    max_depth: int
    learning_rate: float
    n_estimators: int
    min_child_samples: float = 20
    num_leaves: int | None = None
    min_info_gain: float = 0.0
    max_bin: int = 64
    subsample: float = 1.0
    colsample_bynode: float = 1.0
    missing_value: float | None = None
    objective: str = SQUARED_ERROR_OBJECTIVES[0]
    seed: int = 42

    def __post_init__(self) -> None:
        checks = {
            "max_depth": 0 <= self.max_depth <= _MAX_TREE_DEPTH,
            "learning_rate": 0 < self.learning_rate <= 1,
            "n_estimators": self.n_estimators >= 1,
            "num_leaves": self.num_leaves is None or self.num_leaves >= 1,
            "max_bin": self.max_bin >= 3,
            "subsample": 0 < self.subsample <= 1,
            "colsample_bynode": 0 < self.colsample_bynode <= 1,
            "objective": self.objective in SQUARED_ERROR_OBJECTIVES,
        }
        invalid = {
            name: getattr(self, name)
            for name, is_valid in checks.items()
            if not is_valid
        }
        if invalid:
            raise ValueError(f"Model parameters out of range: {invalid}")

    def updated(self, params: Mapping[str, Any]) -> TreeSettings:
        """Return a copy with ``params`` applied, resolving any aliases.

        Unknown names raise an error. Parameters that cannot be honoured trigger a warning.
        """
        supported = {
            name: value
            for name, value in params.items()
            if name not in UNSUPPORTED_PARAMS
        }
        overrides = {
            PARAM_ALIASES.get(name, name): value for name, value in supported.items()
        }
        known = {field.name for field in fields(self)}
        if not known.issuperset(overrides):
            unknown = sorted(set(overrides) - known)
            raise ValueError(
                f"Unknown model parameters {unknown}; choose from {sorted(known)}"
            )
        if len(overrides) < len(supported):
            raise ValueError(
                f"A model parameter is given under two names: {sorted(params)}"
            )

        new = replace(self, **overrides)
        for name in sorted(params.keys() - supported.keys()):
            _warn(f"{name} is unsupported and ignored: MLlib has no equivalent")
        if new.depth < new.max_depth:
            _warn(
                f"num_leaves={new.num_leaves} allows a depth of {new.depth}, not {new.max_depth}"
            )
        if new.learning_rate > 0.5:
            _warn(
                f"learning_rate={new.learning_rate} overshoots; 0.5 is a full step in MLlib"
            )
        return new

    def in_effect(self, max_cardinality: int) -> TreeSettings:
        """Return the effective training settings, with ``max_depth`` and ``max_bin`` adjusted."""
        return replace(
            self, max_depth=self.depth, max_bin=max(self.max_bin, max_cardinality)
        )

    @property
    def depth(self) -> int:
        """The maximum depth, capped by ``num_leaves`` because MLlib grows trees level-wise."""
        if self.num_leaves is None:
            return self.max_depth
        return min(self.max_depth, int(self.num_leaves).bit_length() - 1)


def _warn(message: str) -> None:
    warnings.warn(message, ModelParameterWarning, stacklevel=4)


# Presets are named after the libraries they mimic, so that existing configurations keep working:
# depth-limited trees, or leaf-limited trees with a lower learning rate. Their sizes were tuned
# on validation weeks within the training range, trying up to 100 trees.
PRESETS = {
    "xgboost": TreeSettings(max_depth=4, learning_rate=0.15, n_estimators=30),
    "lgbm": TreeSettings(
        max_depth=5, learning_rate=0.1, n_estimators=30, num_leaves=32
    ),
}
