"""Common entry point for fitting and scoring built-in and custom models."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from shelfcast.config import ModelColumns, ModelConfig
from shelfcast.models.base import PREDICTION, FittedModel, Regressor
from shelfcast.models.boosted_trees import BoostedTrees, TreeTrainer
from shelfcast.models.estimators import OneHotRegressor
from shelfcast.models.evaluation import TargetSummary, mean_squared_error
from shelfcast.operators.selection import Split
from shelfcast.sources.stages import save_table
from shelfcast.sources.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Forecast:
    """A fitted model, its predictions and their mean squared error."""

    model: FittedModel
    predictions: DataFrame
    mse: float | None


def build_regressor(config: ModelConfig) -> Regressor:
    """Build the regressor specified by ``config``."""
    model = config.model
    if isinstance(model, str):
        return BoostedTrees(model, **config.params)
    if isinstance(model, Estimator):
        return OneHotRegressor(model, **config.params)
    if isinstance(model, type) and issubclass(model, Regressor):
        return model(**config.params)
    if isinstance(model, Regressor):
        if config.params:
            raise ValueError(
                "To set parameters, configure the Regressor's class, not an instance"
            )
        return model
    raise ValueError(
        f"{model!r} is not a model name, a Regressor or an MLlib estimator"
    )


def parse_model_config(config: ModelConfig | Mapping[str, Any]) -> ModelConfig:
    """Parse a model configuration, failing fast on an unknown model or parameter."""
    config = ModelConfig.of(config)
    build_regressor(config)
    return config


def fit_and_summarise(
    regressor: Regressor, train: DataFrame, columns: ModelColumns
) -> tuple[FittedModel, TargetSummary]:
    """Fit a model and summarise the training target. Boosted trees need no extra scan for this."""
    if isinstance(regressor, BoostedTrees):
        trainer = TreeTrainer(train, columns)
        return trainer.fit(regressor.settings), trainer.cells(regressor.settings).target
    return regressor.fit(train, columns), TargetSummary.of(train, columns.target)


def fit_and_score(
    split: Split,
    config: ModelConfig,
    path: str | None = None,
    *,
    keep: Sequence[str] | None = None,
) -> Forecast:
    """Fit the configured model on the training set and ``score`` the inference set."""
    regressor = build_regressor(config)
    logger.info("Fitting %s", regressor.name)
    model = regressor.fit(split.train, split.columns)
    return score(model, split.inference, split.columns.target, path, keep=keep)


def score(
    model: FittedModel,
    df: DataFrame,
    target: str,
    path: str | None = None,
    *,
    keep: Sequence[str] | None = None,
) -> Forecast:
    """Score ``df`` once, materialize the predictions (at ``path``, if given) and report the MSE.

    The output has the ``keep`` columns plus the target and prediction, or all columns by default.
    """
    scored_df = model.predict(df)
    if keep is not None:
        scored_df = scored_df.select(*dict.fromkeys((*keep, target, PREDICTION)))
    predictions = save_table(scored_df, path) if path else materialize(scored_df)
    mse = mean_squared_error(predictions, target)
    logger.info("Mean squared error: %s", mse)
    return Forecast(model, predictions, mse)
