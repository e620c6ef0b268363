"""An ordered feature pipeline built from a config."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import ModelColumns, ModelConfig
from shelfcast.features.base import CATEGORICAL, NUMERIC, Feature
from shelfcast.features.builtin import BUILTIN_FEATURES
from shelfcast.sources.files import join_path

FeatureConfig = Mapping[str, Mapping[str, Any] | Feature | None]


@dataclass(frozen=True)
class FeatureSet:
    """A sequence of features, applied in order."""

    features: tuple[Feature, ...]

    def __post_init__(self) -> None:
        # Spark resolves column names case-insensitively.
        column_counts = Counter(
            feature.output_column.lower() for feature in self.features
        )
        duplicates = sorted(name for name, count in column_counts.items() if count > 1)
        if duplicates:
            raise ValueError(f"More than one feature writes {duplicates}")
        for feature in self.features:
            if feature.output_type not in (NUMERIC, CATEGORICAL):
                raise ValueError(f"{feature!r} is neither {NUMERIC} nor {CATEGORICAL}")

    @classmethod
    def of(cls, config: FeatureSet | FeatureConfig) -> FeatureSet:
        """Build a feature set from a mapping of built-in names (case-insensitive) to parameters.

        A value that is already a ``Feature`` is used as is and may have any name.
        """
        if isinstance(config, cls):
            return config
        return cls(tuple(_build_feature(name, spec) for name, spec in config.items()))

    def apply(self, df: DataFrame) -> DataFrame:
        return reduce(lambda acc, feature: feature.build(acc), self.features, df)

    def learn(self, history: DataFrame) -> FeatureSet:
        """Fit each feature's statistics on ``history`` as transformed by the preceding features."""
        fitted = []
        for feature in self.features:
            fitted.append(feature.learn(history))
            history = fitted[-1].build(history)
        return FeatureSet(tuple(fitted))

    def write_statistics(self, folder: str) -> None:
        """Write the statistics fitted by ``learn`` to a new folder."""
        for index, feature in enumerate(self.features):
            feature.write_statistics(join_path(folder, f"feature-{index}"))

    def read_statistics(self, spark: SparkSession, folder: str) -> FeatureSet:
        """Return a fitted feature set using the statistics saved by ``write_statistics``."""
        fitted = (
            feature.read_statistics(spark, join_path(folder, f"feature-{index}"))
            for index, feature in enumerate(self.features)
        )
        return FeatureSet(tuple(fitted))

    def model_columns(self, config: ModelConfig) -> ModelColumns:
        """Return the categorical (hierarchy columns first), numeric and target columns."""
        return ModelColumns(
            categorical=(*config.hierarchy_columns, *self._outputs(CATEGORICAL)),
            numeric=self._outputs(NUMERIC),
            target=config.target,
        )

    def _outputs(self, output_type: str) -> tuple[str, ...]:
        return tuple(
            f.output_column for f in self.features if f.output_type == output_type
        )


def _build_feature(name: str, spec: Mapping[str, Any] | Feature | None) -> Feature:
    if isinstance(spec, Feature):
        return spec
    if name.lower() not in BUILTIN_FEATURES:
        raise ValueError(
            f"Unknown feature {name!r}; choose from {sorted(BUILTIN_FEATURES)}"
        )
    try:
        return BUILTIN_FEATURES[name.lower()](**(spec or {}))
    except TypeError as error:
        raise ValueError(f"Wrong parameters for feature {name!r}: {spec}") from error
