"""Configurable features. To add one, subclass ``Feature`` and put an instance in the config."""

from shelfcast.features.base import CATEGORICAL, NUMERIC, Feature, RowFeature
from shelfcast.features.feature_set import FeatureSet

__all__ = ["CATEGORICAL", "NUMERIC", "Feature", "FeatureSet", "RowFeature"]
