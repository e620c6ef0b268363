"""Demand regressors. Subclass ``Regressor`` and ``FittedModel`` to plug in your own."""

from shelfcast.models.base import FittedModel, Regressor

__all__ = ["FittedModel", "Regressor"]
