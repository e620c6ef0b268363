"""Tests for forecast reconciliation, with a reference implementation of exponential smoothing."""

import numpy as np

from shelfcast.forecasting.smoothing import SMOOTHING_ALPHAS
from shelfcast.plans.forecasts import reconciled_forecast

KEYS = ["subclass", "region_id", "sku", "store_id"]


def reference_smoothing(units):
    fits = []
    for alpha in SMOOTHING_ALPHAS:
        level, sse = units[0], 0.0
        for actual in units[1:]:
            level, sse = level + alpha * (actual - level), sse + (actual - level) ** 2
        fits.append((level, sse))
    return min(fits, key=lambda fit: fit[1])


def test_empty_sales_produce_no_forecasts(spark, empty_dir):
    assert reconciled_forecast(spark, empty_dir).count() == 0
