"""Plug-in lag and trailing-mean features for zero-filled series. All exclude the current week.

Window frames are range-based (in days) rather than row-based, so they stay correct when
conflicting listings duplicate a series in the panel.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, unix_date, when

from shelfcast.columns import SERIES_KEYS
from shelfcast.features.base import NUMERIC, RowFeature
from shelfcast.functions.dates import DAYS_PER_WEEK, WEEKS_PER_YEAR


class LaggedUnits(RowFeature):
    """Units lagged by ``weeks`` weeks; null if the lag falls before the start of the series."""

    output_type = NUMERIC

    def __init__(self, weeks: int) -> None:
        self.weeks = _validate_lag_weeks(weeks)
        self.output_column = f"_units_lag_{weeks}"

    @property
    def lags(self) -> range:
        """The lag offsets, in weeks, that this feature uses."""
        return range(self.weeks, self.weeks + 1)

    def expression(self) -> Column:
        return F.max("units").over(_build_lookback_window(self.weeks, self.weeks))


class TrailingMean(RowFeature):
    """Mean units over the series' previous ``weeks`` weeks; null until the window is full."""

    output_type = NUMERIC

    def __init__(self, weeks: int) -> None:
        self.weeks = _validate_lag_weeks(weeks)
        self.output_column = f"_units_mean_{weeks}"

    @property
    def lags(self) -> range:
        """The lag offsets, in weeks, that this feature averages over."""
        return range(1, self.weeks + 1)

    def expression(self) -> Column:
        has_full_window = LaggedUnits(self.weeks).expression().isNotNull()
        return when(
            has_full_window, avg("units").over(_build_lookback_window(self.weeks, 1))
        )


class RowBasedFeature(RowFeature):
    """A demand feature without a sliding frame. Requires exactly one row per series and week."""

    output_type = NUMERIC

    def __init__(self, feature: LaggedUnits | TrailingMean) -> None:
        self.lags = feature.lags
        self.output_column = feature.output_column

    def expression(self) -> Column:
        window = Window.partitionBy(*SERIES_KEYS).orderBy("date")
        return sum(F.lag("units", lag).over(window) for lag in self.lags) / len(
            self.lags
        )


def _validate_lag_weeks(weeks: int) -> int:
    if weeks < 1:
        raise ValueError("A demand feature has to look back at least one week")
    return weeks


def _build_lookback_window(max_lag: int, min_lag: int) -> WindowSpec:
    window = Window.partitionBy(*SERIES_KEYS).orderBy(unix_date("date"))
    return window.rangeBetween(-max_lag * DAYS_PER_WEEK, -min_lag * DAYS_PER_WEEK)


RECENT_DEMAND_FEATURES = {
    "last_week": LaggedUnits(1),
    "last_year": LaggedUnits(WEEKS_PER_YEAR),
    "last_month": TrailingMean(4),
}
