"""Recursive multi-step forecasting, where each prediction feeds the lag features of later weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from shelfcast.config import ModelColumns
from shelfcast.features import FeatureSet
from shelfcast.features.recent_demand import RECENT_DEMAND_FEATURES, RowBasedFeature
from shelfcast.models.base import PREDICTION, Regressor
from shelfcast.operators.grid import units_in
from shelfcast.operators.series import WeeklySeries

_FEATURES = FeatureSet(tuple(map(RowBasedFeature, RECENT_DEMAND_FEATURES.values())))
_PREDICTORS = tuple(feature.output_column for feature in _FEATURES.features)


def forecast_recursively(
    sales: WeeklySeries, regressor: Regressor, origin_week: int, horizon: int = 4
) -> DataFrame:
    """Fit on all weeks up to the origin, then predict the following weeks one step at a time.

    Each series is a single row that holds only the weeks the lag features need and gains one
    column per prediction, so the recursion needs no join or additional shuffle. ``units`` holds
    actual sales, or null after the last observed week.
    """
    grid = sales.grid
    train_df = _FEATURES.apply(sales.dense()).filter(
        col("date") <= grid.date_of(origin_week)
    )
    model = regressor.fit(
        train_df.fillna(0, _PREDICTORS), ModelColumns((), _PREDICTORS, "units")
    )

    forecast_weeks = range(origin_week + 1, origin_week + horizon + 1)
    lags = {0}.union(*(feature.lags for feature in _FEATURES.features))
    required_weeks = sorted({week - lag for week in forecast_weeks for lag in lags})
    state_df = sales.per_series(actual=units_in(required_weeks))
    actuals = {week: col("actual")[index] for index, week in enumerate(required_weeks)}
    units_by_week = {
        week: units.cast("double")
        for week, units in actuals.items()
        if week <= origin_week
    }

    steps = []
    for step, week in enumerate(forecast_weeks, 1):
        feature_columns = {
            feature.output_column: _compute_lagged_mean(
                units_by_week, week, feature.lags
            )
            for feature in _FEATURES.features
        }
        scored_df = model.predict(state_df.withColumns(feature_columns))
        state_df = scored_df.withColumnRenamed(PREDICTION, f"step_{step}")
        units_by_week[week] = col(f"step_{step}")
        steps.append(
            struct(
                lit(grid.date_of(week)).alias("date"),
                lit(step).alias("horizon"),
                when(lit(week < grid.weeks), actuals[week]).alias("units"),
                units_by_week[week - 1].alias("lag_1_used"),
                units_by_week[week].alias(PREDICTION),
            )
        )
    return state_df.select(*sales.keys, inline(array(*steps)))


def _compute_lagged_mean(
    units_by_week: dict[int, Column], week: int, lags: range
) -> Column:
    """Return the mean units over ``lags``, or 0 (as in training) if any lag precedes the grid."""
    if week < max(lags):
        return lit(0.0)
    return sum(units_by_week[week - lag] for lag in lags) / len(lags)
