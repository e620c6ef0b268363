"""Model-based forecasts for future weeks under discount scenarios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from shelfcast.columns import LISTING_KEYS
from shelfcast.features import FeatureSet
from shelfcast.functions.dates import WEEKS_PER_QUARTER
from shelfcast.models.base import PREDICTION, FittedModel
from shelfcast.operators.series import IS_SERIES_START, WeeklySeries

DISCOUNT_PERCENTS = (0, 10, 25, 50)


def forecast_coming_weeks(
    panel: WeeklySeries,
    features: FeatureSet,
    model: FittedModel,
    horizon: int = WEEKS_PER_QUARTER,
) -> DataFrame:
    """Forecast every listed series for the weeks after the panel ends, assuming no promotion.

    ``features`` must have been fitted on the same history as the model.
    """
    steps = explode(sequence(lit(1), lit(horizon)))
    scenario_df = _build_scenario_rows(
        _get_listings(panel).withColumn("horizon", steps),
        panel.grid.dates_of(col("horizon") + panel.grid.last_week),
        lit(None),
    )
    scored_df = model.predict(features.apply(scenario_df))
    return scored_df.select(*LISTING_KEYS, "date", "horizon", PREDICTION)


def compare_discounts(
    panel: WeeklySeries,
    features: FeatureSet,
    model: FittedModel,
    percents: Sequence[int] = DISCOUNT_PERCENTS,
) -> DataFrame:
    """Forecast next week at full price and at each discount, with the uplift in units."""
    discount_percent = explode(lit(sorted({0, *percents})))
    scenario_df = _build_scenario_rows(
        _get_listings(panel).withColumn("discount_percent", discount_percent),
        lit(panel.grid.date_of(panel.grid.weeks)),
        col("discount_percent") / 100,
    )
    full_price_units = F.max(when(col("discount_percent") == 0, col(PREDICTION)))
    uplift = col(PREDICTION) - full_price_units.over(Window.partitionBy(*LISTING_KEYS))
    return model.predict(features.apply(scenario_df)).select(
        *LISTING_KEYS,
        "discount_percent",
        "date",
        PREDICTION,
        uplift.alias("extra_units"),
    )


def _get_listings(panel: WeeklySeries) -> DataFrame:
    return panel.rows.filter(IS_SERIES_START).select(*LISTING_KEYS).distinct()


def _build_scenario_rows(
    listings: DataFrame, week_start: Column, discount: Column
) -> DataFrame:
    return listings.withColumns(
        {
            "date": week_start,
            "discount": discount.cast("double"),
            "promo_cat": lit(None).cast("string"),
        }
    )
