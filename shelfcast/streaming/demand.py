"""Streaming weekly demand aggregation, with derived surge alerts and model scores."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from shelfcast.columns import FORECAST_COLUMNS, SERIES_KEYS, WEEK_KEYS
from shelfcast.features import FeatureSet
from shelfcast.functions.dates import WEEKS_PER_YEAR
from shelfcast.models import FittedModel
from shelfcast.operators.calendar import attach_week_start
from shelfcast.operators.demand import demand_measures
from shelfcast.operators.dimensions import attach_hierarchies
from shelfcast.operators.grid import GridSales, mean_units_up_to
from shelfcast.sources.weekly_table import WeeklyTable
from shelfcast.streaming.runtime import (
    Progress,
    deduplicate_stream,
    start_aggregation_query,
)

ALERT_SCHEMA = (
    "sku string, store_id string, date date, units bigint, expected_units double"
)
SCORE_SCHEMA = (
    "sku string, subclass string, store_id string, region_id string, date date, units bigint, "
    "prediction double"
)


@dataclass(frozen=True)
class BaselineDemand:
    """Mean weekly units per series over the year up to ``until``, stored in a ``level`` column."""

    levels: DataFrame
    until: date

    @classmethod
    def of(cls, history: GridSales) -> BaselineDemand:
        level = mean_units_up_to(history.grid.last_week, WEEKS_PER_YEAR)
        return cls(history.per_series(level=level), history.grid.end)


@dataclass(frozen=True)
class WeekScorer:
    """The dimension tables, features and model needed to score weekly demand rows.

    ``features`` must already be fitted on the history, or their statistics would vary by batch.
    """

    stores: DataFrame
    products: DataFrame
    features: FeatureSet
    model: FittedModel

    def score(self, weekly_df: DataFrame) -> DataFrame:
        features_df = self.features.apply(
            attach_hierarchies(weekly_df, self.stores, self.products)
        )
        return self.model.predict(features_df).select(*FORECAST_COLUMNS)


def aggregate_running_demand(feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate the feed into running weekly demand, deduplicating by ``line_id``."""
    lines = attach_week_start(feed, calendar).select(
        "line_id", *WEEK_KEYS, "promo_cat", "discount"
    )
    return (
        deduplicate_stream(lines, ["line_id"])
        .groupBy(*WEEK_KEYS)
        .agg(*demand_measures(lit(1)))
    )


def maintain_demand(
    feed: DataFrame, demand: WeeklyTable, progress: Progress, *, calendar: DataFrame
) -> StreamingQuery:
    """Start a query that upserts the weekly demand rows updated by each micro-batch."""
    return start_aggregation_query(
        aggregate_running_demand(feed, calendar),
        lambda batch_df: demand.upsert(batch_df, WEEK_KEYS),
        progress,
    )


def maintain_alerts(
    feed: DataFrame,
    alerts: WeeklyTable,
    progress: Progress,
    *,
    calendar: DataFrame,
    usual: BaselineDemand,
    min_units: int = 3,
    min_ratio: float = 4,
) -> StreamingQuery:
    """Maintain one alert per series and week in which sales far exceed the baseline.

    Only weeks after the baseline period are checked. A series with no history has a baseline of 0.
    """

    def upsert_alerts(batch_df: DataFrame) -> None:
        expected = coalesce("level", lit(0.0))
        surges = (
            batch_df.filter(col("units") >= min_units)
            .join(usual.levels, list(SERIES_KEYS), "left")
            .filter(col("units") >= min_ratio * expected)
            .select(*WEEK_KEYS, "units", expected.alias("expected_units"))
        )
        # Unit counts only increase, so alerts never need to be retracted.
        alerts.upsert(surges, WEEK_KEYS)

    monitored_weeks = calendar.filter(col("date") > usual.until)
    totals = aggregate_running_demand(feed.dropna(subset=SERIES_KEYS), monitored_weeks)
    return start_aggregation_query(totals, upsert_alerts, progress)


def maintain_scores(
    feed: DataFrame,
    scores: WeeklyTable,
    progress: Progress,
    *,
    calendar: DataFrame,
    scorer: WeekScorer,
) -> StreamingQuery:
    """Maintain a table of actual and predicted units, rescoring each week when it is updated."""
    return start_aggregation_query(
        aggregate_running_demand(feed, calendar),
        lambda batch_df: scores.upsert(scorer.score(batch_df), WEEK_KEYS),
        progress,
    )
