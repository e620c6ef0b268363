"""Sparse weekly series with implicit zero-sales weeks.

Most series have no sales in most weeks, so the zero-filled panel is many times larger than the
underlying sales. Instead, each observed row records the span of weeks it covers: its own week and
the empty weeks up to the next row in the series. Only these rows are joined and shuffled. Most
measures can be computed from them directly, and zero rows are generated inside the consuming task,
only when a job needs them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from shelfcast.functions.dates import DAYS_PER_WEEK, add_weeks, whole_weeks
from shelfcast.operators.grid import WEEK, GridSales, WeekGrid

# True on exactly one row per series, so counting the true values gives the number of series.
IS_SERIES_START = "_opens_series"

_SPAN_FIRST = "_span_first"
_SPAN_LAST = "_span_last"
_INTERNAL_COLUMNS = (WEEK, IS_SERIES_START, _SPAN_FIRST, _SPAN_LAST)


@dataclass(frozen=True)
class WeeklySeries(GridSales):
    """Series on a common grid, stored as one row per observed week.

    ``measures`` maps each time-varying column to its fill value for empty weeks. All other columns
    are series-level attributes.
    """

    measures: Mapping[str, Any]
    date_column: str = "date"

    @classmethod
    def of(
        cls,
        df: DataFrame,
        grid: WeekGrid,
        keys: Sequence[str],
        measures: Mapping[str, Any],
        date_column: str = "date",
    ) -> WeeklySeries:
        """Align a DataFrame with one row per series and date to a grid. Null is a valid key."""
        spans = mark_spans(
            df, keys, measures, date_column, lit(grid.start), lit(grid.end)
        )
        return cls(spans, grid, tuple(keys), measures, date_column)

    def transform(self, func: Callable[..., DataFrame], *args: Any) -> WeeklySeries:
        """Apply a function that treats all rows of a series alike, such as a join on its keys."""
        return replace(self, rows=func(self.rows, *args))

    def observed(self) -> DataFrame:
        """Return only the observed weeks, without zero-filling."""
        return self.rows.filter(col(WEEK).isNotNull()).drop(*_INTERNAL_COLUMNS)

    def dense(self) -> DataFrame:
        """Expand to one row per series and grid week, without a shuffle."""
        return expand_spans(
            self.rows, self.measures, self.date_column, lit(self.grid.start)
        )

    def dense_between(self, start_date: date, end_date: date) -> DataFrame:
        """Generate ``dense`` rows only from ``start_date`` to ``end_date``, inclusive."""
        weeks = self.grid.weeks_between(start_date, end_date)
        span_start = col(_SPAN_FIRST)
        span_end = col(_SPAN_LAST)
        min_week = lit(weeks.start)
        max_week = lit(weeks.stop - 1)
        spans = self.rows.filter(
            (span_end >= min_week) & (span_start <= max_week)
        ).withColumns(
            {
                _SPAN_FIRST: greatest(span_start, min_week),
                _SPAN_LAST: least(span_end, max_week),
            }
        )
        return replace(self, rows=spans).dense()

    def totalled_by(self, keys: Sequence[str], **totals: Column) -> WeeklySeries:
        """Aggregate weekly ``totals`` by ``keys``, counting source series in ``series_count``."""
        weekly = self.rows.groupBy(*keys, self.date_column).agg(
            count_if(IS_SERIES_START).alias("series_count"),
            *(total.alias(name) for name, total in totals.items()),
        )
        with_counts = weekly.withColumn(
            "series_count", F.sum("series_count").over(Window.partitionBy(*keys))
        )
        return WeeklySeries.of(
            with_counts, self.grid, keys, dict.fromkeys(totals, 0), self.date_column
        )


def mark_spans(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Any],
    date_column: str,
    start: Column,
    end: Column,
) -> DataFrame:
    """Assign each row a span of weeks so that every series covers ``start`` to ``end``."""
    window = Window.partitionBy(*keys).orderBy(date_column)
    row_date = col(date_column)
    week_count = whole_weeks(datediff(end, start)) + 1

    def count_weeks_before(cutoff: Column) -> Column:
        weeks_started = whole_weeks(datediff(cutoff, start) + DAYS_PER_WEEK - 1)
        return least(greatest(weeks_started, lit(0)), week_count)

    is_on_grid = row_date.between(start, end) & (
        datediff(row_date, start) % DAYS_PER_WEEK == 0
    )
    indexed = df.withColumns(
        {
            WEEK: when(is_on_grid, count_weeks_before(row_date)),
            IS_SERIES_START: row_number().over(window) == 1,
            _SPAN_LAST: coalesce(
                lead(count_weeks_before(row_date)).over(window), week_count
            )
            - 1,
        }
    )
    is_observed = col(WEEK).isNotNull()
    return indexed.withColumns(
        {
            _SPAN_FIRST: when(col(IS_SERIES_START), 0).otherwise(
                count_weeks_before(row_date)
            ),
            _SPAN_LAST: greatest(_SPAN_LAST, WEEK),
            date_column: when(is_observed, row_date),
            **_fill_measures(is_observed, measures),
        }
    )


def expand_spans(
    spans: DataFrame, measures: Mapping[str, Any], date_column: str, start: Column
) -> DataFrame:
    """Explode each span into one row per week, using fill values for unobserved weeks."""
    first = col(_SPAN_FIRST)
    last = col(_SPAN_LAST)
    exploded = spans.withColumn(
        "_at", explode(when(first <= last, sequence(first, last)))
    )
    return exploded.withColumns(
        {
            date_column: add_weeks(start, col("_at")),
            **_fill_measures(col("_at") == col(WEEK), measures),
        }
    ).drop("_at", *_INTERNAL_COLUMNS)


def _fill_measures(
    is_observed: Column, measures: Mapping[str, Any]
) -> dict[str, Column]:
    return {
        name: coalesce(when(is_observed, col(name)), lit(fill_value))
        for name, fill_value in measures.items()
    }
