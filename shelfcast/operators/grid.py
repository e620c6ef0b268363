"""The weekly date grid (date spine) shared by all series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, lit, when

from shelfcast.columns import SERIES_KEYS
from shelfcast.functions.dates import DAYS_PER_WEEK, add_weeks, whole_weeks
from shelfcast.functions.grouping import sum_if

# A row's zero-based week index in the grid; null if its date is not on the grid.
WEEK = "_week"


@dataclass(frozen=True)
class WeekGrid:
    """A sequence of ``weeks`` dates at seven-day intervals, beginning at ``start``."""

    start: date
    weeks: int

    @classmethod
    def spanning(cls, df: DataFrame, date_column: str = "date") -> WeekGrid:
        """Build a grid covering the date range of ``df``, or an empty grid if it has no dates."""
        return cls.of(*df.agg(F.min(date_column), F.max(date_column)).first())

    @classmethod
    def of(cls, start_date: date | None, end_date: date | None) -> WeekGrid:
        if start_date is None:
            return cls(date(1970, 1, 1), 0)
        return cls(start_date, (end_date - start_date).days // DAYS_PER_WEEK + 1)

    @property
    def last_week(self) -> int:
        return self.weeks - 1

    @property
    def end(self) -> date:
        return self.date_of(self.last_week)

    def date_of(self, week: int) -> date:
        return self.start + timedelta(weeks=week)

    def weeks_between(self, start_date: date, end_date: date) -> range:
        """Return the indexes of the grid weeks from ``start_date`` to ``end_date``, inclusive."""
        first_week = -((self.start - start_date).days // DAYS_PER_WEEK)
        last_week = (end_date - self.start).days // DAYS_PER_WEEK
        return range(max(first_week, 0), min(last_week + 1, self.weeks))

    def between(self, start_date: date, end_date: date) -> WeekGrid:
        """Return the slice of the grid from ``start_date`` to ``end_date``, inclusive."""
        weeks = self.weeks_between(start_date, end_date)
        return WeekGrid(self.date_of(weeks.start), len(weeks))

    def dates_of(self, week: Column) -> Column:
        return add_weeks(lit(self.start), week)

    def holds(self, day: Column) -> Column:
        is_aligned = datediff(day, lit(self.start)) % DAYS_PER_WEEK == 0
        return day.between(self.start, self.end) & is_aligned


@dataclass(frozen=True)
class GridSales:
    """Sales indexed by ``WEEK``, with any number of rows per series and week.

    Sums over weeks need no weekly pre-aggregation, so transaction lines can be reduced to one row
    per series in a single shuffle. Off-grid rows are kept with a null date and zero units so that
    their series still appears in the output.
    """

    rows: DataFrame
    grid: WeekGrid
    keys: tuple[str, ...]

    @staticmethod
    def of_lines(dated_lines: DataFrame, grid: WeekGrid) -> GridSales:
        on_grid = grid.holds(col("date"))
        grid_date = when(on_grid, col("date"))
        indexed_df = dated_lines.dropna(subset=SERIES_KEYS).select(
            *SERIES_KEYS,
            grid_date.alias("date"),
            whole_weeks(datediff(grid_date, lit(grid.start))).alias(WEEK),
            on_grid.cast("bigint").alias("units"),
            when(on_grid, col("discount")).alias("discount"),
        )
        return GridSales(indexed_df, grid, SERIES_KEYS)

    def per_series(self, **aggregates: Column) -> DataFrame:
        """Compute the named aggregates, returning one row per series."""
        return self.rows.groupBy(*self.keys).agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )


def units_between(first_week: int, last_week: int) -> Column:
    """Sum units over an inclusive range of grid weeks. Weeks outside the grid contribute zero."""
    return sum_if(col(WEEK).between(first_week, last_week), "units")


def units_in(weeks: Sequence[int]) -> Column:
    """Aggregate units into an array with one total for each of the given grid weeks."""
    return array(*(sum_if(col(WEEK) == week, "units") for week in weeks))


def mean_units_up_to(last_week: int, window_size: int) -> Column:
    """Average weekly units over up to ``window_size`` trailing weeks ending at ``last_week``."""
    num_weeks = max(1, min(window_size, last_week + 1))
    return units_between(last_week - num_weeks + 1, last_week) / num_weeks
