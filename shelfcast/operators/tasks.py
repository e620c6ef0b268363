"""Task sizing based on row counts.

Spark sizes tasks by compressed bytes. Weekly rows take only a few bytes each and then expand when
zero-filled, so a default-sized task would have to sort or buffer many millions of rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, count, xxhash64

from shelfcast.columns import SERIES_KEYS
from shelfcast.operators.grid import WeekGrid

ROWS_PER_TASK = 1_000_000


def estimate_task_count(spark: SparkSession, rows: int) -> int | None:
    """Return the task count for ``rows``, rounded up to a multiple of the default parallelism.

    Return None if one task is enough, leaving the choice to Spark.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores * math.ceil(rows / ROWS_PER_TASK / cores)
        if rows > ROWS_PER_TASK
        else None
    )


@dataclass(frozen=True)
class SeriesLoad:
    """The task count for zero-filled series, and whether the sales fit those tasks without skew."""

    tasks: int | None
    is_even: bool

    @classmethod
    def of(cls, sales: DataFrame, grid: WeekGrid) -> SeriesLoad:
        sizes = sales.groupBy(xxhash64(*SERIES_KEYS)).count()
        num_series, num_rows, max_size = sizes.agg(
            count("*"), F.sum("count"), F.max("count")
        ).first()
        num_tasks = estimate_task_count(sales.sparkSession, num_series * grid.weeks)
        return cls(
            num_tasks,
            bool(num_tasks) and num_rows / num_tasks + max_size <= ROWS_PER_TASK,
        )


def estimate_series_tasks(sales: DataFrame, grid: WeekGrid) -> int | None:
    """Estimate the task count for the zero-filled series built from ``sales``."""
    return SeriesLoad.of(sales, grid).tasks


def compute_grid_and_tasks(demand: DataFrame) -> tuple[WeekGrid, int | None]:
    """Compute the grid spanning ``demand`` and the task count for its series in a single pass."""
    approx_count = approx_count_distinct(xxhash64(*SERIES_KEYS))
    min_date, max_date, num_series = demand.agg(
        F.min("date"), F.max("date"), approx_count
    ).first()
    grid = WeekGrid.of(min_date, max_date)
    return grid, estimate_task_count(demand.sparkSession, num_series * grid.weeks)


def by_series(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Repartition by the series keys into ``tasks`` partitions, colocating each series' rows."""
    return by_keys(rows, tasks, *SERIES_KEYS)


def by_keys(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)
