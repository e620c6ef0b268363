"""Incremental updates to stored weekly tables, without reprocessing old transaction lines."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, max_by, struct, when

from shelfcast.columns import DEMAND_COLUMNS, SERIES_KEYS, WEEK_KEYS
from shelfcast.functions.grouping import join_null_safe
from shelfcast.operators.demand import combine_demand, deduplicate_lines, weekly_sales
from shelfcast.operators.gap_fill import fill_gaps, build_sales_series
from shelfcast.operators.grid import WeekGrid
from shelfcast.operators.tasks import (
    by_keys,
    estimate_series_tasks,
    estimate_task_count,
)
from shelfcast.sources.files import join_path
from shelfcast.sources.stages import save_table
from shelfcast.sources.weekly_table import WeeklyTable
from shelfcast.sources.workspace import materialize

DEMAND_SCHEMA = "sku string, store_id string, date date, units bigint, promo_cat string, discount double"
FORECAST_SCHEMA = (
    "sku string, store_id string, date date, origin_date date, forecast double"
)

# Each write task creates one file per period, so it handles the rows of this many regular tasks.
TASKS_PER_WRITER = 3


def merge_delivery(
    demand_table: WeeklyTable, feed: DataFrame, calendar: DataFrame
) -> None:
    """Merge cleaned feed lines into stored demand, deduplicating by ``line_id`` across deliveries.

    A delivery's new lines are saved alongside the table, under the label its update is committed
    with. A line therefore counts as processed if and only if its units are in the table. Lines for
    weeks missing from the calendar are dropped and can be resent once the calendar is extended.
    """
    new_lines = deduplicate_lines(
        feed.join(broadcast(calendar), "week_index", "left_semi")
    )
    if labels := demand_table.revision().labels:
        new_lines = new_lines.join(
            _read_seen_ids(demand_table, labels), "line_id", "left_anti"
        )

    label = uuid.uuid4().hex
    new_lines = save_table(
        new_lines, _delivery_path(demand_table, label), mode="errorifexists"
    )
    new_sales = weekly_sales(new_lines, calendar, "promo_cat")
    demand_table.merge(
        new_sales,
        WEEK_KEYS,
        lambda old, new: combine_demand(old.unionByName(new)),
        label,
    )


def compact(table: WeeklyTable) -> None:
    """Compact a table's deltas into its periods and merge all delivered line IDs into one folder.

    Run this periodically between updates, since each delta adds a folder for readers to open.
    """

    def merge_deliveries(labels: list[str]) -> list[str]:
        if len(labels) < 2:
            return labels
        label = uuid.uuid4().hex
        _read_seen_ids(table, labels).write.parquet(_delivery_path(table, label))
        return [label]

    table.compact(merge_deliveries)


def _delivery_path(table: WeeklyTable, label: str) -> str:
    return join_path(table.folder, "deliveries", label)


def _read_seen_ids(table: WeeklyTable, labels: list[str]) -> DataFrame:
    paths = (_delivery_path(table, label) for label in labels)
    return table.spark.read.schema("line_id bigint").parquet(*paths)


def overwrite_filled(filled_table: WeeklyTable, demand: DataFrame) -> None:
    """Overwrite a table with zero-filled demand, without shuffling the generated zero rows."""
    grid = WeekGrid.spanning(demand)
    cores = demand.sparkSession.sparkContext.defaultParallelism
    num_tasks = estimate_series_tasks(demand, grid)
    num_writers = num_tasks and cores * math.ceil(num_tasks / TASKS_PER_WRITER / cores)
    filled_table.overwrite(
        fill_gaps(demand, grid=grid, tasks=num_writers), rebalance=False
    )


def refresh_filled(filled_table: WeeklyTable, demand: DataFrame) -> DataFrame:
    """Refresh a stored zero-filled table after demand has been added, and return the changed rows.

    A filled table is fully determined by its grid, its series and its weeks with sales, so only
    those are compared; zero rows are never joined. ``demand`` is scanned once: any new weeks or
    series appear in its changed rows, and only those are filled and written.
    """
    existing = filled_table.read()
    old_grid = WeekGrid.spanning(existing)
    measures = struct("units", "promo_cat", "discount")
    old_sales = existing.filter(col("units") > 0).select(
        *WEEK_KEYS, measures.alias("before")
    )
    old_series = existing.filter(col("date") == old_grid.start).select(
        *SERIES_KEYS, lit(True).alias("known")
    )
    # Bounded partition sizes allow a shuffle hash join, which avoids sorting either side.
    num_tasks = estimate_task_count(demand.sparkSession, old_sales.count())
    lookup = by_keys(old_sales, num_tasks, *WEEK_KEYS).hint("shuffle_hash")
    joined = by_keys(demand, num_tasks, *WEEK_KEYS).join(
        lookup, list(WEEK_KEYS), "left"
    )
    changed_sales = materialize(joined.filter(~measures.eqNullSafe(col("before"))))
    old_weeks = filled_table.spark.range(old_grid.weeks)
    old_dates = old_weeks.select(old_grid.dates_of(col("id").cast("int")))
    grid = WeekGrid.spanning(changed_sales.select("date").union(old_dates))
    # A null-date placeholder adds no observation but extends an existing series to the new weeks.
    placeholders = old_series.select(*SERIES_KEYS)
    target = (
        build_sales_series(
            changed_sales.unionByName(placeholders, allowMissingColumns=True), grid=grid
        )
        .transform(
            lambda df: materialize(df.join(old_series, list(SERIES_KEYS), "left"))
        )
        .dense()
    )

    is_new = col("known").isNull() | ~old_grid.holds(col("date"))
    is_changed = (col("units") > 0) & ~measures.eqNullSafe(col("before"))
    changes = materialize(
        target.filter(is_new | is_changed).select(
            *DEMAND_COLUMNS,
            when(is_new, "insert").otherwise("update").alias("change_type"),
            when(~is_new, coalesce("before.units", lit(0))).alias("previous_units"),
        )
    )
    if old_grid.start.weekday() == grid.start.weekday():
        filled_table.upsert(changes.select(*DEMAND_COLUMNS), WEEK_KEYS)
    else:
        # An earlier start on a different weekday shifts the grid and invalidates all existing rows.
        filled_table.overwrite(target.select(*DEMAND_COLUMNS))
    return changes


def publish_forecast(forecast_table: WeeklyTable, forecast_run: DataFrame) -> None:
    """Upsert a forecast run, replacing an existing row only if the new origin date is later."""

    def select_newer_forecasts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        old_origins = existing.select(*WEEK_KEYS, col("origin_date").alias("incumbent"))
        latest = incoming.groupBy(*WEEK_KEYS).agg(
            F.max("origin_date").alias("origin_date"),
            max_by("forecast", "origin_date").alias("forecast"),
        )
        is_newer = col("incumbent").isNull() | (col("origin_date") > col("incumbent"))
        return (
            join_null_safe(latest, old_origins, WEEK_KEYS, "left")
            .filter(is_newer)
            .drop("incumbent")
        )

    forecast_table.merge(forecast_run, WEEK_KEYS, select_newer_forecasts)
