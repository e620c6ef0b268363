"""Tests for incremental updates to stored tables."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from shelfcast.operators import tasks
from shelfcast.operators.gap_fill import fill_gaps
from shelfcast.operators.incremental import (
    DEMAND_SCHEMA,
    FORECAST_SCHEMA,
    compact,
    publish_forecast,
    refresh_filled,
    overwrite_filled,
)
from shelfcast.plans import upkeep
from shelfcast.sources.small_tables import create_small_table
from shelfcast.sources.weekly_table import WeeklyTable
from tests.comparison import row_multiset
from tests.samples import (
    SMALL_DATASET,
    NAN,
    calendar_days,
    generate_dirty_dataset,
    week,
    write_table,
)


def write_delivery(data_dir, feed, weeks=6):
    """Write a data directory with a feed and a calendar, but no historical transaction lines."""
    write_table(data_dir / "transaction_feed.parquet", "transaction_feed", feed)
    days = calendar_days(date(2020, 12, 14), weeks)
    write_table(data_dir / "calendar_days.parquet", "calendar_days", days)
    return str(data_dir)


def test_merge_deduplicates_lines_across_deliveries(spark, corner_shop_dir, tmp_path):
    out_dir = tmp_path / "out"
    merged = row_multiset(upkeep.late_lines_merge(spark, corner_shop_dir, out_dir))
    feed = SMALL_DATASET["transaction_feed"]

    assert (
        row_multiset(
            upkeep.late_lines_merge(
                spark, write_delivery(tmp_path / "same", feed), out_dir
            )
        )
        == merged
    )

    new_id_line = (9, *feed[0][1:])
    after = row_multiset(
        upkeep.late_lines_merge(
            spark, write_delivery(tmp_path / "next", [feed[0], new_id_line]), out_dir
        )
    )
    assert after - merged == {("1", "10", date(2021, 1, 11), 2, None, None): 1}
    assert after.total() == merged.total()


def test_merging_late_lines_across_months_writes_only_changed_rows(
    spark, messy_dir, tmp_path
):
    out_dir = tmp_path / "out"
    late_dir = tmp_path / "late"
    upkeep.late_lines_merge(spark, messy_dir, out_dir)
    sent_at = datetime(2021, 3, 1)
    late_lines = [
        (-n, sent_at, "1", str(n), "1", "nan", NAN, "10") for n in range(1, 160, 4)
    ]
    dataset = generate_dirty_dataset(weeks=160)
    feed = late_lines + dataset["transaction_feed"]
    write_table(late_dir / "transaction_feed.parquet", "transaction_feed", feed)
    write_table(
        late_dir / "calendar_days.parquet", "calendar_days", dataset["calendar_days"]
    )
    existing_files = set(out_dir.rglob("*.parquet"))

    merged = row_multiset(upkeep.late_lines_merge(spark, late_dir, out_dir))

    new_files = set(out_dir.rglob("*.parquet")) - existing_files
    # Each line writes two rows: its ID for deduplication and the upserted weekly row.
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 2 * len(
        late_lines
    )

    table = WeeklyTable.open(spark, out_dir / "current_demand")
    compact(table)
    assert len(table.revision().labels) == 1
    assert row_multiset(upkeep.late_lines_merge(spark, late_dir, out_dir)) == merged


def test_line_with_unknown_week_can_be_redelivered(spark, corner_shop_dir, tmp_path):
    out_dir = tmp_path / "out"
    feed = [(7, datetime(2021, 2, 2), "1", "7", "1", "nan", NAN, "10")]
    merged = row_multiset(upkeep.late_lines_merge(spark, corner_shop_dir, out_dir))

    assert (
        row_multiset(
            upkeep.late_lines_merge(
                spark, write_delivery(tmp_path / "a", feed), out_dir
            )
        )
        == merged
    )
    after = row_multiset(
        upkeep.late_lines_merge(
            spark, write_delivery(tmp_path / "b", feed, weeks=9), out_dir
        )
    )
    assert after - merged == {("1", "10", date(2021, 2, 1), 1, None, None): 1}


@pytest.mark.parametrize(("days_earlier", "inserts"), [(14, 2), (5, 6)])
def test_refresh_can_extend_date_range_backwards(
    spark, tmp_path, days_earlier, inserts
):
    existing_rows = [
        ("1", "10", week(0), 1, None, None),
        ("1", "10", week(5), 2, "0", 0.5),
    ]
    earlier_row = (None, "10", week(0) - timedelta(days=days_earlier), 1, None, None)
    filled_table = WeeklyTable(spark, tmp_path, DEMAND_SCHEMA)
    filled_table.overwrite(
        fill_gaps(create_small_table(spark, existing_rows, DEMAND_SCHEMA))
    )
    demand_df = create_small_table(spark, [*existing_rows, earlier_row], DEMAND_SCHEMA)

    assert row_multiset(refresh_filled(filled_table, demand_df), "change_type") == {
        ("insert",): inserts
    }
    assert row_multiset(filled_table.read()) == row_multiset(fill_gaps(demand_df))


def test_multi_task_refresh_reads_demand_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 4)
    existing_rows = [(str(sku), "10", week(sku), 1, None, None) for sku in range(6)]
    late_rows = [
        ("0", "10", week(0), 2, "0", 0.5),
        ("new", "10", week(7), 1, None, None),
    ]
    filled_table = WeeklyTable(spark, tmp_path, DEMAND_SCHEMA)
    overwrite_filled(
        filled_table, create_small_table(spark, existing_rows, DEMAND_SCHEMA)
    )
    demand_df = create_small_table(spark, existing_rows[1:] + late_rows, DEMAND_SCHEMA)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    changes_df = refresh_filled(
        filled_table, demand_df.mapInArrow(count_rows, DEMAND_SCHEMA)
    )

    assert row_multiset(changes_df, "change_type") == {
        ("insert",): 6 * 2 + 8,
        ("update",): 1,
    }
    assert row_multiset(filled_table.read()) == row_multiset(fill_gaps(demand_df))
    assert rows_read.value == 7


def test_forecast_is_replaced_only_by_later_origin(spark, tmp_path):
    table = WeeklyTable(spark, tmp_path, FORECAST_SCHEMA)
    forecasts = [(week(1), 1.0), (week(2), 2.0), (week(2), 3.0), (week(0), 4.0)]
    for origin, forecast in forecasts:
        forecast_df = create_small_table(
            spark, [("1", "10", week(3), origin, forecast)], FORECAST_SCHEMA
        )
        publish_forecast(table, forecast_df)
    assert row_multiset(table.read(), "origin_date", "forecast") == {(week(2), 2.0): 1}
