"""Tests for streaming jobs restarted between input batches. All input rows are synthetic."""

import os
from datetime import date, datetime

import pytest

from shelfcast.cli import main
from shelfcast.operators.demand import weekly_demand
from shelfcast.plans import streams
from shelfcast.plans.dataset import RetailData
from shelfcast.sources.tables import read_table
from shelfcast.sources.transaction_files import read_transaction_files
from shelfcast.streaming.demand import WeekScorer
from shelfcast.streaming.ingest import read_ingested
from tests.comparison import row_multiset
from tests.samples import (
    SMALL_DATASET,
    MALFORMED_LINES,
    NAN,
    generate_dirty_dataset,
    write_table,
    write_tables,
)

NEW_WEEK = date(2021, 1, 11)


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes rows to a new inbox file, runs the job until idle and reads its table."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_batch(job, rows):
        write_table(inbox / f"{len(list(inbox.iterdir()))}.parquet", job.source, rows)
        job.start(inbox, state_partitions=2).awaitTermination()
        return job.table.read()

    return run_batch


def make_feed_row(
    line_id, week_index, sku="1", store="10", sent_at=datetime(2021, 1, 12)
):
    return (line_id, sent_at, "1", week_index, sku, "nan", NAN, store)


def test_files_of_any_age_are_ingested_exactly_once_across_restarts(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    inbox.mkdir()
    command = [
        "ingest",
        "--inbox",
        str(inbox),
        "--out",
        str(output_dir),
        "--files-per-batch",
        "1",
    ]
    files_per_run = (
        ["transactions_9.csv", "transactions_a b.csv"],
        [],
        ["transactions_1.csv", "x.csv"],
    )
    for age_years, file_names in enumerate(files_per_run):
        for name in file_names:
            (inbox / name).write_text("\n".join(line or "" for line in MALFORMED_LINES))
            mtime = datetime(2021 - age_years, 1, 1).timestamp()
            os.utime(inbox / name, (mtime, mtime))
        main(command)

    expected_df = read_transaction_files(spark, inbox)
    assert row_multiset(
        read_ingested(spark, output_dir / "transaction_lines.parquet")
    ) == row_multiset(expected_df)
    assert (
        read_table(spark, output_dir, "transaction_lines").count()
        == expected_df.count()
        == 51
    )


def test_promoted_counts_deduplicate_members_across_batches(
    spark, corner_shop_dir, tmp_path, deliver
):
    def make_line(sku, store, discount=0.1, week_index="4"):
        return ("1", week_index, sku, "nan", discount, store)

    job = streams.promoted_counts(spark, corner_shop_dir, tmp_path)
    ignored_lines = [make_line("1", "10", 0.0), make_line("1", "10", NAN)]
    ignored_lines += [make_line("9", "10"), make_line("1", "10", week_index="04")]
    deliver(
        job,
        [
            make_line("1", "10"),
            make_line("1", "10"),
            make_line("3", "nan"),
            *ignored_lines,
        ],
    )
    counts_df = deliver(job, [make_line("1", "77"), make_line("2", "10")])

    assert row_multiset(counts_df) == {
        ("1", NEW_WEEK, 4, 2, 2): 1,
        ("2", NEW_WEEK, 1, 1, 0): 1,
    }


def test_late_arrivals_distinguishes_late_rows_from_duplicates(
    spark, corner_shop_dir, tmp_path, deliver
):
    early_row = make_feed_row(1, "4", sent_at=datetime(2021, 1, 10, 23, 59))
    on_time_row = make_feed_row(2, "4", sku=None, sent_at=datetime(2021, 1, 17, 23, 59))
    late_rows = [
        make_feed_row(line_id, "4", sent_at=datetime(2021, 1, 25)) for line_id in (3, 4)
    ]
    job = streams.late_arrivals(spark, corner_shop_dir, tmp_path)
    deliver(job, [on_time_row, on_time_row, early_row, make_feed_row(5, "99")])

    assert set(row_multiset(deliver(job, [on_time_row, *late_rows]))) == {
        (NEW_WEEK, -1, 1, 0, 0.25),
        (NEW_WEEK, 0, 1, 2, 0.5),
        (NEW_WEEK, 2, 2, 0, 1.0),
    }


def test_alert_triggers_at_threshold_and_updates_with_new_sales(
    spark, corner_shop_dir, tmp_path, deliver
):
    job = streams.demand_alerts(spark, corner_shop_dir, tmp_path)
    historical_rows = [make_feed_row(line_id, "3") for line_id in range(10, 15)]
    missing_sku_rows = [
        make_feed_row(line_id, "4", sku="nan") for line_id in range(20, 25)
    ]
    new_series_rows = [
        make_feed_row(line_id, "4", store="20") for line_id in range(30, 33)
    ]

    assert not row_multiset(
        deliver(
            job,
            [
                make_feed_row(1, "4"),
                make_feed_row(2, "4"),
                make_feed_row(2, "4"),
                *historical_rows,
                *missing_sku_rows,
            ],
        )
    )
    assert row_multiset(
        deliver(job, [make_feed_row(1, "4"), make_feed_row(3, "4")])
    ) == {("1", "10", NEW_WEEK, 3, 0.75): 1}
    assert row_multiset(deliver(job, [make_feed_row(4, "4"), *new_series_rows])) == {
        ("1", "10", NEW_WEEK, 4, 0.75): 1,
        ("1", "20", NEW_WEEK, 3, 0.0): 1,
    }


def test_alert_baselines_are_not_recomputed_on_restart(spark, tmp_path, deliver):
    data_dir = write_tables(tmp_path / "data", SMALL_DATASET)
    deliver(
        streams.demand_alerts(spark, data_dir, tmp_path),
        [make_feed_row(line_id, "4") for line_id in range(3)],
    )
    extended_lines = (
        SMALL_DATASET["transaction_lines"] + [make_feed_row(0, "4")[2:]] * 50
    )
    write_tables(
        tmp_path / "data", SMALL_DATASET | {"transaction_lines": extended_lines}
    )

    alerts_df = deliver(
        streams.demand_alerts(spark, data_dir, tmp_path), [make_feed_row(3, "4")]
    )

    assert row_multiset(alerts_df) == {("1", "10", NEW_WEEK, 4, 0.75): 1}
