"""Tests for building the zero-filled panel from transaction lines."""

from collections import Counter
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.operators.calendar import weekly_calendar
from shelfcast.operators.gap_fill import fill_gaps, fill_gaps_within_lifespan
from shelfcast.operators.ranking import add_row_numbers
from shelfcast.plans import preparation
from shelfcast.sources.small_tables import create_small_table
from shelfcast.sources.tables import table_schema
from tests.comparison import row_multiset
from tests.samples import FIRST_MONDAY, calendar_days, week

SALES_SCHEMA = "sku string, store_id string, date date, units bigint, note string"

days = st.one_of(st.integers(0, 6).map(lambda n: 7 * n), st.integers(0, 45))
sales_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.sampled_from(["1", "1", "01", None]),
        st.one_of(days.map(lambda n: FIRST_MONDAY + timedelta(days=n)), st.none()),
        st.sampled_from([1, 2, 3, None]),
        st.sampled_from(["x", None]),
    ),
    max_size=14,
)


def reference_fill_gaps(rows, own_range):
    filled = Counter()
    for series_key in {row[:2] for row in rows if None not in row[:2]}:
        dates = [
            row[2]
            for row in rows
            if row[2] and (row[:2] == series_key or not own_range)
        ]
        for offset in range(0, (max(dates) - min(dates)).days + 1, 7) if dates else ():
            key = (*series_key, min(dates) + timedelta(days=offset))
            matches = [(*key, row[3] or 0, row[4]) for row in rows if row[:3] == key]
            filled.update(matches or [(*key, 0, None)])
    return filled


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(rows=sales_rows)
def test_gap_fill_matches_reference_implementation(spark, rows):
    sales_df = create_small_table(spark, rows, SALES_SCHEMA)
    assert row_multiset(fill_gaps(sales_df)) == reference_fill_gaps(
        rows, own_range=False
    )
    assert row_multiset(fill_gaps_within_lifespan(sales_df)) == reference_fill_gaps(
        rows, own_range=True
    )


def test_gap_fill_matches_hand_computed_values(spark, corner_shop_dir):
    filled_df = preparation.gap_fill(spark, corner_shop_dir)
    units_by_series = {}
    for row in filled_df.orderBy("date").collect():
        units_by_series.setdefault((row.sku, row.store_id), []).append(row.units)

    assert units_by_series == {
        ("1", "10"): [2, 0, 1, 0],
        ("2", "10"): [0, 0, 0, 1],
        ("3", "20"): [0, 1, 0, 0],
    }
    assert row_multiset(filled_df.dropna()) == {
        ("1", "10", date(2020, 12, 28), 1, "0", 0.5): 1
    }


def test_gap_fill_is_idempotent(spark, messy_dir):
    filled_df = preparation.gap_fill(spark, messy_dir)
    assert row_multiset(fill_gaps(filled_df.repartition(7))) == row_multiset(filled_df)


def test_columns_and_fill_values_are_configurable(spark):
    rows = [(week(0), "tea", "north", 1.5), (week(2), "tea", "north", 2.5)]
    sales_df = create_small_table(
        spark, rows, "monday date, item string, area string, kilos double"
    )

    filled_df = fill_gaps(sales_df, "monday", "item", "area", fill={"kilos": -1.0})

    assert set(row_multiset(filled_df)) == {*rows, (week(1), "tea", "north", -1.0)}
    with pytest.raises(ValueError, match="units"):
        fill_gaps(sales_df, "monday", "item", "area")


def test_stage_job_overwrites_previous_output(
    spark, messy_dir, corner_shop_dir, tmp_path
):
    preparation.weekly_demand(spark, messy_dir, tmp_path)
    preparation.weekly_demand(spark, corner_shop_dir, tmp_path)
    assert spark.read.parquet(str(tmp_path / "demand")).count() == 4


def test_week_numbers_are_contiguous_across_partitions(spark):
    calendar_rows = [
        day for day in calendar_days(FIRST_MONDAY, 30) if day[0] != "01-15-18"
    ]
    calendar_df = create_small_table(
        spark, calendar_rows * 2, table_schema("calendar_days")
    ).repartition(9)
    expected = [week(week_index) for week_index in range(30) if week_index != 2]
    assert set(row_multiset(weekly_calendar(calendar_df))) == {
        (str(n), day) for n, day in enumerate(expected)
    }


def test_calendar_date_format_is_configurable(spark):
    calendar_df = create_small_table(
        spark, [("1995.01.02", "0")], "calendar_day string, day_of_week string"
    )
    assert row_multiset(weekly_calendar(calendar_df, "yyyy.MM.dd")) == {
        ("0", date(1995, 1, 2)): 1
    }


def test_row_numbers_are_globally_ordered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 7)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    names_df = (
        session.range(500).selectExpr("cast(id AS string) AS name").repartition(5)
    )

    numbered_df = add_row_numbers(names_df, ["name"], "position")

    assert len(numbered_df.inputFiles()) == 7
    assert set(row_multiset(numbered_df, "position", "name")) == set(
        enumerate(sorted(map(str, range(500))))
    )
