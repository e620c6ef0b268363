"""Tests for stockout adjustment on a dataset small enough to verify by hand."""

from datetime import date, timedelta

import pytest

from shelfcast.forecasting import stock
from shelfcast.operators.grid import WeekGrid
from shelfcast.sources.small_tables import create_small_table
from shelfcast.sources.workspace import materialize
from tests.test_plan_shapes import get_physical_plan

GRID = WeekGrid(date(2021, 1, 4), 5)


@pytest.fixture
def tables(spark):
    def make_table(measure_ddl, values_by_date):
        rows = [("a", "1", *entry) for entry in values_by_date.items()]
        return create_small_table(
            spark, rows, f"sku string, store_id string, date date, {measure_ddl}"
        )

    on_hand_by_date = {
        GRID.start + timedelta(days=3): 9,
        GRID.date_of(1): 2,
        GRID.date_of(3): 0,
    }
    return make_table("units bigint", {GRID.start: 6}), make_table(
        "on_hand int", on_hand_by_date
    )


def adjusted_units(adjusted_df):
    return [row.adjusted_units for row in adjusted_df.orderBy("date").collect()]


def test_gap_fill_runs_after_single_sort(tables, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(stock, "materialize", capture_plan_and_materialize)
    assert adjusted_units(stock.adjust_for_stockouts(*tables, GRID)) == [6, 0, 0, 3, 0]
    after_explode, _, before_explode = plans[0].partition("Generate explode")
    assert "Sort" not in after_explode and before_explode.count("- Sort [") == 1


def test_adjusting_only_recent_weeks_uses_full_history(tables):
    assert adjusted_units(stock.adjust_for_stockouts(*tables, GRID, first_week=3)) == [
        3,
        0,
    ]
