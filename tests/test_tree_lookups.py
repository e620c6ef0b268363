"""Tests that tree models transfer and look up only the categories they need."""

import json

import pytest

from shelfcast.config import ModelColumns
from tests.comparison import row_multiset
from tests.test_merged_rows import COLUMNS, STUMP, sales
from tests.test_plan_shapes import get_physical_plan


@pytest.fixture(scope="module")
def rows(spark):
    return sales(spark, 420, 7).selectExpr(
        "store", "season", "price", "store % 2 * 7 AS units"
    )


@pytest.fixture(scope="module")
def model(rows):
    return STUMP.fit(rows, COLUMNS)


def test_predict_looks_up_only_categories_used_in_splits(model, rows):
    predictions_df = model.predict(rows)
    assert get_physical_plan(predictions_df).count("BroadcastHashJoin") == 1
    assert predictions_df.columns == [*rows.columns, "prediction"]
    assert row_multiset(predictions_df, "units", "prediction") == {
        (0, 0.0): 240,
        (7, 7.0): 180,
    }


def test_model_without_splits_scores_every_row(rows):
    constant_model = STUMP.fit(rows, ModelColumns(("season",), (), "units"))
    assert row_multiset(constant_model.predict(rows), "prediction") == {(3.0,): 420}
