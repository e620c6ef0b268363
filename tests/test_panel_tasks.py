"""Tests that model input series are evenly partitioned, with no unnecessary shuffles or scans."""

from pyspark.sql.functions import lit

from shelfcast.columns import LISTING_KEYS
from shelfcast.forecasting.planning import compare_discounts
from shelfcast.models.linear import LinearModel
from shelfcast.models.promotion import ModelRegistry
from shelfcast.operators import tasks
from shelfcast.operators.series import IS_SERIES_START
from shelfcast.plans import dataset, modelling, staged
from tests.comparison import row_multiset
from tests.test_merged_rows import with_read_counter
from tests.test_plan_shapes import get_physical_plan, get_shuffle_keys


def test_challenger_training_files_are_sized_by_weekly_row_count(
    spark, messy_dir, monkeypatch
):
    def stub_challenge(self, split, config):
        result_columns = (
            "champion_prediction",
            "challenger_prediction",
            "challenger_wins",
        )
        return split.train.withColumns(dict.fromkeys(result_columns, lit(None)))

    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(ModelRegistry, "run_id", lambda self: "appointed")
    monkeypatch.setattr(ModelRegistry, "challenge", stub_challenge)

    train_df = modelling.retrain_and_promote(spark, messy_dir)

    assert (
        len(train_df.inputFiles()) >= 0.5 * train_df.count() / tasks.ROWS_PER_TASK > 2
    )


def test_scenarios_use_series_start_rows_and_cover_all_listings(spark, messy_dir):
    featured = dataset.RetailData.at(spark, messy_dir).featured()
    scenarios_df = compare_discounts(
        featured.panel, featured.features, LinearModel(1.0, {}), [0]
    )
    assert IS_SERIES_START in get_physical_plan(scenarios_df)
    assert row_multiset(scenarios_df, *LISTING_KEYS) == row_multiset(
        featured.table.select(*LISTING_KEYS).distinct()
    )


def test_joining_small_dimension_tables_does_not_shuffle_series(
    spark, messy_dir, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(dataset, "materialize", lambda df, partition_by: df)
    data = dataset.RetailData.at(session, messy_dir)
    panel_df = data.featured().panel.rows
    assert not {"store_id", "sku"} & set(get_shuffle_keys(get_physical_plan(panel_df)))
    assert row_multiset(panel_df) == row_multiset(data.panel().rows)


def test_planning_filled_stage_reads_demand_once(spark, messy_dir):
    data = dataset.RetailData.at(spark, messy_dir)
    demand_df, rows_read = with_read_counter(data.demand())
    filled_df = staged._fill_gaps_balanced(demand_df)
    assert rows_read.value == data.demand().count()
    assert row_multiset(filled_df) == row_multiset(data.series().dense())
