"""Tests for the physical plan properties that determine whether jobs scale."""

import re

import pytest

from shelfcast.operators.gap_fill import fill_gaps
from shelfcast.plans import analysis, data_quality, feature_tables, forecasts
from shelfcast.plans.dataset import RetailData
from shelfcast.sources.workspace import materialize


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(plan):
    return re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan)
    )


def test_gap_fill_runs_after_all_shuffles_and_joins(spark, chain_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(RetailData.at(session, chain_dir).panel().dense())
    after_explode, _, before_explode = plan.partition("Generate explode")
    assert "SortMergeJoin" in before_explode
    assert "Exchange" not in after_explode and "Join" not in after_explode


def test_features_do_not_shuffle_panel_on_low_cardinality_keys(spark, chain_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not get_shuffle_keys(
        get_physical_plan(RetailData.at(session, chain_dir).featured().table)
    )


def test_gap_fill_adds_no_shuffle_or_sort_to_weekly_demand(spark, chain_dir):
    plan = get_physical_plan(RetailData.at(spark, chain_dir).series().dense())
    assert get_shuffle_keys(plan) == ["sku, store_id", "sku, store_id, date, promo_cat"]
    assert plan.count("- Sort [") == 1
    assert re.search(r"HashAggregate.*partial_count", plan)


def test_multi_task_gap_fill_uses_single_shuffle(spark, chain_dir):
    filled_df = fill_gaps(
        materialize(RetailData.at(spark, chain_dir).demand()), tasks=5
    )
    assert get_shuffle_keys(get_physical_plan(filled_df)) == ["sku, store_id"]
    assert len(materialize(filled_df).inputFiles()) == 5


def test_lag_features_reuse_series_partitioning(spark, chain_dir):
    plan = get_physical_plan(
        feature_tables.custom_feature_recent_demand(spark, chain_dir)
    )
    assert get_shuffle_keys(plan) == ["sku, store_id", "sku, store_id, date"]


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (analysis.series_intermittency, {"week_index", "sku", "store_id"}),
        (analysis.price_elasticity, {"week_index", "sku", "discount", "store_id"}),
        (analysis.preferred_store_share, {"customer_id", "store_id"}),
        (analysis.approx_heavy_skus, {"sku"}),
    ],
)
def test_scans_prune_unused_columns(spark, chain_dir, job, columns):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = get_physical_plan(job(session, chain_dir))
    scans = re.findall(r"FileScan parquet \[(.*?)\].*transaction_lines", plan)
    assert set(re.findall(r"([a-z_]+)#", ",".join(scans))) == columns


@pytest.mark.parametrize(
    "job",
    [
        analysis.approx_demand_quantiles,
        analysis.cannibalisation_effect,
        analysis.series_intermittency,
        analysis.top_skus_per_region,
        analysis.zero_demand_runs,
        data_quality.mixed_promotion_weeks,
        forecasts.intermittent_demand_forecast,
        forecasts.seasonal_naive_forecast,
        forecasts.smoothing_forecast,
    ],
)
def test_analyses_avoid_gap_fill_python_udfs_and_cross_joins(spark, chain_dir, job):
    plan = get_physical_plan(job(spark, chain_dir))
    assert not re.search("_span_first|Python|InArrow|Cartesian|NestedLoop", plan)
