"""Tests that the saved zero-filled weeks are joined to dimension tables without a shuffle."""

from itertools import islice

from shelfcast.config import STANDARD_MODEL
from shelfcast.features import FeatureSet
from shelfcast.plans.dataset import RetailData
from shelfcast.plans.staged import run_data_stages
from shelfcast.sources import small_tables, stages
from tests.test_plan_shapes import get_physical_plan


def test_panel_stage_broadcasts_dimension_tables(
    spark, corner_shop_dir, tmp_path, monkeypatch
):
    session = spark.newSession()
    plans = []
    original_save = stages.save_table
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def capture_plan_and_save(df, path):
        plans.append(get_physical_plan(df))
        return original_save(df, path)

    monkeypatch.setattr(stages, "save_table", capture_plan_and_save)
    data = RetailData.at(session, corner_shop_dir)
    stage_folder = stages.StageFolder(session, tmp_path)
    *_, panel_stage = islice(
        run_data_stages(data, FeatureSet(()), STANDARD_MODEL, stage_folder), 3
    )

    assert panel_stage.name == "panel"
    assert (
        plans[-1].count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plans[-1]
    )


def test_table_over_size_limit_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(small_tables, "BROADCAST_LIMIT_BYTES", 1000)
    oversized_df = spark.range(2).selectExpr("id", "repeat('x', 1000) AS label")
    assert small_tables.measure_and_broadcast(oversized_df) is oversized_df
