"""Tests for pipeline stages, workspace storage and table updates."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from shelfcast.cli import main
from shelfcast.sources import small_tables, workspace
from shelfcast.sources.files import create_json, read_json
from shelfcast.sources.small_tables import (
    broadcast_if_small,
    collect_small,
    create_small_table,
)
from shelfcast.sources.stages import StageFolder, save_table
from shelfcast.sources.weekly_table import WeeklyTable
from tests.comparison import row_multiset

SCHEMA = "sku string, date date, units bigint"
KEYS = ["sku", "date"]
JANUARY = date(2021, 1, 4)
FEBRUARY = date(2021, 2, 1)


def never():
    raise AssertionError("A finished stage was built again")


def test_save_table_returns_all_stored_rows(spark, tmp_path):
    assert save_table(spark.range(3), tmp_path).count() == 3
    assert save_table(spark.range(2), tmp_path).count() == 2
    assert row_multiset(save_table(spark.range(1), tmp_path, "append")) == {
        (0,): 2,
        (1,): 1,
    }


def test_save_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "stores.csv").write_text("store_id\n")
    for path in (tmp_path, tmp_path / "stores.csv"):
        with pytest.raises(FileExistsError):
            save_table(spark.range(3), path)
    assert (tmp_path / "stores.csv").read_text() == "store_id\n"


def test_stage_is_reused_only_if_parent_and_settings_are_unchanged(spark, tmp_path):
    fresh = StageFolder(spark, tmp_path)
    resumed = StageFolder(spark, tmp_path, resume=True)
    parent = fresh.stage("parent", lambda: spark.range(2))
    fresh.stage("child", lambda: parent.table, parent, "a")

    assert (
        resumed.stage("child", never, resumed.stage("parent", never), "a").table.count()
        == 2
    )
    assert not resumed.stage("child", lambda: parent.table, parent, "b").reused

    rebuilt = fresh.stage("parent", lambda: spark.range(5))
    assert (
        resumed.stage("child", lambda: rebuilt.table, rebuilt, "b").table.count() == 5
    )


def test_resume_ignores_stages_written_before_latest_fresh_run(spark, tmp_path):
    StageFolder(spark, tmp_path).stage("demand", lambda: spark.range(1))
    with pytest.raises(PySparkException):
        StageFolder(spark, tmp_path).stage("demand", lambda: spark.table("missing"))

    resumed = StageFolder(spark, tmp_path, resume=True).stage(
        "demand", lambda: spark.range(2)
    )

    assert not resumed.reused and resumed.table.count() == 2


def test_materialize_writes_to_shared_folder(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    root = workspace.get_shared_folder(spark).removeprefix("file:")
    assert files and all(root in path for path in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.json")
    create_json(spark, path, {"name": "Zé"})
    with pytest.raises(FileExistsError):
        create_json(spark, path, {})
    assert read_json(spark, path) == {"name": "Zé"}


def test_large_tables_are_neither_collected_nor_broadcast(spark):
    df = spark.range(5)
    assert len(collect_small(df, 5, "ids")) == 5
    with pytest.raises(ValueError, match="at most 4 ids"):
        collect_small(df, 4, "ids")
    assert broadcast_if_small(df, small_tables.BROADCAST_LIMIT_BYTES + 1) is df


@pytest.fixture
def table(spark, tmp_path):
    weekly_table = WeeklyTable(spark, tmp_path, SCHEMA)
    weekly_table.overwrite(
        create_small_table(spark, [("a", JANUARY, 1), (None, FEBRUARY, 2)], SCHEMA)
    )
    return weekly_table


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    df = WeeklyTable(spark, tmp_path, SCHEMA).read()
    assert (df.columns, df.count()) == (["sku", "date", "units"], 0)


def test_upsert_writes_only_delta_rows_and_preserves_reader_snapshots(spark, table):
    snapshot_df = table.read()
    folders = table.revision().folders

    updates_df = create_small_table(
        spark, [(None, FEBRUARY, 5), ("b", FEBRUARY, 6)], SCHEMA
    )
    table.upsert(updates_df, KEYS)

    assert set(row_multiset(table.read())) == {
        ("a", JANUARY, 1),
        (None, FEBRUARY, 5),
        ("b", FEBRUARY, 6),
    }
    assert set(row_multiset(snapshot_df)) == {("a", JANUARY, 1), (None, FEBRUARY, 2)}
    assert table.revision().folders == folders
    assert row_multiset(
        spark.read.parquet(f"{table.folder}/deltas/*"), *updates_df.columns
    ) == row_multiset(updates_df)


def test_compaction_preserves_rows_and_rewrites_only_updated_partitions(spark, table):
    table.upsert(
        create_small_table(spark, [(None, FEBRUARY, 5), ("b", FEBRUARY, 6)], SCHEMA),
        KEYS,
    )
    table.upsert(create_small_table(spark, [("b", FEBRUARY, 7)] * 2, SCHEMA), KEYS)
    rows_before = row_multiset(table.read())
    previous_revision = table.revision()
    assert rows_before == {
        ("a", JANUARY, 1): 1,
        (None, FEBRUARY, 5): 1,
        ("b", FEBRUARY, 7): 2,
    }

    main(["compact", table.folder])

    assert row_multiset(table.read()) == rows_before and not table.revision().deltas
    assert (
        table.revision().folders["2021-01-01"]
        == previous_revision.folders["2021-01-01"]
    )
    superseded_names = [Path(path).name for path in table.superseded_paths()]
    assert superseded_names == ["period=2021-02-01", *previous_revision.deltas]


def test_upsert_rejects_changed_key_columns_and_null_dates(spark, table):
    table.upsert(create_small_table(spark, [("a", JANUARY, 9)], SCHEMA), KEYS)
    with pytest.raises(ValueError, match="stay the same"):
        table.upsert(create_small_table(spark, [("a", JANUARY, 9)], SCHEMA), ["date"])
    with pytest.raises(PySparkException, match="has no date"):
        table.upsert(create_small_table(spark, [("a", None, 9)], SCHEMA), KEYS)


def test_failed_update_leaves_table_unchanged_and_can_be_retried(spark, table):
    rows_before = row_multiset(table.read())
    updates_df = create_small_table(spark, [("a", JANUARY, 9)], SCHEMA)
    with pytest.raises(PySparkException, match="disk on fire"):
        table.merge(
            updates_df,
            KEYS,
            lambda target_df, _: target_df.filter(raise_error("disk on fire").isNull()),
        )
    assert row_multiset(table.read()) == rows_before

    table.upsert(updates_df, KEYS)
    assert set(row_multiset(table.read(), "units")) == {(9,), (2,)}


def test_concurrent_write_conflict_raises_instead_of_losing_update(spark, table):
    def merge_with_concurrent_upsert(target_df, updates_df):
        table.upsert(create_small_table(spark, [("c", JANUARY, 3)], SCHEMA), KEYS)
        return updates_df

    with pytest.raises(FileExistsError):
        table.merge(
            create_small_table(spark, [("a", JANUARY, 9)], SCHEMA),
            KEYS,
            merge_with_concurrent_upsert,
        )
    assert set(row_multiset(table.read(), "units")) == {(1,), (2,), (3,)}


def test_overwrite_drops_partitions_missing_from_new_data(spark, table):
    table.overwrite(create_small_table(spark, [("z", JANUARY, 7)], SCHEMA))
    assert row_multiset(table.read()) == {("z", JANUARY, 7): 1}


def test_read_rejects_mismatched_partition_period(spark, table):
    with pytest.raises(ValueError, match="not partitioned by week"):
        WeeklyTable(spark, table.folder, SCHEMA, "week").read()
