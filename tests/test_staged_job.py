"""End-to-end tests for the staged CSV pipeline and its CLI. All input data is synthetic."""

import csv
import json
import shutil
from dataclasses import asdict, replace
from functools import partial
from itertools import islice

import pytest
from pyspark.errors import AnalysisException

from shelfcast.cli import main
from shelfcast.config import ModelConfig
from shelfcast.features import FeatureSet
from shelfcast.plans.catalog import JOBS, STREAMS
from shelfcast.plans.dataset import RetailData
from shelfcast.plans.staged import RawFiles, run_data_stages, forecast_from_files
from shelfcast.plans.upkeep import finish_stages
from shelfcast.sources.stages import MissingSourceWarning, StageFolder
from shelfcast.sources.tables import TABLE_COLUMNS
from tests.comparison import row_multiset
from tests.samples import generate_dirty_dataset

SMALL_MODEL_CONFIG = {"model": "lgbm", "params": {"max_depth": 3, "n_estimators": 2}}


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("delivered")
    tables = generate_dirty_dataset(weeks=160)

    def write_csv(name, rows):
        with open(data_dir / name, "w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows(rows)
        return str(data_dir / name)

    for shard in range(3):
        write_csv(f"transactions_{shard}.csv", tables["transaction_lines"][shard::3])
    dimension_paths = (
        write_csv(f"{name}.csv", [TABLE_COLUMNS[name], *tables[name]])
        for name in ("calendar_days", "stores", "products")
    )
    return RawFiles(str(data_dir), *dimension_paths)


def list_stage_files(out_dir):
    return {
        stage.name: set(stage.glob("*.parquet")) for stage in out_dir.glob("[a-z]*")
    }


def test_failed_job_resumes_without_transaction_files(spark, files, tmp_path):
    out_dir = tmp_path / "out"
    missing_path = str(tmp_path / "nowhere")
    with pytest.raises(AnalysisException):
        forecast_from_files(
            spark,
            replace(files, stores=missing_path),
            out_dir,
            model_config=SMALL_MODEL_CONFIG,
        )
    files_before_resume = list_stage_files(out_dir)
    assert files_before_resume.keys() == {"demand", "filled"}

    remaining_files = replace(files, transactions=missing_path)
    with pytest.warns(MissingSourceWarning, match="reusing stage demand"):
        forecast = forecast_from_files(
            spark,
            remaining_files,
            out_dir,
            {},
            SMALL_MODEL_CONFIG,
            sku_limit=10,
            resume=True,
        )

    assert files_before_resume.items() <= list_stage_files(out_dir).items()
    assert set(row_multiset(forecast.predictions, "sku")) == {
        ("1",),
        ("2",),
        ("3",),
        ("5",),
        ("07",),
    }


def test_changed_inputs_invalidate_dependent_stages(spark, files, tmp_path):
    def count_reused_stages(raw_files):
        data = RetailData(partial(raw_files.read, spark), raw_files.source)
        stage_folder = StageFolder(spark, tmp_path / "out", resume=True)
        stages = run_data_stages(data, FeatureSet(()), ModelConfig(), stage_folder)
        return sum(stage.reused for stage in islice(stages, 3))

    assert (count_reused_stages(files), count_reused_stages(files)) == (0, 3)
    changes = [
        ({"stores": shutil.copy(files.stores, tmp_path)}, 2),
        ({"products": shutil.copy(files.products, tmp_path)}, 2),
        ({"calendar": shutil.copy(files.calendar, tmp_path)}, 0),
        ({"pattern": "transactions_1.csv"}, 0),
    ]
    for change, expected_reused in changes:
        files = replace(files, **change)
        assert count_reused_stages(files) == expected_reused, change


def test_resume_with_different_source_tables_rebuilds_all_stages(
    spark, corner_shop_dir, empty_dir, tmp_path
):
    finish_stages(spark, corner_shop_dir, tmp_path)
    resumed_df = finish_stages(spark, empty_dir, tmp_path)
    assert set(row_multiset(resumed_df, "reused", "row_count")) == {(False, 0)}


def test_resume_rebuilds_incomplete_stage_and_downstream_stages(
    spark, corner_shop_dir, tmp_path
):
    expected = row_multiset(
        finish_stages(spark, corner_shop_dir, tmp_path).drop("reused")
    )
    spark.range(1).write.parquet(str(tmp_path / "panel"), mode="overwrite")

    resumed_df = finish_stages(spark, corner_shop_dir, tmp_path)

    assert row_multiset(resumed_df.drop("reused")) == expected
    assert set(row_multiset(resumed_df.filter("reused"), "stage")) == {
        ("demand",),
        ("filled",),
    }


@pytest.mark.parametrize(
    ("features", "model"), [({"weather": {}}, {}), ({}, {"model": "prophet"})]
)
def test_unknown_feature_or_model_fails_before_reading_files(
    spark, tmp_path, features, model
):
    with pytest.raises(ValueError, match="Unknown"):
        forecast_from_files(
            spark, RawFiles("a", "b", "c", "d"), tmp_path, features, model
        )
    assert not list_stage_files(tmp_path)


def test_cli_forecasts_from_config_file(spark, files, tmp_path, capsys):
    config = {
        "files": asdict(files),
        "features": {"month_of_year": {}, "discount_rate": {}},
        "model": {
            **SMALL_MODEL_CONFIG,
            "hierarchy_columns": ["sku"],
            "inference_startDate": "2020-01-02",
        },
    }
    (tmp_path / "job.json").write_text(json.dumps(config))

    main(["forecast", str(tmp_path / "job.json"), "--out", str(tmp_path / "out")])

    assert "Mean squared error: " in capsys.readouterr().out
    predictions_df = spark.read.parquet(str(tmp_path / "out" / "predictions"))
    assert {"sku", "store_id", "date", "_month_of_year", "prediction"} <= set(
        predictions_df.columns
    )


def test_cli_validates_landing_directory(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "transactions_1.csv").write_text("1,0,1,nan,nan,10\n1,0\n")
    main(["validate", "--inbox", str(tmp_path / "in"), "--out", str(tmp_path)])
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert row_multiset(quarantine_df) == {
        ("transactions_1.csv", 2, "1,0", "field_count"): 1
    }


def test_cli_runs_job_with_options(spark, corner_shop_dir, tmp_path):
    command = [
        "run",
        "stage_preview",
        "--data",
        corner_shop_dir,
        "--save",
        str(tmp_path),
    ]
    main([*command, "--set", "rows=2"])
    assert spark.read.parquet(str(tmp_path)).count() == 2
    with pytest.raises(SystemExit, match="no option 'colour'"):
        main([*command, "--set", "colour=red"])


def test_cli_lists_all_jobs(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS) + len(STREAMS)
