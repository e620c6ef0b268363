"""Tests that the README examples work as written."""

import json
import re
from pathlib import Path

from shelfcast.config import ModelConfig
from shelfcast.features import FeatureSet
from shelfcast.models.training import build_regressor
from shelfcast.plans.staged import RawFiles


def example(language):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    return re.search(f"```{language}\n(.*?)```", readme, re.DOTALL)[1]


def test_config_example_is_valid():
    config = json.loads(example("json"))
    assert RawFiles(**config["files"]).transactions == "landing"
    assert len(FeatureSet.of(config["features"]).features) == 3
    assert build_regressor(ModelConfig.of(config["model"])).params["n_estimators"] == 30


def test_python_example_runs(spark, messy_dir, tmp_path):
    namespace = {"spark": spark, "data_dir": messy_dir, "out_dir": str(tmp_path)}
    exec(example("python"), namespace)
    assert "_price_paid" in namespace["predictions"].columns
    assert namespace["run"].mse < namespace["run"].baseline.mse
