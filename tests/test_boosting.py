"""Tests for histogram-based boosting, which builds the same trees as MLlib and scales with row count."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col

from shelfcast.config import ModelColumns
from shelfcast.models import boosting, cell_blocks, tree_inputs
from shelfcast.models.boosted_trees import BoostedTrees
from shelfcast.models.evaluation import mean_squared_error
from shelfcast.models.tree_inputs import FEATURES
from shelfcast.sources.small_tables import create_small_table

COLUMNS = ModelColumns(("store", "season"), ("price",), "units")


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    store, season, price = rng.integers([40, 4, 9], size=(3000, 3)).T
    units = rng.gamma(1 + store % 3 + season * (price < 4))
    records = zip(store.tolist(), season.tolist(), price.tolist(), units.tolist())
    return create_small_table(
        spark, records, "store int, season int, price int, units double"
    )


def predictions(scored_df):
    return [
        row.prediction
        for row in sorted(scored_df.select("units", "prediction").collect())
    ]


def test_ensemble_matches_mllib_with_multiple_tasks_and_blocks(rows, monkeypatch):
    monkeypatch.setattr(cell_blocks, "FEWEST_CELLS_PER_TASK", 100)
    monkeypatch.setattr(cell_blocks, "CELLS_PER_BLOCK", 50)
    monkeypatch.setattr(boosting, "TREES_PER_LINEAGE", 2)
    model = BoostedTrees(max_depth=3, learning_rate=0.1, n_estimators=4).fit(
        rows, COLUMNS
    )
    vectors_df = model.inputs.vectors(rows)
    mllib_model = GBTRegressor(
        featuresCol=FEATURES,
        labelCol="units",
        maxDepth=3,
        stepSize=0.1,
        maxIter=4,
        maxBins=64,
        minInstancesPerNode=20,
    ).fit(vectors_df)

    expected = pytest.approx(predictions(mllib_model.transform(vectors_df)))
    assert predictions(model.predict(rows)) == expected
    assert predictions(model.ensemble.transform(vectors_df)) == expected


def test_finds_best_split_across_one_million_categories():
    is_high_demand = np.random.default_rng(1).random(1_000_000) < 0.3
    histogram = np.array([np.full(len(is_high_demand), 2.0), 10.0 * is_high_demand])
    split = boosting.find_best_split(0, histogram, is_ordered=False, least_rows=20)
    assert np.array_equal(split.goes_left, ~is_high_demand)
    assert split.gain == pytest.approx((5.0 * is_high_demand).var())


def test_high_cardinality_numeric_feature_uses_quantile_bins(spark, monkeypatch):
    monkeypatch.setattr(cell_blocks, "MOST_COUNTED_VALUES", 100)
    df = spark.range(640).withColumn("units", (col("id") >= 320).cast("int"))
    stump = BoostedTrees(max_depth=1, n_estimators=1).fit(
        df, ModelColumns((), ("id",), "units")
    )
    assert mean_squared_error(stump.predict(df), "units") == 0


def test_subsample_is_redrawn_for_each_tree(rows):
    model = BoostedTrees(max_depth=1, n_estimators=3, subsample=0.5).fit(rows, COLUMNS)
    root_counts = (
        model.saved_nodes.filter("nodeData.id = 0")
        .select("nodeData.rawCount")
        .collect()
    )
    assert len(set(root_counts)) == 3 and all(
        1300 < sample_size < 1700 for (sample_size,) in root_counts
    )


def test_partially_aggregated_cells_produce_same_ensemble(rows, monkeypatch):
    regressor = BoostedTrees(max_depth=2, n_estimators=2)
    baseline = regressor.fit(rows, COLUMNS)
    merged_cells = baseline.inputs.cells(rows)
    monkeypatch.setattr(tree_inputs, "ROWS_PER_MERGE", 100)
    monkeypatch.setattr(tree_inputs, "WORTHWHILE_SHARE", 0)

    model = regressor.fit(rows.repartition(3), COLUMNS)
    partial_cells = model.inputs.cells(rows.repartition(3))

    assert (
        merged_cells.table.count()
        < partial_cells.table.count()
        < partial_cells.target.rows
        == 3000
    )
    assert predictions(model.predict(rows)) == pytest.approx(
        predictions(baseline.predict(rows))
    )
    assert model.error_curve(partial_cells) == pytest.approx(
        baseline.error_curve(merged_cells)
    )


def test_cells_repeated_across_partitions_are_merged(spark, monkeypatch):
    monkeypatch.setattr(tree_inputs, "ROWS_PER_MERGE", 10)
    df = spark.range(0, 400, 1, 4).selectExpr("id % 20 AS x", "id AS units")
    stump = BoostedTrees(max_depth=1, n_estimators=1).fit(
        df, ModelColumns((), ("x",), "units")
    )
    cells = stump.inputs.cells(df)
    assert sorted(cells.table.collect()) == [(x, 20, 190 + x) for x in range(20)]
    assert cells.inner_mse == pytest.approx(np.arange(0, 400, 20).var())
