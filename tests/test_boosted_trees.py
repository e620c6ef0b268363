"""Tests for the boosted-tree model on small synthetic datasets with a known signal."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import avg, md5, var_pop

from shelfcast.config import ModelColumns
from shelfcast.models import FittedModel
from shelfcast.models.base import NoTrainRowsError
from shelfcast.models.boosted_trees import BoostedTrees, TreeTrainer
from shelfcast.models.evaluation import mean_squared_error
from shelfcast.models.tree_inputs import FEATURES
from shelfcast.models.tree_settings import ModelParameterWarning
from shelfcast.sources.small_tables import create_small_table
from tests.comparison import row_multiset

SCHEMA = "store string, season string, constant string, price double, units bigint"
COLUMNS = ModelColumns(("store", "season", "constant"), ("price",), "units")
STUMP_PARAMS = {"max_depth": 1, "min_child_samples": 1}


def generate_store_effects(spark, seed):
    """Generate sales for 200 stores whose demand level is unrelated to their ID order."""
    rng = np.random.default_rng(seed)
    rows = [
        (str(store), season, "x", price, int(rng.poisson(rate)))
        for store in range(200)
        for season, lift in (("spring", 1), ("summer", 2), (None, 0.5))
        for price in (1.0, 1.0, 1.0, 0.5)
        for rate in [(0.5, 4, 1.5)[store % 3] * lift / price] * 3
    ]
    return create_small_table(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def train(spark):
    return generate_store_effects(spark, seed=1)


@pytest.fixture(scope="module")
def model(train):
    return BoostedTrees(max_depth=3, n_estimators=5).fit(train, COLUMNS)


def reference_boost_stumps(x, y, num_trees, learning_rate):
    """Fit boosted stumps on unaggregated rows. The gradient of squared error is twice the residual."""
    y_pred = np.zeros(len(y))
    for tree_index in range(num_trees):
        residuals = pd.Series(y - y_pred)
        stumps = (
            residuals.groupby(x <= threshold).transform("mean")
            for threshold in np.unique(x)[:-1]
        )
        best_stump = min(stumps, key=lambda stump: ((residuals - stump) ** 2).sum())
        y_pred += best_stump.to_numpy() * (2 * learning_rate if tree_index else 1)
    return y_pred


def test_training_on_aggregated_rows_matches_raw_row_reference(spark):
    rng = np.random.default_rng(3)
    x = rng.choice(8, 400, p=[0.5, 0.2, 0.1, 0.05, 0.05, 0.04, 0.03, 0.03]).astype(
        float
    )
    y = rng.poisson(np.array([1, 5, 2, 9, 0.5, 3, 7, 1])[x.astype(int)])
    df = create_small_table(
        spark, zip(x.tolist(), y.tolist()), "x double, units bigint"
    )
    trainer = TreeTrainer(df, ModelColumns((), ("x",), "units"))
    settings = BoostedTrees(**STUMP_PARAMS, learning_rate=0.2, n_estimators=4).settings

    predicted = dict(
        trainer.fit(settings).predict(df).select("x", "prediction").collect()
    )

    assert trainer.cells(settings).table.count() == 8
    assert [predicted[value] for value in x] == pytest.approx(
        reference_boost_stumps(x, y, 4, 0.2)
    )


def test_holdout_error_is_close_to_noise_floor(spark, model):
    holdout_df = generate_store_effects(spark, seed=2)
    noise, variance = holdout_df.agg(avg("units"), var_pop("units")).first()
    assert variance > 4 * noise
    assert mean_squared_error(model.predict(holdout_df), "units") < 1.2 * noise


def test_each_category_has_unique_code(model):
    codes = model.inputs.codes
    assert [codes.by_column[name].count for name in COLUMNS.categorical] == [200, 3, 1]
    assert sorted(row.code for row in codes.listing("store").collect()) == list(
        range(200)
    )


@pytest.mark.parametrize("count", [64, 65, 1000])
@pytest.mark.parametrize(
    ("varied", "other"), [("sku", "store_id"), ("store_id", "sku")]
)
def test_distinguishes_ids_with_equal_means_and_opposite_seasonality(
    spark, count, varied, other
):
    summer_mask = np.random.default_rng(count).random(count) < 0.6
    rows = [
        (
            str(varied_id),
            str(other_id),
            season,
            10 * int(sells_in_summer == (season == "summer")),
        )
        for varied_id, sells_in_summer in enumerate(summer_mask)
        for other_id in range(3)
        for season in ("summer", "winter")
    ]
    schema = f"{varied} string, {other} string, season string, units bigint"
    df = create_small_table(spark, rows, schema)
    columns = ModelColumns(("sku", "store_id", "season"), (), "units")
    fitted = BoostedTrees(max_depth=2, n_estimators=1).fit(df, columns)
    assert mean_squared_error(fitted.predict(df), "units") < 1e-9


def test_predictions_are_invariant_to_id_renaming_and_repartitioning(train, model):
    renamed_df = train.withColumn("store", md5("store")).repartition(5)
    refitted = BoostedTrees(max_depth=3, n_estimators=5).fit(renamed_df, COLUMNS)
    expected = sorted(row.prediction for row in model.predict(train).collect())
    predicted = sorted(row.prediction for row in refitted.predict(renamed_df).collect())
    assert predicted == pytest.approx(expected)


def test_unseen_categories_are_treated_like_null(spark, model):
    rows = [("new", "winter", "y", 1.0, 0), (None, None, None, 1.0, 0)]
    unseen_row, null_row = model.predict(
        create_small_table(spark, rows, SCHEMA)
    ).collect()
    assert 0 < unseen_row.prediction == null_row.prediction < 3


def test_save_and_load_preserves_predictions(spark, train, model, tmp_path):
    model.save(spark, tmp_path)
    assert row_multiset(
        FittedModel.load(spark, tmp_path).predict(train)
    ) == row_multiset(model.predict(train))


def test_error_curve_decreases_to_raw_row_mse(train, model):
    curve = model.error_curve(model.inputs.cells(train))
    assert curve == sorted(curve, reverse=True)
    assert curve[-1] == pytest.approx(mean_squared_error(model.predict(train), "units"))


def test_feature_importance_is_share_of_error_reduction(spark):
    rows = [(a, b, "x", 3 * a + b) for a in (0, 1) for b in (0, 1)] * 5
    df = create_small_table(spark, rows, "a int, b int, constant string, units bigint")
    regressor = BoostedTrees(**STUMP_PARAMS, learning_rate=0.25, n_estimators=10)

    fitted = regressor.fit(df, ModelColumns(("a", "b", "constant"), (), "units"))

    importances = fitted.importances(fitted.inputs.cells(df))
    assert importances == pytest.approx({"a": 0.9, "b": 0.1, "constant": 0}, abs=1e-4)


@pytest.mark.parametrize(("rare_rows", "leaves"), [(19, 1), (20, 2)])
def test_min_leaf_size_counts_raw_rows_not_cells(spark, rare_rows, leaves):
    rows = [("rare", 9)] * rare_rows + [("usual", 1)] * 70
    df = create_small_table(spark, rows, "a string, units bigint")
    fitted = BoostedTrees("lgbm", n_estimators=1).fit(
        df, ModelColumns(("a",), (), "units")
    )
    assert len(row_multiset(fitted.predict(df), "prediction")) == leaves


def test_lgbm_preset_limits_leaf_count_and_size(train):
    with pytest.warns(ModelParameterWarning, match="allows a depth of 5, not 9"):
        fitted = BoostedTrees("lgbm", max_depth=9, n_estimators=2).fit(train, COLUMNS)
    leaves_df = fitted.ensemble.setLeafCol("leaves").transform(
        fitted.inputs.vectors(train)
    )
    for leaf_ids in np.array(
        [row.leaves for row in leaves_df.drop(FEATURES).collect()]
    ).T:
        leaf_sizes = np.unique(leaf_ids, return_counts=True)[1]
        assert 8 < len(leaf_sizes) <= 32 and leaf_sizes.min() >= 20


def test_single_training_row_produces_constant_model(spark, train):
    single_row_df = create_small_table(spark, [("1", None, "x", 1.0, 4)], SCHEMA)
    fitted = BoostedTrees("lgbm", n_estimators=2).fit(single_row_df, COLUMNS)
    assert set(row_multiset(fitted.predict(train), "prediction")) == {(4.0,)}
    assert set(fitted.importances(fitted.inputs.cells(single_row_df)).values()) == {0}


@pytest.mark.parametrize("columns", [COLUMNS, ModelColumns((), ("price",), "units")])
def test_empty_training_set_raises(spark, columns):
    with pytest.raises(NoTrainRowsError):
        BoostedTrees().fit(create_small_table(spark, [], SCHEMA), columns)


def test_null_numeric_feature_requires_fill_value(spark):
    df = create_small_table(spark, [(None, 5), (1.0, 1)], "price double, units bigint")
    columns = ModelColumns((), ("price",), "units")
    with pytest.raises(PySparkException, match="price has missing values"):
        BoostedTrees().fit(df, columns)
    fitted = BoostedTrees(**STUMP_PARAMS, n_estimators=1, missing_value=-9).fit(
        df, columns
    )
    assert mean_squared_error(fitted.predict(df), "units") == 0


def test_parameter_aliases_are_equivalent():
    first = BoostedTrees(maxDepth=2, eta=0.5)
    second = BoostedTrees(max_depth=2, stepSize=0.5)
    assert first.params == second.params


def test_warns_for_each_unsupported_parameter():
    unsupported_params = {
        "colsample_bytree": 0.5,
        "gamma": 1,
        "n_jobs": 4,
        "reg_lambda": 2,
    }
    with pytest.warns(ModelParameterWarning, match="unsupported") as caught:
        regressor = BoostedTrees("lgbm", objective="regression", **unsupported_params)
    assert [str(warning.message).split()[0] for warning in caught] == list(
        unsupported_params
    )
    assert regressor.params == BoostedTrees("lgbm").params | {"objective": "regression"}


def test_warns_on_non_converging_learning_rate():
    with pytest.warns(ModelParameterWarning, match="overshoots"):
        BoostedTrees(learning_rate=1.0)


@pytest.mark.parametrize(
    ("preset", "params", "message"),
    [
        ("XGBoost", {}, "Unknown model 'XGBoost'"),
        ("lgbm", {"depth": 3}, "Unknown model parameters"),
        ("lgbm", {"eta": 0.1, "learning_rate": 0.2}, "two names"),
        ("lgbm", {"n_estimators": 0}, "out of range"),
        ("xgboost", {"objective": "count:poisson"}, "out of range"),
    ],
)
def test_rejects_invalid_presets_and_parameters(preset, params, message):
    with pytest.raises(ValueError, match=message):
        BoostedTrees(preset, **params)
