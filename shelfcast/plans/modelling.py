"""Jobs that train, track, compare and reuse demand models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from typing import Any

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, try_divide

from shelfcast.columns import FORECAST_COLUMNS, LISTING_KEYS
from shelfcast.config import STANDARD_MODEL, DateRange, ModelConfig
from shelfcast.features import FeatureSet
from shelfcast.features.holidays import HolidayDays
from shelfcast.features.recent_demand import RECENT_DEMAND_FEATURES
from shelfcast.models import tuning
from shelfcast.models.base import PREDICTION, NoTrainRowsError
from shelfcast.models.explanations import explain, split_rules
from shelfcast.models.linear import LeastSquares
from shelfcast.models.per_group import PerGroupRegressor
from shelfcast.models.promotion import ModelRegistry
from shelfcast.models.runs import RunStore
from shelfcast.models.training import (
    parse_model_config,
    fit_and_score,
    build_regressor,
    score,
)
from shelfcast.models.tree_settings import PRESETS
from shelfcast.operators.dimensions import attach_hierarchies
from shelfcast.operators.gap_fill import build_sales_series
from shelfcast.operators.selection import split_by_date
from shelfcast.operators.tasks import by_series, compute_grid_and_tasks
from shelfcast.plans.dataset import FeaturedPanel, RetailData
from shelfcast.plans.upkeep import late_lines_merge
from shelfcast.sources.workspace import materialize, resolve_output_folder

PARAM_GRID = {
    "max_depth": (3, 4),
    "learning_rate": (0.1, 0.001),
    "n_estimators": (20, 25),
}

# Hold out the last two months of the training range to validate candidate models.
VALIDATION_CONFIG = ModelConfig(
    train=DateRange.parse("2018-01-01", "2019-10-31"),
    inference=DateRange.parse("2019-11-01", "2020-01-01"),
)

_RUN_METRICS = ("train_rows", "inference_rows", "baseline_mse", "mse")


def train_and_forecast(
    spark: SparkSession,
    data_dir: str,
    config: ModelConfig | Mapping[str, Any] = ModelConfig(),
) -> DataFrame:
    """Fit one global model (boosted trees by default) and predict the inference weeks."""
    config = parse_model_config(config)
    split = RetailData.at(spark, data_dir).split(config, carry=(*LISTING_KEYS, "units"))
    return fit_and_score(split, config, keep=FORECAST_COLUMNS).predictions.select(
        *FORECAST_COLUMNS
    )


def train_and_forecast_second_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``train_and_forecast`` with the ``lgbm`` boosted-tree preset."""
    return train_and_forecast(spark, data_dir, ModelConfig(model="lgbm"))


def custom_model_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``train_and_forecast`` with a custom least-squares model on the numeric features."""
    return train_and_forecast(spark, data_dir, ModelConfig(model=LeastSquares))


def one_hot_ridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``train_and_forecast`` with MLlib ridge regression on the one-hot design matrix."""
    params = {"regParam": 0.01, "solver": "l-bfgs", "maxIter": 20}
    return train_and_forecast(
        spark, data_dir, ModelConfig(model=LinearRegression(), params=params)
    )


def recent_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week ahead with the standard model plus holiday and recent-demand features."""
    data = RetailData.at(spark, data_dir)
    featured = data.featured()
    extra_features = FeatureSet.of(
        {**RECENT_DEMAND_FEATURES, "holidays": HolidayDays(data.raw("item_holidays"))}
    )
    # The first weeks of a series have no lag values, so impute a sentinel below any real demand.
    config = STANDARD_MODEL.with_params(
        {**STANDARD_MODEL.params, "missing_value": -1}
    ).held_out()
    features = FeatureSet((*extra_features.features, *featured.features.features))
    # Partition by series before zero-filling so the lag features don't shuffle the dense panel.
    panel = featured.panel.transform(by_series, data.tasks)
    features_df = materialize(features.apply(panel.dense()))
    split = split_by_date(features_df, config, features.model_columns(config))
    return fit_and_score(split, config).predictions.select(*FORECAST_COLUMNS)


def per_dept_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per department and score each inference row with its department's model."""
    featured = RetailData.at(spark, data_dir).featured(partition_by=["dept"])
    per_dept = PerGroupRegressor(
        build_regressor(STANDARD_MODEL), "dept", listed_in=featured.panel.rows
    )
    config = ModelConfig(model=per_dept)
    columns = ("dept", *FORECAST_COLUMNS)
    return fit_and_score(
        featured.split(config, carry=["dept"]), config, keep=columns
    ).predictions


def tracked_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the standard model under a new run ID, and return its parameters and metrics."""
    store = RunStore(spark, resolve_output_folder(spark, out_dir))
    split = RetailData.at(spark, data_dir).featured().split(STANDARD_MODEL)
    run = tuning.track(store, split, STANDARD_MODEL)
    return store.runs([run]).select(*_tree_parameter_columns(), *_RUN_METRICS)


def parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    parameter_sets: Sequence[tuning.Params] = tuple(tuning.paired(**PARAM_GRID)),
) -> DataFrame:
    """Track one run per parameter set, and return their parameters and metrics in input order."""
    store = RunStore(spark, resolve_output_folder(spark, out_dir))
    split = RetailData.at(spark, data_dir).featured().split(STANDARD_MODEL)
    runs = tuning.sweep(store, split, STANDARD_MODEL, parameter_sets)
    run_no = array_position(lit([run.run_id for run in runs]), col("run_id")).cast(
        "int"
    )
    return store.runs(runs).select(
        run_no.alias("run_no"), *_tree_parameter_columns(), *_RUN_METRICS
    )


def tracked_run_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    parameter_sets: Sequence[tuning.Params] = tuple(
        tuning.paired(**PARAM_GRID, objective=["reg:squarederror"] * 2)
    ),
) -> DataFrame:
    """Track one run per parameter set, and return each run's saved predictions and logged MSE."""
    store = RunStore(spark, resolve_output_folder(spark, out_dir))
    split = RetailData.at(spark, data_dir).split(STANDARD_MODEL)
    runs = tuning.sweep(
        store, split, STANDARD_MODEL, parameter_sets, keep_predictions=True
    )
    mse_by_run_id = dict(store.runs(runs).select("run_id", "mse").collect())
    prediction_dfs = (
        store.predictions(run.run_id).select(
            lit(run_no).alias("run_no"),
            *FORECAST_COLUMNS,
            lit(mse_by_run_id[run.run_id]).cast("double").alias("recorded_mse"),
        )
        for run_no, run in enumerate(runs, 1)
    )
    return reduce(DataFrame.unionByName, prediction_dfs)


def model_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track runs for both tree presets and the linear model, ordered by ascending holdout MSE."""
    store = RunStore(spark, resolve_output_folder(spark, out_dir))
    split = RetailData.at(spark, data_dir).featured().split(ModelConfig().held_out())
    runs = tuning.compare(
        store, split, [ModelConfig(model) for model in (*PRESETS, LeastSquares)]
    )
    skill_score = 1 - try_divide("mse", "baseline_mse")
    return (
        store.runs(runs)
        .select("model", *_RUN_METRICS, skill_score.alias("skill"))
        .orderBy("mse")
    )


def best_run_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    parameter_sets: Sequence[tuning.Params] = tuple(tuning.combinations(**PARAM_GRID)),
) -> DataFrame:
    """Run a grid search against the validation weeks and save the best model."""
    store = RunStore(spark, resolve_output_folder(spark, out_dir))
    split = RetailData.at(spark, data_dir).featured().split(VALIDATION_CONFIG)
    runs = tuning.select_best(store, split, VALIDATION_CONFIG.model, parameter_sets)
    return store.runs(runs).select(
        *_tree_parameter_columns(),
        "train_rows",
        col("inference_rows").alias("validation_rows"),
        "baseline_mse",
        col("mse").alias("validation_mse"),
        (col("run_id") == runs[0].run_id).alias("is_best"),
    )


def score_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load a model by run ID and score the inference weeks without retraining.

    If ``run_id`` is omitted, a new run is tracked first, and the predictions of its in-memory
    model are also returned as ``original_prediction``.
    """
    store = RunStore(spark, resolve_output_folder(spark, out_dir))
    split = RetailData.at(spark, data_dir).featured().split(STANDARD_MODEL)
    df, columns = split.inference, FORECAST_COLUMNS
    if run_id is None:
        run = tuning.track(store, split, STANDARD_MODEL)
        df = run.model.predict(df).withColumnRenamed(PREDICTION, "original_prediction")
        run_id = run.run_id
        columns = (*columns, "original_prediction")
    return score(
        store.load_model(run_id), df, split.columns.target, keep=columns
    ).predictions


def model_split_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Return a saved model's tree splits as human-readable rules.

    If ``run_id`` is omitted, the standard model is trained and tracked first with a minimum leaf
    size of 1, so that a split can isolate any single SKU or store.
    """
    store = RunStore(spark, resolve_output_folder(spark, out_dir))
    if run_id is None:
        config = STANDARD_MODEL.with_params(
            {**STANDARD_MODEL.params, "min_child_samples": 1}
        )
        run_id = tuning.track(
            store, RetailData.at(spark, data_dir).split(config), config
        ).run_id
    return split_rules(store.load_model(run_id))


def forecast_explanations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Decompose a saved model's predictions into a base value and per-feature contributions.

    If ``run_id`` is omitted, the standard model is trained and tracked first.
    """
    store = RunStore(spark, resolve_output_folder(spark, out_dir))
    split = RetailData.at(spark, data_dir).split(STANDARD_MODEL)
    model = store.load_model(
        run_id or tuning.track(store, split, STANDARD_MODEL).run_id
    )
    explanations = explain(model, split.inference)
    explanation_columns = explanations.drop(
        *split.inference.columns, PREDICTION
    ).columns
    return explanations.select(*FORECAST_COLUMNS, *explanation_columns)


def retrain_and_promote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, test_weeks: int = 8
) -> DataFrame:
    """Retrain on history plus feed, and promote the challenger only if it wins on the latest weeks.

    If ``out_dir`` has no champion yet, the standard model trained on history is registered first.
    """
    data = RetailData.at(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    history = data.featured()
    registry = ModelRegistry(spark, folder)
    if registry.run_id() is None:
        initial_run = tuning.track(
            registry.runs, history.split(STANDARD_MODEL), STANDARD_MODEL
        )
        registry.appoint(initial_run.run_id)

    demand = late_lines_merge(spark, data_dir, folder)
    grid, num_tasks = compute_grid_and_tasks(demand)
    series = build_sales_series(by_series(demand, num_tasks), grid=grid)
    panel = series.transform(attach_hierarchies, *data.lookups).transform(materialize)
    first_test_week = grid.weeks - test_weeks
    if first_test_week < 1:
        raise NoTrainRowsError()
    config = replace(
        STANDARD_MODEL,
        train=DateRange(grid.start, grid.date_of(first_test_week - 1)),
        inference=DateRange(grid.date_of(first_test_week), grid.end),
    )
    comparison = registry.challenge(
        FeaturedPanel(panel, history.features).split(config), config
    )
    result_columns = ("champion_prediction", "challenger_prediction", "challenger_wins")
    return comparison.select(*LISTING_KEYS, "date", "units", *result_columns)


def _tree_parameter_columns() -> list[Column]:
    dtypes = {"max_depth": "int", "learning_rate": "double", "n_estimators": "int"}
    return [
        col("params")[name].cast(dtype).alias(name) for name, dtype in dtypes.items()
    ]
