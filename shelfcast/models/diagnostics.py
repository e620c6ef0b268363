"""Boosted-tree diagnostics: feature importance, error by tree count and rolling backtests."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_distinct

from shelfcast.concurrency import map_concurrently
from shelfcast.config import ModelColumns
from shelfcast.functions.grouping import explode_levels
from shelfcast.models.base import PREDICTION, Regressor
from shelfcast.models.boosted_trees import TreeTrainer
from shelfcast.models.evaluation import Baseline, TargetSummary, squared
from shelfcast.models.training import fit_and_summarise
from shelfcast.models.tree_settings import TreeSettings
from shelfcast.operators.selection import Split
from shelfcast.sources.small_tables import create_small_table


def compute_error_by_tree_count(split: Split, settings: TreeSettings) -> DataFrame:
    """Fit one ensemble and return its training and holdout MSE after each boosting iteration."""
    trainer = TreeTrainer(split.train, split.columns)
    model = trainer.fit(settings)
    train_cells = trainer.cells(settings)
    holdout_cells = model.inputs.cells(split.inference)
    train_errors = model.error_curve(train_cells)
    holdout_errors = model.error_curve(holdout_cells)
    baseline = Baseline.between(train_cells.target, holdout_cells.target)
    return create_small_table(
        split.train.sparkSession,
        [
            (
                tree_count,
                baseline.train_rows,
                baseline.inference_rows,
                baseline.mse,
                *errors,
            )
            for tree_count, errors in enumerate(zip(train_errors, holdout_errors), 1)
        ],
        "tree_count int, train_rows bigint, holdout_rows bigint, baseline_mse double, "
        "train_mse double, holdout_mse double",
    )


def compute_predictor_importance(
    train_df: DataFrame, columns: ModelColumns, settings: TreeSettings
) -> DataFrame:
    """Fit one ensemble and return each predictor's importance, rank and training cardinality."""
    trainer = TreeTrainer(train_df, columns)
    model = trainer.fit(settings)
    importances = model.importances(trainer.cells(settings))
    ranked = sorted(importances.items(), key=lambda item: (-item[1], item[0]))
    ranks_df = create_small_table(
        train_df.sparkSession,
        [(name, importance, rank) for rank, (name, importance) in enumerate(ranked, 1)],
        "predictor string, importance double, importance_rank int",
    )
    values_df = model.inputs.codes.vocabulary.select("source_column", "category")
    if settings.missing_value is None:
        numeric_df = trainer.cells(settings).distinct_numbers(columns.numeric)
        values_df = values_df.union(
            numeric_df.withColumn("value", col("value").cast("string"))
        )
    # Use the original rows, because cells cannot distinguish imputed values from real ones.
    elif levels := {name: name for name in columns.numeric}:
        numeric_df = train_df.select(*levels).distinct()
        values_df = values_df.union(
            numeric_df.select(explode_levels(levels, "source_column", "category"))
        )
    cardinality_df = values_df.groupBy(col("source_column").alias("predictor")).agg(
        count_distinct("category").alias("distinct_values")
    )
    return cardinality_df.join(ranks_df, "predictor")


def backtest_rolling_origins(
    spark: SparkSession,
    regressor: Regressor,
    origins: Sequence[date],
    split_at: Callable[[date], Split],
) -> DataFrame:
    """Refit at each forecast origin and compute the MSE on the weeks ``split_at`` holds out."""

    def evaluate(origin: date) -> tuple:
        split = split_at(origin)
        model, train_summary = fit_and_summarise(regressor, split.train, split.columns)
        predictions_df = model.predict(split.inference)
        target = split.columns.target
        mse_expr = avg(squared(col(target) - col(PREDICTION)))
        *holdout_stats, mse = predictions_df.agg(
            *TargetSummary.aggregates(target), mse_expr
        ).first()
        baseline = Baseline.between(train_summary, TargetSummary(*holdout_stats))
        return origin, baseline.train_rows, baseline.inference_rows, baseline.mse, mse

    return create_small_table(
        spark,
        map_concurrently(spark, evaluate, origins),
        "origin_date date, train_rows bigint, test_rows bigint, baseline_mse double, mse double",
    )
