"""Drift in the distribution of sales across a model's features since training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log2, trunc, when

from shelfcast.config import DateRange
from shelfcast.functions.grouping import explode_levels, sum_if
from shelfcast.sources.workspace import materialize

_EPSILON = 1e-9


def compute_quarterly_drift(
    sales: DataFrame, columns: Sequence[str], train: DateRange
) -> DataFrame:
    """Measure drift in each column's unit-weighted distribution for each quarter after training.

    ``divergence`` is the Jensen-Shannon divergence in bits: 0 if identical, 1 if disjoint.
    ``unseen_units`` sums units for values with no training sales. Null counts as its own value.
    """
    is_after_train = col("date") > train.last
    quarter = col("quarter_start")
    units_by_value = materialize(
        sales.filter((col("units") > 0) & (train.holds() | is_after_train))
        .withColumn("quarter_start", when(is_after_train, trunc("date", "quarter")))
        .select(
            "*",
            explode_levels({name: name for name in columns}, "source_column", "value"),
        )
        .groupBy("source_column", "value", "quarter_start")
        .agg(F.sum("units").alias("units"))
    )
    train_units = sum_if(quarter.isNull(), "units")
    # One row per column and calendar quarter, so small enough to broadcast.
    totals = (
        units_by_value.groupBy("source_column", "quarter_start")
        .agg(F.sum("units").alias("units"))
        .withColumn(
            "train_total", train_units.over(Window.partitionBy("source_column"))
        )
        .withColumnRenamed("units", "total")
        .filter(col("train_total") > 0)
    )
    train_share = col("trained") / col("train_total")
    quarter_share = col("units") / col("total")

    def kl_term(share: Column) -> Column:
        return when(
            share > 0, share * log2(2 * share / (train_share + quarter_share))
        ).otherwise(0.0)

    # A value with no sales in the quarter has no row, and contributes exactly its training share.
    missing_share = 1 - F.sum("trained") / F.max("train_total")
    divergence = (
        F.sum(kl_term(train_share) + kl_term(quarter_share)) + missing_share
    ) / 2
    value_window = Window.partitionBy("source_column", "value")
    return (
        units_by_value.withColumn("trained", train_units.over(value_window))
        .join(broadcast(totals), ["source_column", "quarter_start"])
        .groupBy("source_column", "quarter_start")
        .agg(
            F.sum("units").alias("units"),
            sum_if(col("trained") == 0, "units").alias("unseen_units"),
            when(divergence < _EPSILON, 0.0).otherwise(divergence).alias("divergence"),
        )
    )
