"""Evaluate published forecasts against actual sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide

from shelfcast.columns import WEEK_KEYS


def compute_accuracy_by_week(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute error metrics per forecast week up to the latest sales week; missing sales are 0.

    ``bias`` is the total of forecast minus actual units and ``wape`` the total absolute error,
    both divided by total actual units. Unlike mean percentage error, they tolerate zero-sales weeks.
    """
    actual = coalesce("units", lit(0))
    error = col("forecast") - actual
    return (
        forecasts.filter(col("date") <= sales.agg(F.max("date")).scalar())
        .join(sales.select(*WEEK_KEYS, "units"), list(WEEK_KEYS), "left")
        .groupBy("date")
        .agg(
            count("*").alias("series_count"),
            F.sum(actual).alias("actual_units"),
            avg(error * error).alias("mse"),
            try_divide(F.sum(error), F.sum(actual)).alias("bias"),
            try_divide(F.sum(F.abs(error)), F.sum(actual)).alias("wape"),
        )
    )
