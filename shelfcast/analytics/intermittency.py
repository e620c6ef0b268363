"""Demand intermittency analysis for each series."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, when

from shelfcast.operators.grid import WEEK
from shelfcast.operators.series import WeeklySeries

# Thresholds from Syntetos, Boylan and Croston, "On the categorization of demand patterns" (2005).
ADI_THRESHOLD = Fraction("1.32")
CV2_THRESHOLD = Fraction("0.49")


def classify_demand_patterns(sales: WeeklySeries) -> DataFrame:
    """Classify each series with at least one sale as smooth, intermittent, erratic or lumpy.

    Thresholds are compared using integer arithmetic, so rounding cannot affect boundary cases.
    """
    units = col("units").cast("decimal(18,0)")
    series_stats = sales.per_series(
        selling_weeks=count_if(col("units") > 0),
        total_units=F.sum("units"),
        squares=F.sum(units * units),
    ).filter(col("selling_weeks") > 0)

    n_weeks = lit(sales.grid.weeks).cast("bigint")
    selling_weeks = col("selling_weeks")
    total = col("total_units").cast("decimal(18,0)")
    cv2_numerator = selling_weeks * col("squares") - total * total
    is_high_adi = _is_ratio_at_least(n_weeks, selling_weeks, ADI_THRESHOLD)
    is_high_cv2 = _is_ratio_at_least(cv2_numerator, total * total, CV2_THRESHOLD)
    return series_stats.select(
        *sales.keys,
        n_weeks.alias("week_count"),
        "selling_weeks",
        "total_units",
        (n_weeks / selling_weeks).alias("mean_interval"),
        (cv2_numerator.cast("double") / (total * total).cast("double")).alias(
            "size_cv2"
        ),
        when(is_high_adi & is_high_cv2, "lumpy")
        .when(is_high_adi, "intermittent")
        .when(is_high_cv2, "erratic")
        .otherwise("smooth")
        .alias("demand_pattern"),
    )


def find_long_zero_runs(sales: WeeklySeries, min_weeks: int = 8) -> DataFrame:
    """Find long gaps between consecutive sales of a series, with the expected units per gap."""
    series_window = Window.partitionBy(*sales.keys)
    active_weeks = F.max(WEEK).over(series_window) - F.min(WEEK).over(series_window) + 1
    gaps = sales.rows.filter(col("units") > 0).withColumns(
        {
            "previous": lag(WEEK).over(series_window.orderBy(sales.date_column)),
            "usual": F.sum("units").over(series_window) / active_weeks,
        }
    )
    gap_weeks = (col(WEEK) - col("previous") - 1).cast("bigint")
    return gaps.filter(gap_weeks >= min_weeks).select(
        *sales.keys,
        sales.grid.dates_of(col("previous") + 1).alias("start_date"),
        sales.grid.dates_of(col(WEEK) - 1).alias("end_date"),
        gap_weeks.alias("week_count"),
        (gap_weeks * col("usual")).alias("expected_units"),
    )


def _is_ratio_at_least(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator
