"""Demand uplift during the holidays listed for each SKU."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, try_divide, when

from shelfcast.features.holidays import HolidayDays
from shelfcast.operators.grid import GridSales
from shelfcast.operators.series import WeeklySeries


def compute_holiday_uplift_by_sku(
    sales: GridSales, item_holidays: DataFrame
) -> DataFrame:
    """Compare each SKU's mean chain-wide units in holiday and non-holiday weeks.

    Only weeks from a SKU's first to last sale are used; SKUs with no holiday in them are excluded.
    """
    feature = HolidayDays(item_holidays)
    sale_date = when(col("units") > 0, col("date"))
    window = Window.partitionBy("sku")
    is_active = col("date").between(
        F.min(sale_date).over(window), F.max(sale_date).over(window)
    )
    weekly_totals = sales.rows.groupBy("sku", "date").agg(F.sum("units").alias("units"))
    dense_df = WeeklySeries.of(weekly_totals, sales.grid, ["sku"], {"units": 0}).dense()
    is_holiday = col(feature.output_column) > 0
    return (
        feature.build(dense_df.withColumn("on_sale", is_active).filter("on_sale"))
        .groupBy("sku")
        .agg(
            count_if(is_holiday).alias("holiday_weeks"),
            avg(when(is_holiday, col("units"))).alias("holiday_units"),
            avg(when(~is_holiday, col("units"))).alias("ordinary_units"),
        )
        .filter(col("holiday_weeks") > 0)
        .withColumn("uplift", try_divide("holiday_units", "ordinary_units"))
    )
