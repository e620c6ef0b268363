"""Demand aggregations over the product and location hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, try_divide, year

from shelfcast.functions.dates import week_of_year
from shelfcast.functions.grouping import explode_levels, sum_if
from shelfcast.functions.pricing import is_promoted
from shelfcast.operators.dimensions import attach_hierarchies
from shelfcast.operators.grid import GridSales
from shelfcast.operators.series import WeeklySeries
from shelfcast.sources.workspace import materialize

_PRODUCT_LEVELS = {
    "all": None,
    "dept": "dept",
    "class": "class",
    "subclass": "subclass",
}
_LOCATION_LEVELS = {"all": None, "region": "region_id"}


def aggregate_by_hierarchy(panel: WeeklySeries) -> DataFrame:
    """Sum weekly units, promoted units and base-price value for every pair of hierarchy levels.

    Sales are pre-aggregated at the finest grain, then exploded to the other seven level pairs.
    """
    base_value = col("units") * coalesce("base_price", lit(0.0))
    metrics = {
        "units": F.sum("units"),
        "promoted_units": sum_if(is_promoted(), "units"),
        "base_value": F.sum(base_value),
    }
    keys = ("product_level", "product_id", "location_level", "region_id")
    weekly_totals = (
        panel.rows.groupBy("dept", "class", "subclass", "region_id", "date")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
        .select(
            explode_levels(_PRODUCT_LEVELS, *keys[:2]), "region_id", "date", *metrics
        )
        .select(
            *keys[:2], explode_levels(_LOCATION_LEVELS, *keys[2:]), "date", *metrics
        )
        .groupBy(*keys, "date")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    return WeeklySeries.of(
        weekly_totals, panel.grid, keys, dict.fromkeys(metrics, 0)
    ).dense()


def rank_best_sellers(
    sales: GridSales, stores: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` SKUs and unit shares per region and year; ties go to the smaller SKU."""
    market_keys = ["region_id", "sales_year"]
    yearly_sales = (
        sales.rows.filter(col("units") > 0)
        .groupBy(*sales.keys, year("date").alias("sales_year"))
        .agg(F.sum("units").alias("units"))
    )
    sku_totals = materialize(
        attach_hierarchies(yearly_sales, stores, products)
        .filter(col("region_id").isNotNull())
        .groupBy(*market_keys, "sku")
        .agg(F.sum("units").alias("units"))
    )
    market_totals = sku_totals.groupBy(*market_keys).agg(
        F.sum("units").alias("market_units")
    )
    rank_window = Window.partitionBy(*market_keys).orderBy(desc("units"), "sku")
    return (
        sku_totals.withColumn("sku_rank", row_number().over(rank_window))
        .filter(col("sku_rank") <= top_n)
        .join(market_totals, market_keys)
        .withColumn("unit_share", col("units") / col("market_units"))
        .select(*market_keys, "sku_rank", "sku", "units", "unit_share")
    )


def compute_seasonal_profile(
    panel: WeeklySeries, group_key: str = "subclass"
) -> DataFrame:
    """Compute each group's mean units per series by week of year, relative to its overall mean."""
    weekly_totals = (
        panel.totalled_by([group_key], units=F.sum("units"))
        .dense()
        .groupBy(group_key, week_of_year(col("date")).alias("week_of_year"))
        .agg(F.sum("series_count").alias("row_count"), F.sum("units").alias("units"))
    )
    group_window = Window.partitionBy(group_key)
    overall_mean = F.sum("units").over(group_window) / F.sum("row_count").over(
        group_window
    )
    weekly_mean = col("units") / col("row_count")
    return weekly_totals.withColumns(
        {
            "mean_units": weekly_mean,
            "seasonal_index": try_divide(weekly_mean, overall_mean),
        }
    ).drop("units")
