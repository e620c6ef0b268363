"""Descriptive analytics jobs for demand, promotions and stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.analytics import (
    estimates,
    hierarchy,
    holidays,
    intermittency,
    loyalty,
    promotions,
    store_mix,
)
from shelfcast.operators.dimensions import attach_hierarchies
from shelfcast.plans.dataset import RetailData


def hierarchy_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly totals at every product level, per region and chain-wide."""
    return hierarchy.aggregate_by_hierarchy(
        RetailData.at(spark, data_dir).panel(categories=False)
    )


def top_skus_per_region(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Rank the best-selling SKUs per region and year."""
    data = RetailData.at(spark, data_dir)
    return hierarchy.rank_best_sellers(data.sales(), data.stores, data.products, top)


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subclass's sales relative to its average for every week of the year."""
    return hierarchy.compute_seasonal_profile(
        RetailData.at(spark, data_dir).panel(categories=False)
    )


def series_intermittency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each series' demand pattern to guide the choice of forecasting method."""
    return intermittency.classify_demand_patterns(
        RetailData.at(spark, data_dir).series(categories=False)
    )


def zero_demand_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales gaps of eight weeks or more within a series' lifetime, which may be stock-outs."""
    return intermittency.find_long_zero_runs(
        RetailData.at(spark, data_dir).series(categories=False)
    )


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of promoted to baseline units per SKU and promotion category."""
    return promotions.compute_uplift_by_category(
        RetailData.at(spark, data_dir).demand()
    )


def holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each SKU's units in its listed holiday weeks to its baseline units."""
    data = RetailData.at(spark, data_dir)
    return holidays.compute_holiday_uplift_by_sku(
        data.sales(), data.raw("item_holidays")
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SKU's percentage change in units for a 1% change in price."""
    return promotions.estimate_elasticity_by_sku(
        RetailData.at(spark, data_dir).demand(categories=False)
    )


def weekly_promoted_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each subclass on promotion, by region and week."""
    data = RetailData.at(spark, data_dir)
    return promotions.compute_promotion_pressure(
        data.sales(), data.stores, data.products
    )


def cannibalisation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how promotions affect sales of full-price SKUs in the same subclass and store."""
    data = RetailData.at(spark, data_dir)
    sales = data.series(categories=False)
    return promotions.estimate_cannibalisation(
        sales, data.stores, data.products, data.tasks
    )


def preferred_store_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each store's sales made to customers who prefer that store."""
    data = RetailData.at(spark, data_dir)
    return loyalty.compute_preferred_store_demand(data.lines, data.customers)


def store_clusters(spark: SparkSession, data_dir: str, clusters: int = 4) -> DataFrame:
    """Cluster stores by their department sales mix."""
    data = RetailData.at(spark, data_dir)
    totals = data.sales().per_series(units=F.sum("units"))
    sales_mix = store_mix.compute_sales_mix(
        attach_hierarchies(totals, data.stores, data.products)
    )
    return store_mix.cluster_stores(sales_mix, clusters)


def approx_panel_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the zero-filled table's size before building it, for cluster sizing."""
    data = RetailData.at(spark, data_dir)
    return estimates.estimate_zero_filled_size(data.lines, data.calendar)


def approx_promotion_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers reached by each promotion category."""
    data = RetailData.at(spark, data_dir)
    return estimates.estimate_promotion_reach(data.lines, data.products)


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles for typical and peak weekly units per series, by subclass and region."""
    return estimates.compute_demand_quantiles(
        RetailData.at(spark, data_dir).panel(categories=False)
    )


def approx_heavy_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs that account for at least 1% of all transaction lines."""
    return estimates.find_frequent_skus(RetailData.at(spark, data_dir).lines)
