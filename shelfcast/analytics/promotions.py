"""Promotion effects on the promoted SKU and on competing SKUs in the same subclass.

Promotions are only observed in weeks with sales. Uplift and elasticity therefore exclude
zero-sales weeks, which would otherwise all be treated as full price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    inline,
    lit,
    log,
    struct,
    try_divide,
    var_pop,
    when,
)

from shelfcast.columns import SERIES_KEYS
from shelfcast.functions.grouping import sum_if
from shelfcast.functions.pricing import discount_or_zero, is_promoted, log_price_ratio
from shelfcast.operators.dimensions import attach_hierarchies, get_memberships
from shelfcast.operators.grid import WEEK, GridSales
from shelfcast.operators.series import IS_SERIES_START, WeeklySeries
from shelfcast.operators.tasks import by_keys

# Metrics summed over a set of series: series count, baseline weekly units, and count of series with
# a positive baseline. The last distinguishes an exact 0 from floating-point subtraction error.
_SHELF_TOTALS = ("series", "usual", "sellers")


def compute_uplift_by_category(demand: DataFrame) -> DataFrame:
    """Compare each SKU's units in promoted weeks with its non-promoted weeks in the same stores."""
    non_promoted_units = when(~is_promoted(), col("units"))
    return (
        demand.dropna(subset=SERIES_KEYS)
        .withColumn(
            "base", avg(non_promoted_units).over(Window.partitionBy(*SERIES_KEYS))
        )
        .filter(is_promoted() & col("base").isNotNull())
        .groupBy("sku", "promo_cat")
        .agg(
            count("*").alias("promoted_weeks"),
            F.sum("units").alias("promoted_units"),
            F.sum("base").alias("base_units"),
        )
        .withColumn("uplift", col("promoted_units") / col("base_units"))
    )


def estimate_elasticity_by_sku(sales: DataFrame) -> DataFrame:
    """Estimate each SKU's price elasticity by log-log regression with store fixed effects.

    Discounts outside [0, 1) are excluded as invalid data. Elasticity is null for a SKU whose
    price never varied within a store.
    """
    discount = discount_or_zero()
    log_price = log_price_ratio()
    weeks = count("*")
    price_varied = F.min(discount) < F.max(discount)
    series_stats = (
        sales.dropna(subset=SERIES_KEYS)
        .filter((discount >= 0) & (discount < 1))
        .groupBy(*SERIES_KEYS)
        .agg(
            weeks.alias("weeks"),
            when(price_varied, weeks * covar_pop(log_price, log("units"))).alias(
                "products"
            ),
            when(price_varied, weeks * var_pop(log_price)).alias("squares"),
        )
    )
    slope = try_divide(F.sum("products"), F.sum("squares"))
    return series_stats.groupBy("sku").agg(
        F.sum("weeks").alias("observations"),
        count("*").alias("store_count"),
        when(F.abs(slope) <= 1e-9, 0.0).otherwise(slope).alias("elasticity"),
    )


def compute_promotion_pressure(
    sales: GridSales, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the share of SKUs on promotion per subclass, region and week."""
    market_keys = ("region_id", "subclass")
    # Emit a null-date row for every series in addition to its promoted dates, so a single distinct
    # count gives both the promoted SKUs per week and the total SKU count.
    dates = array(when(is_promoted(), col("date")), lit(None))
    series_dates = sales.rows.select(
        *sales.keys, explode(array_distinct(dates)).alias("date")
    )
    sku_counts = (
        attach_hierarchies(series_dates.distinct(), stores, products)
        .dropna(subset=market_keys)
        .groupBy(*market_keys, "date")
        .agg(count_distinct("sku").alias("promoted_skus"))
        .withColumn(
            "sku_count", F.max("promoted_skus").over(Window.partitionBy(*market_keys))
        )
    )
    dense_df = WeeklySeries.of(
        sku_counts, sales.grid, market_keys, {"promoted_skus": 0}
    ).dense()
    share = col("promoted_skus") / col("sku_count")
    return dense_df.withColumn("promoted_share", share).select(
        *market_keys, "date", "sku_count", "promoted_skus", "promoted_share"
    )


def estimate_cannibalisation(
    sales: WeeklySeries,
    stores: DataFrame,
    products: DataFrame,
    n_partitions: int | None = None,
) -> DataFrame:
    """Compare non-promoted sales with their baseline, by the number of promoted competitors.

    Competitors share a *shelf*, i.e. a (store, subclass) group. Zero-sales weeks are derived by
    subtraction: each week's non-promoted totals are the shelf totals minus the promoted totals, and
    a week with no shelf sales has no promoted competitors. Shelves are distributed across
    ``n_partitions`` partitions.
    """
    shelf = col("shelf")
    promoted = col("promoted")
    first_seen = col("opened")
    current_week = struct(
        promoted["series"].alias("rivals"),
        col("units"),
        *((shelf[name] - promoted[name]).alias(name) for name in _SHELF_TOTALS),
    )
    # Summed per shelf, this gives the totals for all weeks minus the totals for weeks with sales.
    zero_sales_weeks = struct(
        lit(0).alias("rivals"),
        lit(0).alias("units"),
        *(
            (first_seen[name] * sales.grid.weeks - shelf[name]).alias(name)
            for name in _SHELF_TOTALS
        ),
    )
    return (
        _aggregate_shelf_weeks(sales, stores, products, n_partitions)
        .select("subclass", inline(array(current_week, zero_sales_weeks)))
        .groupBy("subclass", "rivals")
        .agg(
            F.sum("series").alias("row_count"),
            F.sum("units").alias("units"),
            when(F.sum("sellers") > 0, F.sum("usual"))
            .otherwise(0.0)
            .alias("expected_units"),
        )
        .filter(col("row_count") > 0)
        .withColumn("demand_ratio", try_divide("units", "expected_units"))
    )


def _aggregate_shelf_weeks(
    sales: WeeklySeries,
    stores: DataFrame,
    products: DataFrame,
    n_partitions: int | None,
) -> DataFrame:
    """Return non-promoted ``units`` and three structs of totals per shelf and week with sales.

    ``shelf`` covers all series on the shelf, ``promoted`` the series promoted that week, and
    ``opened`` the series first seen that week.
    """
    on_promotion = is_promoted()
    series_window = Window.partitionBy(*sales.keys)
    baseline_units = try_divide(
        sum_if(~on_promotion, "units").over(series_window),
        sales.grid.weeks - count_if(on_promotion).over(series_window),
    )

    def build_totals(condition: Column) -> Column:
        return struct(*(sum_if(condition, name).alias(name) for name in _SHELF_TOTALS))

    window = Window.partitionBy("store_id", "subclass")
    shelf_totals = (
        F.sum(col("opened")[name]).over(window).alias(name) for name in _SHELF_TOTALS
    )
    return (
        sales.rows.withColumn("usual", coalesce(baseline_units, lit(0.0)))
        .withColumns({"series": lit(1), "sellers": (col("usual") > 0).cast("int")})
        .join(stores, "store_id", "left_semi")
        .join(get_memberships(products, "sku", "subclass"), "sku")
        .transform(by_keys, n_partitions, "store_id", "subclass")
        .groupBy("store_id", "subclass", WEEK)
        .agg(
            sum_if(~on_promotion, "units").alias("units"),
            build_totals(on_promotion).alias("promoted"),
            build_totals(col(IS_SERIES_START)).alias("opened"),
        )
        .withColumn("shelf", struct(*shelf_totals))
    )
