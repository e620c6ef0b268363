"""Model weekly demand as the product of a SKU factor and a store factor.

The same product also estimates demand for a SKU in a store that has never stocked it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from shelfcast.operators.grid import GridSales
from shelfcast.sources.workspace import materialize


def fit_demand_factors(sales: GridSales, iterations: int = 10) -> DataFrame:
    """Return a (kind, member_id, series_count, factor) row for every SKU and store.

    Uses iterative proportional fitting over the observed series. Store factors start at 1, then
    SKU and store factors are updated alternately so each member's fitted and actual totals match.
    """
    if iterations < 1:
        raise ValueError("Fitting factors takes at least one iteration")
    rates_df = materialize(
        sales.per_series(rate=F.sum("units") / max(sales.grid.weeks, 1))
    )
    with_store_factors_df = rates_df.withColumn("factor", lit(1.0))
    for _ in range(iterations):
        sku_df = materialize(_update_factors(with_store_factors_df, "sku"))
        store_df = _update_factors(
            rates_df.join(sku_df.drop("series_count"), "sku"), "store_id"
        )
        with_store_factors_df = rates_df.join(store_df.drop("series_count"), "store_id")
    return _label_factors(sku_df, "sku", "sku").unionByName(
        _label_factors(store_df, "store_id", "store")
    )


def estimate_rates(pairs: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``weekly_units`` to (sku, store_id) rows; null where either side has no factor."""

    def select_factors(kind: str, key: str) -> DataFrame:
        kind_df = factors.filter(col("kind") == kind)
        return kind_df.select(
            col("member_id").alias(key), col("factor").alias(f"{kind}_factor")
        )

    return (
        pairs.join(select_factors("sku", "sku"), "sku", "left")
        .join(select_factors("store", "store_id"), "store_id", "left")
        .select(
            *pairs.columns,
            (col("sku_factor") * col("store_factor")).alias("weekly_units"),
        )
    )


def _update_factors(rates_df: DataFrame, key: str) -> DataFrame:
    """Compute a factor per ``key`` from the series rates and the other dimension's ``factor``."""
    factor = coalesce(try_divide(F.sum("rate"), F.sum("factor")), lit(0.0))
    return rates_df.groupBy(key).agg(
        count("*").alias("series_count"), factor.alias("factor")
    )


def _label_factors(factors: DataFrame, key: str, kind: str) -> DataFrame:
    return factors.select(
        lit(kind).alias("kind"), col(key).alias("member_id"), "series_count", "factor"
    )
