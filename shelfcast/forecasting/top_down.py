"""Top-down forecasting: forecast the more stable group demand, then allocate it to the series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, try_divide

from shelfcast.functions.dates import WEEKS_PER_YEAR
from shelfcast.functions.grouping import join_null_safe
from shelfcast.operators.dimensions import attach_hierarchies
from shelfcast.operators.grid import GridSales, units_between, units_in
from shelfcast.sources.workspace import materialize

_GROUP_KEYS = ("subclass", "region_id")


def forecast_top_down(
    sales: GridSales, stores: DataFrame, products: DataFrame, horizon: int = 4
) -> DataFrame:
    """Allocate a seasonal naive forecast per (subclass, region) by last year's sales shares.

    If a group had no sales in the last year, its series get equal shares. Group totals are
    aggregated and joined back, because a window would move a whole group into one task.
    """
    grid = sales.grid
    series_df = sales.per_series(
        recent=units_between(grid.weeks - WEEKS_PER_YEAR, grid.last_week),
        year_ago=units_in(
            [grid.weeks + step - WEEKS_PER_YEAR for step in range(horizon)]
        ),
    )
    members_df = materialize(
        attach_hierarchies(
            series_df, stores, products.select("sku", "subclass").distinct()
        )
    )
    groups_df = members_df.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("members"),
        F.sum("recent").alias("group_recent"),
        array(*(F.sum(col("year_ago")[step]) for step in range(horizon))).alias(
            "totals"
        ),
    )
    share = coalesce(try_divide("recent", "group_recent"), 1 / col("members"))
    return (
        join_null_safe(members_df, groups_df, _GROUP_KEYS)
        .select("*", posexplode("totals").alias("step", "group_forecast"))
        .select(
            *_GROUP_KEYS,
            *sales.keys,
            grid.dates_of(col("step") + grid.weeks).alias("date"),
            "group_forecast",
            share.alias("member_share"),
            (col("group_forecast") * share).alias("forecast"),
        )
    )
