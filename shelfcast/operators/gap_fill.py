"""Gap filling for weekly series: missing weeks are treated as zero sales."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.operators.grid import WeekGrid
from shelfcast.operators.series import WeeklySeries, expand_spans, mark_spans

DEFAULT_FILL_VALUES = {"units": 0}


def build_sales_series(
    sales: DataFrame,
    date_column: str = "date",
    product_column: str = "sku",
    location_column: str = "store_id",
    *,
    fill: Mapping[str, Any] = DEFAULT_FILL_VALUES,
    grid: WeekGrid | None = None,
) -> WeeklySeries:
    """Build a series for each observed product-location pair over the table's full date range.

    Rows with a null key count towards the date range but form no series. In missing weeks, columns
    take their value from ``fill`` or are null. Pass ``grid``, if known, to avoid scanning ``sales``
    for the range.
    """
    keys = (product_column, location_column)
    fill_values = _get_fill_values(sales, (*keys, date_column), fill)
    grid = grid or WeekGrid.spanning(sales, date_column)
    return WeeklySeries.of(
        sales.dropna(subset=keys), grid, keys, fill_values, date_column
    )


def fill_gaps(
    sales: DataFrame,
    date_column: str = "date",
    product_column: str = "sku",
    location_column: str = "store_id",
    *,
    fill: Mapping[str, Any] = DEFAULT_FILL_VALUES,
    grid: WeekGrid | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Densify ``build_sales_series`` to one row per series and week, dropping off-grid dates.

    Spark sizes partitions by the input sales, not by the zero-filled output. For very sparse
    sales, set ``tasks`` to the number of partitions to distribute the series across.
    """
    grid = grid or WeekGrid.spanning(sales, date_column)
    if tasks:
        sales = sales.repartition(tasks, product_column, location_column)
    return build_sales_series(
        sales, date_column, product_column, location_column, fill=fill, grid=grid
    ).dense()


def fill_gaps_within_lifespan(
    sales: DataFrame,
    date_column: str = "date",
    product_column: str = "sku",
    location_column: str = "store_id",
    *,
    fill: Mapping[str, Any] = DEFAULT_FILL_VALUES,
) -> DataFrame:
    """Fill gaps only between the first and last observed dates of each series.

    This avoids adding zero sales for weeks before a product was launched or after it was
    delisted.
    """
    keys = (product_column, location_column)
    fill_values = _get_fill_values(sales, (*keys, date_column), fill)
    window = Window.partitionBy(*keys)
    bounded_df = sales.dropna(subset=keys).withColumns(
        {
            "_start": F.min(date_column).over(window),
            "_end": F.max(date_column).over(window),
        }
    )
    start, end = col("_start"), col("_end")
    spans = mark_spans(bounded_df, keys, fill_values, date_column, start, end)
    return expand_spans(spans, fill_values, date_column, start).drop("_start", "_end")


def _get_fill_values(
    sales: DataFrame, keys: tuple[str, ...], fill: Mapping[str, Any]
) -> dict[str, Any]:
    missing_columns = [name for name in (*keys, *fill) if name not in sales.columns]
    if missing_columns:
        raise ValueError(f"The table to fill has no column {missing_columns}")
    return {name: fill.get(name) for name in sales.columns if name not in keys}
