"""Row and column selection for train/inference splits, filters and previews."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from shelfcast.config import DateRange, ModelColumns, ModelConfig
from shelfcast.functions.text import whole_number


class OverlappingRangesWarning(UserWarning):
    """The train and inference ranges overlap, so data leakage understates the measured error."""


@dataclass(frozen=True)
class Split:
    """A model's train and inference sets, and the columns it uses."""

    train: DataFrame
    inference: DataFrame
    columns: ModelColumns

    def labelled(self) -> DataFrame:
        """Union the train and inference sets, identifying each with a leading ``split`` column."""
        train = self.train.select(lit("train").alias("split"), "*")
        return train.unionByName(self.inference.withColumn("split", lit("inference")))


def split_by_date(
    source: DataFrame | Callable[[DateRange], DataFrame],
    config: ModelConfig,
    columns: ModelColumns,
    carry: Sequence[str] = (),
) -> Split:
    """Select the configured train and inference date ranges independently of each other.

    ``date`` and the ``carry`` columns are kept with the model's columns to identify predictions.
    ``source`` is a DataFrame or a function that builds one for a date range.
    """
    if config.train.overlaps(config.inference):
        warnings.warn(
            f"The train range ({config.train}) overlaps the inference range ({config.inference})",
            OverlappingRangesWarning,
            stacklevel=2,
        )
    output_columns = dict.fromkeys(
        ("date", *columns.predictors, columns.target, *carry)
    )

    def select_date_range(dates: DateRange) -> DataFrame:
        return (
            (source(dates) if callable(source) else source)
            .select(*output_columns)
            .filter(dates.holds())
        )

    return Split(
        select_date_range(config.train), select_date_range(config.inference), columns
    )


def filter_skus_below(df: DataFrame, limit: int) -> DataFrame:
    """Keep rows whose SKU parses to a whole number below ``limit``. Other SKUs are dropped."""
    return df.filter(whole_number(col("sku")) < limit)


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first rows in order, numbered in ``row_no``. Each task keeps only its top N."""
    top_rows = df.orderBy(*order_by).limit(num_rows)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )
