"""A plug-in feature backed by a lookup table of per-SKU holidays (special demand days)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lit,
    regexp_extract_all,
    sequence,
)

from shelfcast.features.base import NUMERIC, Feature
from shelfcast.functions.dates import DAYS_PER_WEEK, parse_date_strict

HOLIDAY_FORMAT = "M/d/yyyy"


def parse_holiday_dates(item_holidays: DataFrame) -> DataFrame:
    """Parse strings such as ``['3/9/2018', '10/17/2018']`` into distinct (sku, holiday) rows."""
    date_strings = regexp_extract_all("holidays", lit("'([^']*)'"))
    return (
        item_holidays.select("sku", explode(date_strings).alias("entry"))
        .select("sku", parse_date_strict(col("entry"), HOLIDAY_FORMAT).alias("holiday"))
        .dropna()
        .distinct()
    )


class HolidayDays(Feature):
    """Number of holidays for the SKU in the seven days starting on ``date``."""

    output_column = "_holiday_days"
    output_type = NUMERIC

    def __init__(self, item_holidays: DataFrame) -> None:
        self._item_holidays = item_holidays

    def build(self, df: DataFrame) -> DataFrame:
        # Explode each holiday into its seven possible week-start dates. This allows an equi-join
        # regardless of which weekday the weeks start on.
        week_starts = sequence(date_sub("holiday", DAYS_PER_WEEK - 1), "holiday")
        counts_df = (
            parse_holiday_dates(self._item_holidays)
            .select("sku", explode(week_starts).alias("date"))
            .groupBy("sku", "date")
            .agg(count("*").cast("int").alias(self.output_column))
        )
        holiday_count = coalesce(self.output_column, lit(0)).alias(self.output_column)
        return df.join(counts_df, ["sku", "date"], "left").select(
            *df.columns, holiday_count
        )
