"""The trading calendar, which maps week indexes on transaction lines to dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    posexplode,
    raise_error,
    size,
    sort_array,
    when,
)

from shelfcast.functions.dates import parse_date_strict

CALENDAR_FORMAT = "MM-dd-yy"

# The number of days in a century, the most that two-digit years can represent. This bounds the
# size of the broadcast calendar and the length of every weekly series, regardless of sales volume.
MAX_WEEK_STARTS = 36_525


def weekly_calendar(days: DataFrame, date_format: str = CALENDAR_FORMAT) -> DataFrame:
    """Return distinct parseable week starts as (week_index, date), indexed from 0 in date order."""
    week_starts = days.filter(col("day_of_week").try_cast("int") == 0).agg(
        collect_set(parse_date_strict(col("calendar_day"), date_format)).alias("dates")
    )
    sorted_dates = when(
        size("dates") <= MAX_WEEK_STARTS, sort_array("dates")
    ).otherwise(
        raise_error(f"The calendar has more than {MAX_WEEK_STARTS} week starts")
    )
    return week_starts.select(
        posexplode(sorted_dates).alias("position", "date")
    ).select(col("position").cast("string").alias("week_index"), "date")


def attach_week_start(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Replace ``week_index`` with ``date``, dropping lines with no matching calendar week."""
    return lines.join(broadcast(calendar), "week_index").drop("week_index")
