"""Calendar arithmetic on week-start dates."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    floor,
    least,
    lit,
    try_to_date,
    weekofyear,
    when,
)

from shelfcast.functions.text import matches

DAYS_PER_WEEK = 7
WEEKS_PER_QUARTER = 13
WEEKS_PER_YEAR = 52


def parse_date_strict(text: Column, date_format: str) -> Column:
    """Parse dates in a numeric format such as ``MM-dd-yy``; malformed or invalid dates are null.

    A repeated pattern letter matches exactly that many digits; a single letter matches one or two.
    """
    if re.search("[A-Za-z]", re.sub("[yMd]", "", date_format)) or "MMM" in date_format:
        raise ValueError(f"{date_format!r} is not a numeric year, month and day format")

    def build_digit_pattern(token: re.Match) -> str:
        return "[0-9]{1,2}" if len(token[0]) == 1 else f"[0-9]{{{len(token[0])}}}"

    pattern = re.sub("y+|M+|d+", build_digit_pattern, re.escape(date_format))
    return when(matches(text, pattern), try_to_date(text, date_format))


def week_of_year(day: Column) -> Column:
    """Return the ISO week number, mapping week 53 to 52 so that all years have the same weeks."""
    return when(day.isNotNull(), least(weekofyear(day), lit(WEEKS_PER_YEAR)))


def add_weeks(day: Column, weeks: Column | int) -> Column:
    return date_add(day, weeks * DAYS_PER_WEEK)


def whole_weeks(days: Column) -> Column:
    """Convert days to whole weeks, rounding towards negative infinity."""
    return floor(days / DAYS_PER_WEEK).cast("int")
