"""Pricing expressions derived from the discount, given as a fraction of the base price."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnan, lit, log

from shelfcast.functions.text import null_if_nan


def discount_or_zero(column: str = "discount") -> Column:
    return coalesce(null_if_nan(col(column)), lit(0.0))


def is_promoted(column: str = "discount") -> Column:
    """Return whether the discount is above 0, never null. Allows Parquet predicate pushdown."""
    discount = col(column)
    return discount.isNotNull() & (discount > 0) & ~isnan(discount)


def price_ratio(column: str = "discount") -> Column:
    """Return the ratio of the paid price to the base price."""
    return 1.0 - discount_or_zero(column)


def log_price_ratio(column: str = "discount") -> Column:
    """Return the natural log of the price ratio, or null if the ratio is not positive."""
    return log(price_ratio(column))
