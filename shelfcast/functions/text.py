"""Strict parsers for raw text. Unparseable values become null instead of raising an error."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    isnan,
    lit,
    regexp_extract_all,
    split,
    trim,
    when,
)

MISSING_TEXT = "nan"
WHOLE_NUMBER = r"[+-]?[0-9]+"
DECIMAL_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

_CSV_FIELD_PATTERN = r"""(?x)
    (?: " (?= [^"]* ", ) )?+     # an opening quote, if its partner ends the field
    ( (?<=") [^"]* | [^,]* )     # the content, which may hold commas only after such a quote
    "? ,
"""


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def matches_wildcard(file_name: Column, pattern: str) -> Column:
    """Return whether a file name matches a case-sensitive glob with ``*`` and ``?`` wildcards."""
    regex = re.escape(pattern).replace(r"\*", ".*").replace(r"\?", ".")
    return matches(file_name, f"(?s){regex}")


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def null_if_missing(text: Column, missing_text: str = MISSING_TEXT) -> Column:
    """Convert empty strings and the exact point-of-sale missing-value sentinel to null."""
    return when(~text.isin("", missing_text), text)


def null_if_nan(number: Column) -> Column:
    return when(~isnan(number), number)


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a double. A plain cast would accept ``NaN``, ``inf`` or ``1d``."""
    return when(matches(text, DECIMAL_NUMBER), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """Parse an optionally signed integer string as a bigint, ignoring surrounding spaces."""
    trimmed = trim(text)
    return when(matches(trimmed, WHOLE_NUMBER), trimmed.try_cast("bigint"))


def csv_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields, stripping their enclosing quotes."""
    unquoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_CSV_FIELD_PATTERN)
    )
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def is_blank(line: Column) -> Column:
    return line.isNull() | (trim(line) == "")
