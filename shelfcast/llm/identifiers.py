"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    sequence,
    when,
    xxhash64,
)

from shelfcast.llm import spans

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class Detector(NamedTuple):
    """A regex, a cheap prefilter that skips the search for most texts, and a match validator."""

    pattern: str
    may_occur: Callable[[Column], Column]
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def passes_luhn(reversed_digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            weighted = reversed_digits.substr(position, lit(1)).cast("int") * (
                2 - position % 2
            )
            return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = aggregate(
            sequence(lit(1), length(reversed_digits)), lit(0), add_digit
        )
        return when(
            length(reversed_digits).between(16, 19), checksum % 10 == 0
        ).otherwise(False)

    return spans.let(reverse(_extract_digits(value)), passes_luhn)


# The possessive quantifiers and lookbehinds do not change what matches. They prevent a very long
# run of letters or digits from overflowing the stack or being rescanned from every position.
DETECTORS = {
    "email": Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: text.contains("@"),
        lambda value: lit(True),
    ),
    "ip": Detector(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda text: text.rlike(r"\.[0-9]"),
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    "card": Detector(
        r"[0-9](?:[ -]?[0-9])++",
        lambda text: text.rlike("[0-9](?:[ -]?[0-9]){15}"),
        _is_card_number,
    ),
    "phone": Detector(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: text.contains("+"),
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
}


def find_identifier_spans(text: Column) -> Column:
    """Return valid PII spans, ordered by kind and then start. Different kinds may overlap."""

    def find_valid_spans(kind: str, detector: Detector) -> Column:
        matches = spans.find_match_spans(text, lit(detector.pattern), kind)
        valid_matches = F.filter(matches, lambda span: detector.is_valid(span["value"]))
        return when(detector.may_occur(text), valid_matches).otherwise(
            spans.empty_spans()
        )

    return concat(
        *(find_valid_spans(kind, detector) for kind, detector in DETECTORS.items())
    )


def entity_of(span: Column) -> Column:
    """Hash a span into an entity id, ignoring case and card or phone number formatting."""
    is_numeric = span["kind"].isin("card", "phone")
    normalised = when(is_numeric, _extract_digits(span["value"])).otherwise(
        lower(span["value"])
    )
    return xxhash64(span["kind"], normalised)
