"""Column expressions for finding, extracting and replacing text spans.

A span is a struct of ``start``, ``end``, ``kind`` and ``value``. Offsets are zero-based code point
indices, and ``end`` is exclusive. Cost is nearly linear in text length, regardless of span count.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    floor,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

SliceFn = Callable[[Column, Column], Column]

_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, value: string>>"
_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def empty_spans() -> Column:
    return array().cast(_SPANS_TYPE)


def find_match_spans(text: Column, pattern: Column, kind: str) -> Column:
    """Return leftmost, non-overlapping match spans. ``pattern`` must not match an empty string."""

    def build_spans(parts: Column) -> Column:
        matches, gaps = parts["found"], parts["gaps"]
        offset_deltas = transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(
            _prefix_scan(offset_deltas, operator.add),
            lambda end, i: struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                lit(kind).alias("kind"),
                matches[i].alias("value"),
            ),
        )

    matches = regexp_extract_all(text, pattern, 0)
    return let(
        struct(matches.alias("found"), split(text, pattern).alias("gaps")), build_spans
    )


def with_text_slicer(text: Column, body: Callable[[SliceFn, Column], Column]) -> Column:
    """Return ``body(slice_text, length)``, where ``slice_text(start, end)`` extracts a substring.

    ``substring`` would rescan the text from the start for every slice, so the text is encoded once
    as fixed-width UTF-32 to allow random access.
    """

    def bind_slicer(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = utf32_bytes.substr(start * 4 + 1, (end - start) * 4)
            return decode(concat(lit(_UTF32_BOM), slice_bytes), "UTF-32")

        return body(slice_text, shiftright(F.length(utf32_bytes), 2))

    return let(encode(text, "UTF-32"), bind_slicer)


def replace(
    text: Column, spans: Column, replacement_fn: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in the text with ``replacement_fn(span, width)``.

    ``width`` excludes any overlap with earlier spans. Fully covered spans are skipped.
    """

    def rebuild_text(
        slice_text: SliceFn, length: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            start = greatest(prev_end, span["start"])
            width = span["end"] - start
            return when(
                width > 0,
                concat(slice_text(prev_end, start), replacement_fn(span, width)),
            )

        joined_segments = array_join(transform(sorted_spans, build_segment), "")
        return concat(joined_segments, slice_text(element_at(max_ends, -1), length))

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        return let(
            _prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: with_text_slicer(
                text,
                lambda slice_text, length: rebuild_text(
                    slice_text, length, sorted_spans, max_ends
                ),
            ),
        )

    keyed_spans = transform(
        spans, lambda s: struct(s["start"], -s["end"], s.alias("span"))
    )
    return let(
        sort_array(keyed_spans)["span"],
        lambda sorted_spans: when(
            size(sorted_spans) > 0, replace_sorted_spans(sorted_spans)
        ).otherwise(text),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative values, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def run_scan(bound_values: Column) -> Column:
        max_exponent = floor(log2(size(bound_values) + 1)).cast("int")
        return aggregate(sequence(lit(0), max_exponent), bound_values, scan_step)

    return let(values, run_scan)
