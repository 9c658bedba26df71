"""Find and rewrite text spans with built-in column functions.

A span has ``start`` and ``end`` offsets in code points, end exclusive. The cost per text is roughly
linear in its length, regardless of the number of spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A fixed-width encoding allows slicing by offset, whereas a string is scanned from its start.
_FIXED_WIDTH_CHARSET = "UTF-32"
_FIXED_WIDTH = 4
# Decoding strips one leading BOM, so one is prepended to avoid losing a character of the text.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"

Slicer = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` reads it in a loop."""
    return F.transform(F.array(value), body)[0]


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as (start, end, value) structs.

    The pattern must not produce empty matches.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        end_deltas = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(
            _prefix_scan(end_deltas, operator.add),
            matches,
            lambda end, value: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def with_max_previous_end(spans: Column) -> Column:
    """Add a ``reach`` field to spans sorted by start: the maximum end of preceding spans, or 0."""

    def add_max_end(sorted_spans: Column) -> Column:
        previous_ends = F.slice(
            F.array_prepend(sorted_spans["end"], 0), 1, F.size(sorted_spans)
        )
        max_ends = _prefix_scan(previous_ends, F.greatest)
        return F.zip_with(
            sorted_spans,
            max_ends,
            lambda span, max_end: span.withField("reach", max_end),
        )

    return let(spans, add_max_end)


def with_slicer(text: Column, body: Callable[[Slicer], Column]) -> Column:
    """Return ``body(slice_text)``, where ``slice_text(start, end)`` takes O(end - start) time."""

    def apply_body(encoded: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(
                encoded, start * _FIXED_WIDTH + 1, (end - start) * _FIXED_WIDTH
            )
            return F.decode(
                F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), _FIXED_WIDTH_CHARSET
            )

        return body(slice_text)

    return let(F.encode(F.make_valid_utf8(text), _FIXED_WIDTH_CHARSET), apply_body)


def rewrite(text: Column, spans: Column) -> Column:
    """Replace each span of the text with its ``replacement``. Spans must be sorted by start.

    All text covered by overlapping spans is removed. A span contained in earlier ones is skipped.
    """

    def apply_replacements(slice_text: Slicer) -> Column:
        def build_segment(span: Column) -> Column:
            segment = F.concat(
                slice_text(span["reach"], span["start"]), span["replacement"]
            )
            return F.when(span["end"] > span["reach"], segment)

        suffix = slice_text(F.array_max(spans["end"]), F.length(text))
        return F.concat(
            F.array_join(F.transform(with_max_previous_end(spans), build_segment), ""),
            suffix,
        )

    return F.when(F.size(spans) > 0, with_slicer(text, apply_replacements)).otherwise(
        text
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers, doubling the stride at each step."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0))),
        )

    return let(
        values,
        lambda initial: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int")),
            initial,
            scan_step,
        ),
    )
