"""Slicing and whitespace handling for fixed-width text.

Offsets are zero-based and count Unicode code points. Whitespace means Unicode whitespace: Spark's
``trim`` only removes plain spaces, but reports also contain tabs, line breaks and no-break spaces.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# "." also matches line breaks, and "\s" matches all Unicode whitespace.
REGEX_FLAGS = "(?sU)"
_SHORT_SCAN_CHARS = 16


def slice_text(text: Column, start: int, end: int) -> Column:
    """Return the slice ``[start:end]``, which is truncated or empty if the text is too short."""
    return text.substr(start + 1, end - start)


def slice_record(record: Column, start: int, end: int) -> Column:
    """Return the same slice as :func:`slice_text`, optimized for many slices of a short record.

    Spark resolves a character offset by rescanning the UTF-8 bytes from the start for every slice.
    Most records are pure ASCII, so they can be sliced directly by byte offset.
    """
    if start < _SHORT_SCAN_CHARS:
        return slice_text(record, start, end)
    byte_slice = slice_text(record.cast("binary"), start, end).cast("string")
    is_ascii = F.octet_length(record) == F.length(record)
    return F.when(is_ascii, byte_slice).otherwise(slice_text(record, start, end))


def anchor_pattern(pattern: str) -> str:
    """Anchor a regular expression so that it must match the entire value."""
    return rf"{REGEX_FLAGS}\A(?:{pattern})\z"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire value matches ``pattern``."""
    return text.rlike(anchor_pattern(pattern))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_extract(text, rf"{REGEX_FLAGS}\S(?:.*\S)?", 0)


def strip_left(text: Column | str) -> Column:
    """Remove leading whitespace."""
    return F.regexp_extract(text, rf"{REGEX_FLAGS}\S.*", 0)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return matches(text, r"\s*+")


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad a number with zeros to ``width`` digits, without truncating longer numbers."""
    text = number.cast("string")
    return F.when(number < 10**width, F.lpad(text, width, "0")).otherwise(text)
