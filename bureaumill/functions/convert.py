"""Parsers that convert raw field text to numbers and dates.

Malformed values become null and never fail the job. Each parser validates the format before
casting, because a failed cast costs an exception per value and blank fields are the common case.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bureaumill.functions.text import slice_text, matches, anchor_pattern

NOT_VERIFIED = "NV"

_INTEGER = r"[+-]?[0-9]+(?:_[0-9]+)*"

# Dates are parsed by position: a two-character month, any separator, a two-character day, any
# separator, then the year. Each part is a positive integer that may be padded or signed.
_MONTH = r"[0-9][0-9\s]|\+[0-9]"
_DAY = r"[0-9][0-9\s]|[\s+][0-9]"
_YEAR = r"(?=.*[1-9])\s*\+?[0-9](?:_?[0-9]){0,3}"
_DATE = anchor_pattern(rf"\s*+({_MONTH}).({_DAY}).({_YEAR})\s*")


def _parse_number(text: Column) -> Column:
    return F.regexp_replace(text, "[^-0-9]+", "").try_cast("bigint")


def to_integer(text: Column) -> Column:
    """Parse an optionally signed integer, ignoring single underscores between digits."""
    return F.when(matches(text, rf"\s*+{_INTEGER}\s*"), _parse_number(text))


def to_digit(text: Column) -> Column:
    """Parse a single-digit rating from 0 to 9."""
    return F.when(text.isin(*"0123456789"), text.cast("int"))


def to_amount(text: Column) -> Column:
    """Parse a whole-dollar amount such as ``90``, ``$-75``, ``$3 K`` or ``$12M``."""
    is_valid = matches(text, rf"\s*+\$?\s*+{_INTEGER}\s*+[KM]?\s*")
    scale = (
        F.when(text.contains("K"), 1_000)
        .when(text.contains("M"), 1_000_000)
        .otherwise(1)
    )
    return F.when(is_valid, F.try_multiply(_parse_number(text), scale))


def salary_mark(text: Column) -> Column:
    """Return ``NV`` if the salary has the not-verified suffix, otherwise an empty string."""
    return F.when(text.endswith(NOT_VERIFIED), NOT_VERIFIED).otherwise("")


def without_salary_mark(text: Column) -> Column:
    """Remove the not-verified suffix from the raw salary text."""
    return F.regexp_replace(text, rf"{NOT_VERIFIED}\z", "")


def to_date(text: Column) -> Column:
    """Parse an ``MM/DD/YYYY`` date with any separators, returning null for invalid dates."""
    # Pad the year: the cast requires at least four digits, and truncated text may have only one.
    year_month_day = F.regexp_replace(text, _DATE, "000$3-$1-$2")
    iso_date = F.regexp_replace(year_month_day, "[^-0-9]+", "")
    return F.when(text.rlike(_DATE), iso_date.try_cast("date"))


def year_first(text: Column) -> Column:
    """Reformat ``MM/YYYY`` as a sortable ``YYYYMM`` string, without calendar validation."""
    return F.concat(slice_text(text, 3, 7), slice_text(text, 0, 2))
