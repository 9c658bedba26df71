"""Validation checks on the text of a single field.

Segment markers can also appear inside names and free text. These checks distinguish real segments
from such false positives; the profiles in :mod:`bureaumill.layouts` combine them into rules.
"""

from collections.abc import Callable

from pyspark.sql import Column

from bureaumill.functions.text import is_blank, matches

Check = Callable[[Column], Column]


def matches_raw(pattern: str) -> Check:
    """Build a check that the raw field, including padding, fully matches ``pattern``."""
    return lambda text: matches(text, pattern)


def matches_stripped(pattern: str) -> Check:
    """Build a check that the field fully matches ``pattern``, ignoring padding."""
    return matches_raw(rf"\s*+(?:{pattern})\s*+")


def blank_or_matches_stripped(pattern: str) -> Check:
    """Build a check that the field is blank or fully matches ``pattern``, ignoring padding."""
    return matches_stripped(f"(?:{pattern})?")


def blank_or(check: Check) -> Check:
    """Build a check that the field is blank or passes ``check``."""
    return lambda text: is_blank(text) | check(text)


def one_of(*values: str) -> Check:
    """Build a check that the field equals one of ``values``.

    A field past the end of a truncated report is empty and does not match a space.
    """
    return lambda text: text.isin(*values)


def length_is(length: int) -> Check:
    """Build a check that the field has exactly ``length`` characters, ignoring padding."""
    return matches_stripped(rf".{{{length - 1}}}\S")


def length_at_most(length: int) -> Check:
    """Build a check that the field has at most ``length`` characters, ignoring padding."""
    return matches_stripped(rf".{{0,{length}}}+")


def when_length_is(length: int, check: Check) -> Check:
    """Restrict ``check`` to fields whose stripped length is ``length``; all others pass."""
    return lambda text: ~length_is(length)(text) | check(text)


month_format = matches_raw(r"[0-9]{2}.[0-9]+")
full_month_format = matches_raw(r"[0-9]{2}.[0-9]{4}")
date_format = matches_raw(r"[0-9]{2}.[0-9]{2}.[0-9]+")
optional_month_format = blank_or(month_format)

year_month = matches_stripped("[0-9]{6}")
optional_year_month = blank_or_matches_stripped("[0-9]{6}")
optional_digits = blank_or_matches_stripped("[0-9]+")
optional_letters = blank_or_matches_stripped(r"\p{L}+")
optional_two_letters = blank_or_matches_stripped(r"\p{L}{2}")
optional_member_number = blank_or_matches_stripped(r"[0-9]{3}\p{L}{2}[0-9]+")
optional_leading_digit = blank_or_matches_stripped("[0-9].*")
optional_person_name = blank_or(matches_raw("(?! )[^/*0-9]+"))

left_aligned = matches_raw("[^ ].*")
optional_left_aligned = blank_or(left_aligned)
signed_score = matches_raw(r"(?:[+-]|\s*+)[0-9]+\s*")


def has_dollar_sign(text: Column) -> Column:
    """Check that the field contains a dollar sign."""
    return text.contains("$")


def no_backslash(text: Column) -> Column:
    """Check that the field contains no backslash."""
    return ~text.contains("\\")


def month_or_date(text: Column) -> Column:
    """Check for month format if the field has seven characters, and date format otherwise."""
    return full_month_format(text) | (~length_is(7)(text) & date_format(text))
