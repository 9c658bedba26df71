"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers."""

import operator
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from bureaumill.functions.arrays import array_sum
from bureaumill.llm.spans import find_all

_PREFILTER_PATTERN = "[0-9@]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class IdentifierType(NamedTuple):
    """An identifier type's regex, validator and normalizer, which makes equivalent values equal."""

    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    return (
        array_sum(F.transform(F.split(F.reverse(digits), ""), weight_digit)) % 10 == 0
    )


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(14, 19) & _passes_luhn(
        _extract_digits(value)
    )


# The possessive quantifiers and lookbehinds don't change what matches. They keep matching linear
# and prevent stack overflows on very long runs of letters or digits.
IDENTIFIER_TYPES = {
    "email": IdentifierType(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        F.lower,
    ),
    "ip": IdentifierType(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z"),
        lambda value: value,
    ),
    "card": IdentifierType(r"[0-9](?:[ -]?[0-9])++", _is_card, _extract_digits),
    "phone": IdentifierType(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
        _extract_digits,
    ),
}


def may_have_identifier(text: Column) -> Column:
    """Check whether any identifier pattern matches, without validating the match. Never null."""
    has_match = reduce(
        operator.or_,
        (text.rlike(id_type.pattern) for id_type in IDENTIFIER_TYPES.values()),
    )
    return text.isNotNull() & text.rlike(_PREFILTER_PATTERN) & has_match


def find_identifiers(text: Column) -> Column:
    """Return (start, end, kind, entity) structs, sorted by start and then ``IDENTIFIER_TYPES`` order.

    Each type is matched independently, so spans of different types may overlap. A match that fails
    validation is dropped entirely. A null text returns an empty array.
    """
    spans = F.concat(
        *(
            _find_identifiers_of_type(text, order, name)
            for order, name in enumerate(IDENTIFIER_TYPES)
        )
    )
    sorted_spans = F.transform(
        F.sort_array(spans), lambda span: span.dropFields("order")
    )
    return F.when(text.rlike(_PREFILTER_PATTERN), sorted_spans).otherwise(F.array())


def _find_identifiers_of_type(text: Column, sort_order: int, type_name: str) -> Column:
    id_type = IDENTIFIER_TYPES[type_name]
    matches = F.when(
        text.rlike(id_type.pattern), find_all(text, id_type.pattern)
    ).otherwise(F.array())
    return F.transform(
        F.filter(matches, lambda match: id_type.is_valid(match["value"])),
        lambda match: F.struct(
            match["start"].alias("start"),
            F.lit(sort_order).alias("order"),
            match["end"].alias("end"),
            F.lit(type_name).alias("kind"),
            F.concat(F.lit(f"{type_name}:"), id_type.canonical(match["value"])).alias(
                "entity"
            ),
        ),
    )
