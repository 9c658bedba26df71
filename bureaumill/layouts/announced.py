"""Layouts for two segment types outside the built-in format; version 2 of each adds a field."""

from datetime import date

from bureaumill.layouts.dated import Layout
from bureaumill.layouts.fields import AMOUNT, MONTH, Field

_DATE_REPORTED_FIELD = Field("date_reported", 3, 10, MONTH)
_RULES = (("date_reported", "optional_year_month"),)
_PHONE = (
    _DATE_REPORTED_FIELD,
    Field("telephone_area_code", 11, 14),
    Field("telephone_number", 15, 23),
)
_RENT = (_DATE_REPORTED_FIELD, Field("payee", 11, 41))

FIRST_VERSIONS = (
    Layout("phone", 1, _PHONE, code="ZP", rules=_RULES),
    Layout("rent", 1, _RENT, code="ZR", rules=_RULES),
)
SECOND_VERSIONS = (
    Layout(
        "phone", 2, (Field("telephone_type", 24, 25),), valid_from=date(2024, 2, 15)
    ),
    Layout("rent", 2, (Field("amount", 42, 48, AMOUNT),), valid_from=date(2024, 6, 1)),
)
