"""Raw profile tables: all 23 segment families, with unconverted fields and lenient validation."""

from bureaumill.functions import checks
from bureaumill.layouts import vocabulary
from bureaumill.layouts.fields import Field
from bureaumill.layouts.segments import SEGMENTS
from bureaumill.layouts.tables import SegmentTable

# FI hits use the FB schema but have no bureau code, hence the empty slice.
_FOREIGN_INQUIRY_AS_REPORT = (
    Field("date_reported_or_inquries", 3, 13),
    Field("foreign_bureau_code", 13, 13),
    Field("city_narrative", 14, 32),
    Field("province_narrative", 33, 53),
)

_TABLES = (
    SegmentTable.of("address").require(
        city=vocabulary.CITY,
        province=checks.length_is(2),
        postal_code=checks.length_is(6),
    ),
    SegmentTable.of("name"),
    SegmentTable.of("death").require(subject_death_date=checks.month_format),
    SegmentTable.of("employment")
    .without_field("monthly_salary")
    .require(
        monthly_salary_indicator=checks.has_dollar_sign,
        city_of_employment=checks.optional_letters,
        province_of_employment=checks.optional_letters,
        date_employed=checks.optional_month_format,
        date_verified=checks.optional_month_format,
        date_left=checks.optional_month_format,
    ),
    SegmentTable.of("other_income")
    .with_field("income_amount", name="income_amount_or_blank_if_not_avaiable")
    .require(date_reported=checks.month_format, date_verified=checks.month_format),
    SegmentTable.of("bankruptcy").require(
        type_bankruptcy=vocabulary.BANKRUPTCY_TYPE,
        how_filed=vocabulary.BANKRUPTCY_FILER,
    ),
    SegmentTable.of("collection").require(
        type=vocabulary.COLLECTION_TYPE,
        date_reported=checks.optional_month_format,
        member_number=checks.length_is(10),
        date_paid=checks.optional_month_format,
        date_last_payment=checks.optional_month_format,
    ),
    SegmentTable.of("secured_loan").require(
        date_filed=checks.optional_month_format,
        industry_code=checks.length_is(2),
        maturity_date=checks.optional_month_format,
    ),
    SegmentTable.of("legal_item")
    .require_any(type_code=vocabulary.LEGAL_TYPE, status_code=vocabulary.LEGAL_STATUS)
    .require(name_court=checks.left_aligned, amount=checks.no_backslash),
    SegmentTable.of("foreclosure").require_any(
        date_reported=checks.month_format,
        date_checked=checks.month_format,
    ),
    SegmentTable.of("non_responsibility").require_any(
        date_reported=checks.month_format,
        person_filling=vocabulary.NOTICE_FILER,
    ),
    SegmentTable.of("marital_item").require(
        date_reported=checks.month_format,
        date_verified=checks.month_format,
    ),
    SegmentTable.of("tax_lien").require(
        date_filed=checks.month_format,
        industry_code=checks.length_is(2),
        date_released=checks.month_format,
        date_verified=checks.month_format,
    ),
    SegmentTable.of("financial_counselor").require(
        status_code=vocabulary.COUNSELLING_STATUS,
        date_reported=checks.month_format,
        member_number=checks.optional_member_number,
        date_checked=checks.month_format,
        date_settled=checks.month_format,
    ),
    SegmentTable.of("garnishment").require(
        date_reported=checks.optional_month_format,
        date_satisfied=checks.optional_month_format,
        date_checked=checks.optional_month_format,
    ),
    SegmentTable.of("trade_check").require_any(
        account_designator_code=vocabulary.ACCOUNT_DESIGNATOR,
        autodata_indicator=vocabulary.AUTOMATIC_REPORTING,
    ),
    SegmentTable.of("nonmember_trade_check").require(
        date_reported=checks.month_format,
        date_opened=checks.month_format,
    ),
    # Downstream consumers expect the reported month in foreign_bureau_code and the opening month
    # in date_reported. The typed profile reads both fields from their standard offsets.
    SegmentTable.of("chequing_saving")
    .with_field("foreign_bureau_code", start=5, end=12)
    .with_field("date_reported", start=63, end=70)
    .require(
        type_account=vocabulary.DEPOSIT_ACCOUNT_TYPE,
        status_code=vocabulary.DEPOSIT_ACCOUNT_STATUS,
        telephone_area_code=checks.optional_digits,
        member_number=checks.optional_member_number,
    ),
    SegmentTable(
        "foreign_bureau",
        {"FB": SEGMENTS["FB"].fields, "FI": _FOREIGN_INQUIRY_AS_REPORT},
    ).require(date_reported_or_inquries=checks.month_or_date),
    SegmentTable.of("inquries").require(
        date_inquiry=checks.when_length_is(10, checks.date_format)
    ),
    SegmentTable.of("local_special_service").require(
        date_reported=checks.when_length_is(7, checks.month_format)
    ),
    SegmentTable.of("consumer_declaration").require(
        date_reported=checks.full_month_format
    ),
    SegmentTable.of("bureau_score").require(product_score=checks.signed_score),
)

_STRICT_CHECKS = {
    "inquries": {"member_number": checks.optional_member_number},
    "local_special_service": {"member_number": checks.optional_member_number},
    "consumer_declaration": {"date_purged": checks.full_month_format},
}


def get_raw_tables(strict: bool = False) -> tuple[SegmentTable, ...]:
    """Return the table definitions of the raw profile.

    ``strict`` validates a second field in three tables that otherwise validate only a date.
    """
    extra_checks = _STRICT_CHECKS if strict else {}
    return tuple(
        table.as_printed().require(**extra_checks.get(table.name, {}))
        for table in _TABLES
    )
