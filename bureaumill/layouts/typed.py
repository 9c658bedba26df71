"""Tables of the typed profile: 18 families with converted values and stricter rules.

Within a table, the cheap checks on coded fields come first, as they dismiss most look-alikes.
"""

from bureaumill.functions import checks
from bureaumill.layouts import vocabulary
from bureaumill.layouts.tables import SegmentTable

_ACTIVE_TABLES = (
    SegmentTable.of("address").require(
        city=vocabulary.CITY,
        province=checks.length_is(2),
        postal_code=checks.length_is(6),
        residence_since=checks.optional_year_month,
    ),
    SegmentTable.of("name").require(
        suffix=vocabulary.NAME_SUFFIX,
        legal_name_change=vocabulary.LEGAL_NAME_CHANGE,
        last_name=checks.optional_person_name,
        first_name=checks.optional_person_name,
        middle_name_initial=checks.optional_person_name,
        spouse_name=checks.optional_person_name,
    ),
    SegmentTable.of("death").require(subject_death_date=checks.year_month),
    SegmentTable.of("employment").require(
        monthly_salary=checks.has_dollar_sign,
        city_of_employment=checks.optional_letters,
        province_of_employment=checks.optional_letters,
        date_employed=checks.optional_year_month,
        date_verified=checks.optional_year_month,
        date_left=checks.optional_year_month,
    ),
    SegmentTable.of("other_income").require(
        date_reported=checks.optional_year_month,
        date_verified=checks.optional_year_month,
    ),
    SegmentTable.of("bankruptcy").require(
        type_bankruptcy=vocabulary.BANKRUPTCY_TYPE,
        how_filed=vocabulary.BANKRUPTCY_FILER,
        date_filed=checks.optional_year_month,
        date_settled=checks.optional_year_month,
        narrative_code_1=checks.optional_two_letters,
        narrative_code_2=checks.optional_two_letters,
        case_number=checks.optional_left_aligned,
    ),
    SegmentTable.of("collection").require(
        type=vocabulary.COLLECTION_TYPE,
        date_reported=checks.optional_year_month,
        member_number=checks.optional_member_number,
        narrative_code_1=checks.optional_two_letters,
        narrative_code_2=checks.optional_two_letters,
        date_paid=checks.optional_year_month,
        date_last_payment=checks.optional_year_month,
        creditors_account_number_and_name=checks.optional_left_aligned,
    ),
    SegmentTable.of("secured_loan").require(
        date_filed=checks.optional_year_month,
        industry_code=checks.optional_two_letters,
        maturity_date=checks.optional_year_month,
        narrative_code_1=checks.optional_two_letters,
        narrative_code_2=checks.optional_two_letters,
        creditors_name_address_amount=checks.optional_leading_digit,
    ),
    SegmentTable.of("legal_item")
    .as_printed("date_verified")
    .require_any(type_code=vocabulary.LEGAL_TYPE, status_code=vocabulary.LEGAL_STATUS)
    .require(
        date_filed=checks.optional_year_month,
        name_court=checks.left_aligned,
        amount=checks.no_backslash,
        date_satisfied=checks.optional_year_month,
        narrative_code_1=checks.optional_two_letters,
        narrative_code_2=checks.optional_two_letters,
    ),
    SegmentTable.of("marital_item").require(
        action_code=vocabulary.MARITAL_ACTION,
        date_reported=checks.optional_year_month,
        member_number=checks.optional_member_number,
        date_verified=checks.optional_year_month,
    ),
    SegmentTable.of("garnishment").require(
        date_reported=checks.optional_year_month,
        date_satisfied=checks.optional_year_month,
        date_checked=checks.optional_year_month,
    ),
    SegmentTable.of("trade_check")
    .require_any(
        account_designator_code=vocabulary.ACCOUNT_DESIGNATOR,
        autodata_indicator=vocabulary.AUTOMATIC_REPORTING,
    )
    .require(
        date_reported=checks.optional_year_month,
        date_opened=checks.optional_year_month,
        date_last_activity=checks.optional_year_month,
        previous_high_date_1=checks.optional_year_month,
        previous_high_date_2=checks.optional_year_month,
        previous_high_date_3=checks.optional_year_month,
    ),
    SegmentTable.of("chequing_saving").require(
        type_account=vocabulary.DEPOSIT_ACCOUNT_TYPE,
        status_code=vocabulary.DEPOSIT_ACCOUNT_STATUS,
        date_reported=checks.optional_year_month,
        member_number=checks.optional_member_number,
        date_opened=checks.optional_year_month,
        narrative_code_1=checks.optional_two_letters,
    ),
    SegmentTable.of("foreign_bureau", "FI"),
    SegmentTable.of("inquries").require(member_number=checks.optional_member_number),
    SegmentTable.of("local_special_service").require(
        date_reported=checks.optional_year_month,
        member_number=checks.optional_member_number,
    ),
    SegmentTable.of("consumer_declaration").require(
        date_reported=checks.optional_year_month,
        date_purged=checks.optional_year_month,
    ),
    SegmentTable.of("bureau_score").require(product_score=checks.signed_score),
)

# Segments that the bureau has discontinued.
_DORMANT_TABLES = (
    SegmentTable.of("foreclosure").require(
        date_reported=checks.optional_year_month,
        date_checked=checks.optional_year_month,
        narrative_code_1=checks.optional_two_letters,
        narrative_code_2=checks.optional_two_letters,
    ),
    SegmentTable.of("non_responsibility").require(
        person_filling=vocabulary.NOTICE_FILER,
        date_reported=checks.optional_year_month,
        narrative_code_1=checks.optional_two_letters,
        narrative_code_2=checks.optional_two_letters,
    ),
    SegmentTable.of("tax_lien").require(
        date_filed=checks.optional_year_month,
        industry_code=checks.optional_two_letters,
        date_released=checks.optional_year_month,
        date_verified=checks.optional_year_month,
        narrative_code_1=checks.optional_two_letters,
        narrative_code_2=checks.optional_two_letters,
    ),
    SegmentTable.of("financial_counselor").require(
        status_code=vocabulary.COUNSELLING_STATUS,
        date_reported=checks.optional_year_month,
        member_number=checks.optional_member_number,
        date_checked=checks.optional_year_month,
        date_settled=checks.optional_year_month,
    ),
    SegmentTable.of("nonmember_trade_check").require(
        date_reported=checks.optional_year_month,
        date_opened=checks.optional_year_month,
    ),
    SegmentTable.of("foreign_bureau_report", "FB"),
)

DORMANT_TABLE_NAMES = tuple(table.name for table in _DORMANT_TABLES)

# By default these tables keep months as raw MM/YYYY, so only undated records pass validation.
_RAW_MONTH_TABLES = (
    "local_special_service",
    "financial_counselor",
    "nonmember_trade_check",
)


def get_typed_tables(
    dormant: bool = False, year_first: bool = False
) -> tuple[SegmentTable, ...]:
    """Return the table definitions for the typed profile.

    ``dormant`` adds one table per discontinued code. ``year_first`` also converts the months in
    ``_RAW_MONTH_TABLES`` to year-first format, so their dated records can pass validation.
    """
    raw_names = {"foreign_bureau_report", *(() if year_first else _RAW_MONTH_TABLES)}
    tables = _ACTIVE_TABLES + _DORMANT_TABLES if dormant else _ACTIVE_TABLES
    return tuple(
        table.as_printed() if table.name in raw_names else table for table in tables
    )
