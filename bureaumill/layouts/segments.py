"""Fixed-width layouts for the 29 segment codes that can follow the header.

Column names are part of the persisted schemas, so misspellings must be preserved.
"""

from dataclasses import dataclass

from bureaumill.layouts.fields import (
    AMOUNT,
    DATE,
    INTEGER,
    LEFT_ALIGNED,
    MONTH,
    RATING,
    SALARY,
    SALARY_MARK,
    Field,
)

# Reports consist of fixed-width lines with no line breaks. Well-formed segments span whole lines.
LINE_WIDTH = 80


@dataclass(frozen=True)
class Segment:
    """Definition of a segment code. Codes in a family share a record type and an output table.

    An anchored code matches only after a space; unanchored codes also match at the end of a word.
    """

    code: str
    family: str
    description: str
    fields: tuple[Field, ...]
    anchored: bool = True

    @property
    def width(self) -> int:
        """The number of characters from the code to the end of the last field."""
        return max(field.end for field in self.fields)


# Segment layouts: column names and offsets relative to the first character of the segment code.

_ADDRESS = (
    Field("street_number", 3, 13),
    Field("street_name_direction_apartment", 14, 40),
    Field("city", 80, 100),
    Field("province", 101, 103),
    Field("postal_code", 104, 110),
    Field("residence_since", 111, 118, MONTH),
    Field("indicator_code", 118, 119),
)

_NAME = (
    Field("last_name", 3, 28),
    Field("first_name", 29, 44),
    Field("middle_name_initial", 45, 60),
    Field("suffix", 61, 63),
    Field("spouse_name", 80, 95),
    Field("legal_name_change", 96, 97),
)

_DEATH = (Field("subject_death_date", 3, 10, MONTH),)

_EMPLOYMENT = (
    Field("occupation", 3, 37),
    Field("employer", 38, 72),
    Field("city_of_employment", 80, 88),
    Field("province_of_employment", 89, 91),
    Field("date_employed", 92, 99, MONTH),
    Field("date_verified", 100, 107, MONTH),
    Field("verification_status", 108, 109),
    Field("monthly_salary", 110, 118, SALARY),
    Field("monthly_salary_indicator", 110, 118, SALARY_MARK),
    Field("date_left", 119, 126, MONTH),
)

_OTHER_INCOME = (
    Field("date_reported", 3, 10, MONTH),
    Field("income_amount", 11, 17, AMOUNT),
    Field("income_source", 18, 58),
    Field("date_verified", 59, 66, MONTH),
    Field("verification_status", 67, 68),
)

_BANKRUPTCY = (
    Field("foreign_bureau_code", 3, 4),
    Field("date_filed", 5, 12, MONTH),
    Field("name_court", 13, 33),
    Field("court_number", 52, 62),
    Field("type_bankruptcy", 63, 64),
    Field("how_filed", 65, 66),
    Field("deposition_codes", 67, 68),
    Field("amount_liability", 69, 75, AMOUNT),
    Field("asset_amount", 80, 86, AMOUNT),
    Field("date_settled", 87, 94, MONTH),
    Field("narrative_code_1", 95, 97),
    Field("narrative_code_2", 98, 100),
    Field("case_number", 101, 143),
)

_COLLECTION = (
    Field("foreign_bureau_code", 3, 4),
    Field("date_reported", 5, 12, MONTH),
    Field("name_member", 13, 33),
    Field("member_number", 52, 62),
    Field("amount", 63, 69, AMOUNT),
    Field("balance", 70, 76, AMOUNT),
    Field("type", 77, 78),
    Field("narrative_code_1", 80, 82),
    Field("narrative_code_2", 83, 85),
    Field("industry_code", 86, 88),
    Field("reason_code", 89, 90),
    Field("date_paid", 91, 98, MONTH),
    Field("date_last_payment", 99, 106, MONTH),
    Field("creditors_account_number_and_name", 107, 157),
    Field("ledger_number", 160, 177),
)

_SECURED_LOAN = (
    Field("foreign_bureau_code", 3, 4),
    Field("date_filed", 5, 12, MONTH),
    Field("name_court", 13, 33),
    Field("court_number", 52, 62),
    Field("industry_code", 63, 65),
    Field("maturity_date", 66, 73, MONTH),
    Field("narrative_code_1", 73, 76),
    Field("narrative_code_2", 77, 79),
    Field("creditors_name_address_amount", 80, 140, LEFT_ALIGNED),
)

_LEGAL_ITEM = (
    Field("foreign_bureau_code", 3, 4),
    Field("date_filed", 5, 12, MONTH),
    Field("name_court", 13, 33),
    Field("court_number", 52, 62),
    Field("amount", 63, 69, AMOUNT),
    Field("type_code", 70, 71),
    Field("date_satisfied", 72, 79, MONTH),
    Field("status_code", 80, 81),
    Field("date_verified", 82, 89, MONTH),
    Field("narrative_code_1", 90, 92),
    Field("narrative_code_2", 93, 95),
    Field("defendant", 96, 136),
    Field("case_number", 137, 159),
    Field("case_number_continued", 160, 180),
    Field("plaintiff", 181, 221),
    Field("laywer_name_address", 240, 300),
)

_FORECLOSURE = (
    Field("foreign_bureau_code", 3, 4),
    Field("date_reported", 5, 12, MONTH),
    Field("date_checked", 13, 20, MONTH),
    Field("narrative_code_1", 21, 23),
    Field("narrative_code_2", 24, 26),
    Field("member_number_or_member_narrative", 27, 67),
)

_NON_RESPONSIBILITY = (
    Field("foreign_bureau_code", 3, 4),
    Field("date_reported", 5, 12, MONTH),
    Field("person_filling", 13, 14),
    Field("narrative_code_1", 15, 17),
    Field("narrative_code_2", 18, 20),
)

_MARITAL_ITEM = (
    Field("foreign_bureau_code", 3, 4),
    Field("date_reported", 5, 12, MONTH),
    Field("name_court", 13, 33),
    Field("telephone_area_code", 34, 37),
    Field("telephone_number", 38, 46),
    Field("extension", 47, 51),
    Field("member_number", 52, 62),
    Field("action_code", 63, 64),
    Field("date_verified", 65, 72, MONTH),
    Field("amount", 80, 122),
    Field("additional_details", 160, 200),
)

_TAX_LIEN = (
    Field("foreign_bureau_code", 3, 4),
    Field("date_filed", 5, 12, MONTH),
    Field("name_court", 13, 33),
    Field("court_number", 46, 56),
    Field("amount", 57, 63, AMOUNT),
    Field("industry_code", 64, 66),
    Field("date_released", 67, 74, MONTH),
    Field("date_verified", 80, 87, MONTH),
    Field("narrative_code_1", 88, 90),
    Field("narrative_code_2", 91, 93),
    Field("case_number", 94, 136),
)

_FINANCIAL_COUNSELOR = (
    Field("foreign_bureau_code", 3, 4),
    Field("date_reported", 5, 12, MONTH),
    Field("member_number", 13, 23),
    Field("amount", 24, 30),
    Field("date_checked", 31, 38, MONTH),
    Field("date_settled", 39, 46, MONTH),
    Field("narrative_code_1", 47, 49),
    Field("narrative_code_2", 50, 52),
    Field("status_code", 53, 54),
)

_GARNISHMENT = (
    Field("foreign_bureau_code", 3, 4),
    Field("date_reported", 5, 12, MONTH),
    Field("name_court", 13, 33),
    Field("court_number", 46, 56),
    Field("amount", 57, 63, AMOUNT),
    Field("date_satisfied", 64, 71, MONTH),
    Field("date_checked", 72, 79, MONTH),
    Field("narrative_code_1", 80, 82),
    Field("narrative_code_2", 83, 85),
    Field("case_number", 86, 128),
    Field("plaintiff", 129, 159),
    Field("plaintiff_continued", 160, 172),
    Field("garnishee", 173, 213),
    Field("defendant", 214, 280),
)

_TRADE_CHECK = (
    Field("foreign_bureau_code", 3, 4),
    Field("account_designator_code", 5, 6),
    Field("autodata_indicator", 6, 7),
    Field("name_member", 8, 28),
    Field("telephone_area_code", 29, 32),
    Field("telephone_number", 33, 41),
    Field("extension", 42, 46),
    Field("member_number", 47, 57),
    Field("date_reported", 58, 65, MONTH),
    Field("date_opened", 66, 73, MONTH),
    Field("high_credit", 74, 79, AMOUNT),
    Field("terms", 80, 84, AMOUNT),
    Field("balance", 85, 90, AMOUNT),
    Field("past_due", 91, 96, AMOUNT),
    Field("type_code", 97, 98),
    Field("rate_code", 98, 99),
    Field("day_counter_30", 100, 102, INTEGER),
    Field("day_counter_60", 103, 105, INTEGER),
    Field("day_counter_90", 106, 108, INTEGER),
    Field("months_reviewed", 109, 111, INTEGER),
    Field("date_last_activity", 112, 119, MONTH),
    Field("account_number", 120, 135),
    Field("previous_high_rate_1", 161, 162, RATING),
    Field("previous_high_date_1", 163, 170, MONTH),
    Field("previous_high_rate_2", 172, 173, RATING),
    Field("previous_high_date_2", 174, 181, MONTH),
    Field("previous_high_rate_3", 183, 184, RATING),
    Field("previous_high_date_3", 185, 192, MONTH),
    Field("narrative_code_1", 196, 198),
    Field("narrative_code_2", 199, 201),
)

_NONMEMBER_TRADE_CHECK = (
    Field("date_reported", 3, 10, MONTH),
    Field("type_code", 11, 12),
    Field("rating_code_0_or_greater", 13, 14),
    Field("rating_code_less_than_0", 15, 16),
    Field("date_opened", 17, 24, MONTH),
    Field("narrative_code_1", 25, 27),
    Field("narrative_code_2", 28, 30),
    Field("customer_narrative", 31, 71),
    Field("high_credit_amount", 71, 78),
    Field("balance", 80, 86),
    Field("past_due_amount", 87, 93),
)

_CHEQUING_SAVING = (
    Field("foreign_bureau_code", 3, 4),
    Field("date_reported", 5, 12, MONTH),
    Field("name_member", 13, 33),
    Field("telephone_area_code", 34, 37),
    Field("telephone_number", 38, 46),
    Field("extension", 47, 51),
    Field("member_number", 52, 62),
    Field("date_opened", 63, 70, MONTH),
    Field("amount", 80, 95),
    Field("type_account", 96, 97),
    Field("narrative_code_1", 98, 100),
    Field("status_code", 101, 102),
    Field("nsf_information", 103, 118),
    Field("account_number", 119, 134),
)

_FOREIGN_BUREAU_REPORT = (
    Field("date_reported_or_inquries", 3, 10, MONTH),
    Field("foreign_bureau_code", 11, 12),
    Field("city_narrative", 13, 31),
    Field("province_narrative", 32, 72),
)

_FOREIGN_BUREAU_INQUIRY = (
    Field("date_inquiry", 3, 13, DATE),
    Field("city_narrative", 14, 32),
    Field("province_narrative", 33, 53),
)

_INQUIRY = (
    Field("date_inquiry", 3, 13, DATE),
    Field("name_member", 14, 34),
    Field("telephone_area_code", 35, 38),
    Field("telephone_number", 39, 47),
    Field("extension", 48, 52),
    Field("member_number", 53, 63),
)

_LOCAL_SPECIAL_SERVICE = (
    Field("date_reported", 3, 10, MONTH),
    Field("name_member", 11, 31),
    Field("telephone_area_code", 32, 35),
    Field("telephone_number", 36, 44),
    Field("extension", 45, 49),
    Field("member_number", 50, 60),
    Field("type_code", 61, 62),
)

_CONSUMER_DECLARATION = (
    Field("date_reported", 3, 10, MONTH),
    Field("date_purged", 11, 18, MONTH),
    Field("declaration", 19, 79),
    Field("declaration_continued_1", 80, 158),
    Field("declaration_continued_2", 160, 238),
    Field("declaration_continued_3", 240, 318),
    Field("declaration_continued_4", 320, 398),
    Field("declaration_continued_end", 400, 428),
)

_BUREAU_SCORE = (
    Field("product_score", 3, 8, INTEGER),
    Field("first_reason_code", 9, 11),
    Field("second_reason_code", 12, 14),
    Field("third_reason_code", 15, 17),
    Field("fourth_reason_code", 18, 20),
    Field("reject_message_code", 21, 22),
    Field("reserved", 26, 28),
    Field("product_identifier", 77, 79),
)

# All segment codes with their family and persisted description, in report order.
SEGMENTS = {
    segment.code: segment
    for segment in (
        Segment("CA", "address", "current address", _ADDRESS),
        Segment("FA", "address", "former address", _ADDRESS),
        Segment("F2", "address", "former address", _ADDRESS),
        Segment("AK", "name", "also known as", _NAME),
        Segment("FN", "name", "also known as", _NAME, anchored=False),
        Segment("DT", "death", "death", _DEATH, anchored=False),
        Segment(
            "ES",
            "employment",
            "current employment situation",
            _EMPLOYMENT,
            anchored=False,
        ),
        Segment("EF", "employment", "former employment situation", _EMPLOYMENT),
        Segment("E2", "employment", "former employment situation", _EMPLOYMENT),
        Segment("OI", "other_income", "other income", _OTHER_INCOME),
        Segment("BP", "bankruptcy", "bankruptcy", _BANKRUPTCY, anchored=False),
        Segment("CO", "collection", "collection", _COLLECTION),
        Segment("FM", "secured_loan", "secured loan", _SECURED_LOAN, anchored=False),
        Segment("LI", "legal_item", "legal item", _LEGAL_ITEM, anchored=False),
        Segment("FO", "foreclosure", "foreclosure", _FORECLOSURE),
        Segment("NR", "non_responsibility", "non-responsibility", _NON_RESPONSIBILITY),
        Segment("MI", "marital_item", "marital item", _MARITAL_ITEM),
        Segment("TL", "tax_lien", "tax lien", _TAX_LIEN),
        Segment(
            "FC", "financial_counselor", "financial counselor", _FINANCIAL_COUNSELOR
        ),
        Segment("GN", "garnishment", "garnishment", _GARNISHMENT),
        Segment("TC", "trade_check", "trade check", _TRADE_CHECK, anchored=False),
        Segment(
            "NT",
            "nonmember_trade_check",
            "non-member trade check",
            _NONMEMBER_TRADE_CHECK,
        ),
        Segment("CS", "chequing_saving", "chequing and saving", _CHEQUING_SAVING),
        Segment("FB", "foreign_bureau", "foreign bureau", _FOREIGN_BUREAU_REPORT),
        Segment(
            "FI", "foreign_bureau", "foreign bureau inquries", _FOREIGN_BUREAU_INQUIRY
        ),
        Segment(
            "LO",
            "local_special_service",
            "local or special service",
            _LOCAL_SPECIAL_SERVICE,
        ),
        Segment("IQ", "inquries", "inquries", _INQUIRY),
        Segment(
            "CD", "consumer_declaration", "consumer declaration", _CONSUMER_DECLARATION
        ),
        Segment("BS", "bureau_score", "bureau score", _BUREAU_SCORE),
    )
}

ALL_CODES = tuple(SEGMENTS)


def get_family_codes(family: str) -> tuple[str, ...]:
    """Return a family's segment codes in the order used to number their matches."""
    return tuple(code for code, segment in SEGMENTS.items() if segment.family == family)
