"""Tests for each table's parsed fields and validation rules, using hand-written segments.

Offsets and rules are defined independently of the library. All names and numbers are synthetic.
"""

from typing import NamedTuple

import pytest

from bureaumill.layouts.profiles import RAW, get_profile
from bureaumill.operators.parsing import ParsedReports
from bureaumill.plans.queries import typed_dormant_load
from tests.builders import (
    make_deliveries_df,
    delivery,
    header,
    record,
    write_data_folder,
)


class FieldSample(NamedTuple):
    """A field's offsets, raw text, and expected typed value if it differs from the padded text."""

    start: int
    end: int
    text: str
    typed: str | int | None = None


def full_width_field(start: int, end: int) -> FieldSample:
    """Return a sample that fills the field's full width to expose off-by-one slicing errors."""
    return FieldSample(start, end, "<".ljust(end - start - 1, "x") + ">")


def month(start: int, digit: int) -> FieldSample:
    return FieldSample(start, start + 7, f"0{digit}/202{digit}", f"202{digit}0{digit}")


def narrative_fields(first_start: int, second_start: int) -> dict[str, FieldSample]:
    return {
        "narrative_code_1": FieldSample(first_start, first_start + 2, "ab"),
        "narrative_code_2": FieldSample(second_start, second_start + 2, "cd"),
    }


BUREAU = {"foreign_bureau_code": FieldSample(3, 4, "q")}
TELEPHONE = {
    "telephone_area_code": FieldSample(34, 37, "555"),
    "telephone_number": FieldSample(38, 46, "010-2030"),
    "extension": FieldSample(47, 51, "4321"),
}
MEMBER = "123AB45678"

SEGMENTS = {
    ("name", "AK", "also known as"): {
        "last_name": full_width_field(3, 28),
        "first_name": full_width_field(29, 44),
        "middle_name_initial": full_width_field(45, 60),
        "suffix": FieldSample(61, 63, "JR"),
        "spouse_name": full_width_field(80, 95),
        "legal_name_change": FieldSample(96, 97, "L"),
    },
    ("death", "DT", "death"): {
        "subject_death_date": FieldSample(3, 10, "13/2020", "202013")
    },
    ("other_income", "OI", "other income"): {
        "date_reported": month(3, 1),
        "income_amount": FieldSample(11, 17, "$1250K", 1_250_000),
        "income_source": full_width_field(18, 58),
        "date_verified": month(59, 2),
        "verification_status": FieldSample(67, 68, "V"),
    },
    ("bankruptcy", "BP", "bankruptcy"): {
        **BUREAU,
        "date_filed": month(5, 1),
        "name_court": full_width_field(13, 33),
        "court_number": full_width_field(52, 62),
        "type_bankruptcy": FieldSample(63, 64, "B"),
        "how_filed": FieldSample(65, 66, "J"),
        "deposition_codes": FieldSample(67, 68, "D"),
        "amount_liability": FieldSample(69, 75, "$12345", 12_345),
        "asset_amount": FieldSample(80, 86, "$   2M", 2_000_000),
        "date_settled": month(87, 2),
        **narrative_fields(95, 98),
        "case_number": full_width_field(101, 143),
    },
    ("collection", "CO", "collection"): {
        **BUREAU,
        "date_reported": month(5, 1),
        "name_member": full_width_field(13, 33),
        "member_number": FieldSample(52, 62, MEMBER),
        "amount": FieldSample(63, 69, "654321", 654_321),
        "balance": FieldSample(70, 76, "$-7500", -7_500),
        "type": FieldSample(77, 78, "U"),
        **narrative_fields(80, 83),
        "industry_code": FieldSample(86, 88, "ef"),
        "reason_code": FieldSample(89, 90, "R"),
        "date_paid": month(91, 2),
        "date_last_payment": month(99, 3),
        "creditors_account_number_and_name": full_width_field(107, 157),
        "ledger_number": full_width_field(160, 177),
    },
    ("secured_loan", "FM", "secured loan"): {
        **BUREAU,
        "date_filed": month(5, 1),
        "name_court": full_width_field(13, 33),
        "court_number": full_width_field(52, 62),
        "industry_code": FieldSample(63, 65, "ef"),
        "maturity_date": month(66, 2),
        "narrative_code_1": FieldSample(73, 76, " ab"),
        "narrative_code_2": FieldSample(77, 79, "cd"),
        "creditors_name_address_amount": FieldSample(
            80, 140, "  " + "7" * 58, "7" * 58
        ),
    },
    ("legal_item", "LI", "legal item"): {
        **BUREAU,
        "date_filed": month(5, 1),
        "name_court": full_width_field(13, 33),
        "court_number": full_width_field(52, 62),
        "amount": FieldSample(63, 69, "$1_500", 1_500),
        "type_code": FieldSample(70, 71, "J"),
        "date_satisfied": month(72, 2),
        "status_code": FieldSample(80, 81, "?"),
        "date_verified": FieldSample(82, 89, "03/2023"),
        **narrative_fields(90, 93),
        "defendant": full_width_field(96, 136),
        "case_number": full_width_field(137, 159),
        "case_number_continued": full_width_field(160, 180),
        "plaintiff": full_width_field(181, 221),
        "laywer_name_address": full_width_field(240, 300),
    },
    ("foreclosure", "FO", "foreclosure"): {
        **BUREAU,
        "date_reported": month(5, 1),
        "date_checked": month(13, 2),
        **narrative_fields(21, 24),
        "member_number_or_member_narrative": full_width_field(27, 67),
    },
    ("non_responsibility", "NR", "non-responsibility"): {
        **BUREAU,
        "date_reported": month(5, 1),
        "person_filling": FieldSample(13, 14, "W"),
        **narrative_fields(15, 18),
    },
    ("marital_item", "MI", "marital item"): {
        **BUREAU,
        "date_reported": month(5, 1),
        "name_court": full_width_field(13, 33),
        **TELEPHONE,
        "member_number": FieldSample(52, 62, MEMBER),
        "action_code": FieldSample(63, 64, "S"),
        "date_verified": month(65, 2),
        "amount": FieldSample(80, 122, "$500"),
        "additional_details": full_width_field(160, 200),
    },
    ("tax_lien", "TL", "tax lien"): {
        **BUREAU,
        "date_filed": month(5, 1),
        "name_court": full_width_field(13, 33),
        "court_number": full_width_field(46, 56),
        "amount": FieldSample(57, 63, "$  40K", 40_000),
        "industry_code": FieldSample(64, 66, "ef"),
        "date_released": month(67, 2),
        "date_verified": month(80, 3),
        **narrative_fields(88, 91),
        "case_number": full_width_field(94, 136),
    },
    ("financial_counselor", "FC", "financial counselor"): {
        **BUREAU,
        "date_reported": month(5, 1),
        "member_number": FieldSample(13, 23, MEMBER),
        "amount": FieldSample(24, 30, "$12345"),
        "date_checked": month(31, 2),
        "date_settled": month(39, 3),
        **narrative_fields(47, 50),
        "status_code": FieldSample(53, 54, "V"),
    },
    ("garnishment", "GN", "garnishment"): {
        **BUREAU,
        "date_reported": month(5, 1),
        "name_court": full_width_field(13, 33),
        "court_number": full_width_field(46, 56),
        "amount": FieldSample(57, 63, "$  900", 900),
        "date_satisfied": month(64, 2),
        "date_checked": month(72, 3),
        **narrative_fields(80, 83),
        "case_number": full_width_field(86, 128),
        "plaintiff": full_width_field(129, 159),
        "plaintiff_continued": full_width_field(160, 172),
        "garnishee": full_width_field(173, 213),
        "defendant": full_width_field(214, 280),
    },
    ("nonmember_trade_check", "NT", "non-member trade check"): {
        "date_reported": month(3, 1),
        "type_code": FieldSample(11, 12, "R"),
        "rating_code_0_or_greater": FieldSample(13, 14, "1"),
        "rating_code_less_than_0": FieldSample(15, 16, "2"),
        "date_opened": month(17, 2),
        **narrative_fields(25, 28),
        "customer_narrative": full_width_field(31, 71),
        "high_credit_amount": FieldSample(71, 78, "$123456"),
        "balance": FieldSample(80, 86, "$12345"),
        "past_due_amount": FieldSample(87, 93, "$54321"),
    },
    ("chequing_saving", "CS", "chequing and saving"): {
        **BUREAU,
        "date_reported": month(5, 1),
        "name_member": full_width_field(13, 33),
        **TELEPHONE,
        "member_number": FieldSample(52, 62, MEMBER),
        "date_opened": month(63, 2),
        "amount": full_width_field(80, 95),
        "type_account": FieldSample(96, 97, "Y"),
        "narrative_code_1": FieldSample(98, 100, "ab"),
        "status_code": FieldSample(101, 102, "Z"),
        "nsf_information": full_width_field(103, 118),
        "account_number": full_width_field(119, 134),
    },
    ("consumer_declaration", "CD", "consumer declaration"): {
        "date_reported": month(3, 1),
        "date_purged": month(11, 2),
        "declaration": FieldSample(19, 79, "payé\n\U00020bb7"),
        "declaration_continued_1": full_width_field(80, 158),
        "declaration_continued_2": full_width_field(160, 238),
        "declaration_continued_3": full_width_field(240, 318),
        "declaration_continued_4": full_width_field(320, 398),
        "declaration_continued_end": full_width_field(400, 428),
    },
}


def field_faults(text: str, *fields: str) -> list[dict[str, str]]:
    """Return one override per field, each replacing that field's value with the given text."""
    return [{field: text} for field in fields]


INVALID_MONTH = "1/2020x"
BAD_NARRATIVES = field_faults("a1", "narrative_code_1", "narrative_code_2")
BAD_MEMBER = field_faults("12AB45678", "member_number")
COLLECTION_MONTHS = ("date_reported", "date_paid", "date_last_payment")
LIEN_MONTHS = ("date_filed", "date_released", "date_verified")
COUNSEL_MONTHS = ("date_reported", "date_checked", "date_settled")

REJECTED_BY_BOTH = {
    "death": field_faults("", "subject_death_date")
    + field_faults(INVALID_MONTH, "subject_death_date"),
    "other_income": field_faults(INVALID_MONTH, "date_reported", "date_verified"),
    "bankruptcy": field_faults("X", "how_filed", "type_bankruptcy"),
    "collection": field_faults("X", "type")
    + field_faults(INVALID_MONTH, *COLLECTION_MONTHS)
    + BAD_MEMBER,
    "secured_loan": field_faults("e", "industry_code")
    + field_faults(INVALID_MONTH, "date_filed", "maturity_date"),
    "legal_item": [
        {"type_code": "X"},
        {"amount": "1\\2"},
        {"name_court": " x"},
        {"name_court": ""},
    ],
    "foreclosure": [{"date_reported": INVALID_MONTH, "date_checked": ""}],
    "non_responsibility": [{"date_reported": "", "person_filling": "X"}],
    "marital_item": field_faults(INVALID_MONTH, "date_reported", "date_verified"),
    "tax_lien": field_faults(INVALID_MONTH, *LIEN_MONTHS)
    + field_faults("e", "industry_code"),
    "financial_counselor": field_faults(INVALID_MONTH, *COUNSEL_MONTHS)
    + field_faults("", "status_code")
    + BAD_MEMBER,
    "garnishment": field_faults(
        INVALID_MONTH, "date_reported", "date_satisfied", "date_checked"
    ),
    "nonmember_trade_check": field_faults(
        INVALID_MONTH, "date_reported", "date_opened"
    ),
    "chequing_saving": [{"type_account": "R"}, {"status_code": "E"}, *BAD_MEMBER],
    "consumer_declaration": field_faults(INVALID_MONTH, "date_reported"),
}
REJECTED_BY_RAW_ONLY = {
    "other_income": field_faults("", "date_reported", "date_verified"),
    "collection": field_faults("", "member_number"),
    "secured_loan": field_faults("", "industry_code"),
    "foreclosure": [{"date_reported": "", "date_checked": ""}],
    "marital_item": field_faults("", "date_reported", "date_verified"),
    "tax_lien": field_faults("", *LIEN_MONTHS, "industry_code"),
    "financial_counselor": field_faults("", *COUNSEL_MONTHS),
    "nonmember_trade_check": field_faults("", "date_reported", "date_opened"),
    "chequing_saving": field_faults("5x5", "telephone_area_code"),
    "consumer_declaration": field_faults("", "date_reported"),
}
REJECTED_BY_TYPED_ONLY = {
    "name": [
        {"last_name": " x"},
        {"first_name": "a/b"},
        {"middle_name_initial": "a*"},
        {"spouse_name": "a1"},
        {"suffix": "5"},
        {"legal_name_change": "X"},
    ],
    "bankruptcy": [
        {"case_number": " x"},
        *field_faults(INVALID_MONTH, "date_filed", "date_settled"),
        *BAD_NARRATIVES,
    ],
    "collection": field_faults(" x", "creditors_account_number_and_name")
    + BAD_NARRATIVES,
    "secured_loan": field_faults(" x1", "creditors_name_address_amount")
    + BAD_NARRATIVES,
    "legal_item": field_faults(INVALID_MONTH, "date_filed", "date_satisfied")
    + BAD_NARRATIVES,
    "foreclosure": field_faults(INVALID_MONTH, "date_reported", "date_checked")
    + BAD_NARRATIVES,
    "non_responsibility": [
        {"date_reported": INVALID_MONTH},
        {"person_filling": ""},
        *BAD_NARRATIVES,
    ],
    "marital_item": field_faults("X", "action_code") + BAD_MEMBER,
    "tax_lien": BAD_NARRATIVES,
    "financial_counselor": field_faults("01/2020", *COUNSEL_MONTHS),
    "nonmember_trade_check": field_faults("01/2020", "date_reported", "date_opened"),
    "chequing_saving": field_faults(INVALID_MONTH, "date_reported", "date_opened")
    + BAD_NARRATIVES[:1],
    "consumer_declaration": field_faults(INVALID_MONTH, "date_purged"),
}
REJECTED_BY_NEITHER = {
    "legal_item": [
        {"type_code": "X", "status_code": "D"},
        {"date_verified": INVALID_MONTH},
    ]
}
FAULTS = {
    "both": REJECTED_BY_BOTH,
    "raw": REJECTED_BY_RAW_ONLY,
    "typed": REJECTED_BY_TYPED_ONLY,
    "neither": REJECTED_BY_NEITHER,
}

# These typed tables don't convert their month fields, so only undated records pass validation.
UNDATED = {
    "financial_counselor": dict.fromkeys(COUNSEL_MONTHS, ""),
    "nonmember_trade_check": {"date_reported": "", "date_opened": ""},
}
PROFILES = {"raw": RAW, "typed": get_profile("typed", "dormant")}


def report(segment: tuple, overrides: dict[str, str]) -> str:
    fields = SEGMENTS[segment].items()
    text_by_offset = {
        field.start: overrides.get(name, field.text) for name, field in fields
    }
    return header() + record(segment[1], text_by_offset, lines=6)


@pytest.fixture(scope="module", params=PROFILES)
def parsed(spark, request) -> ParsedReports:
    rows = []
    for segment in SEGMENTS:
        base_overrides = UNDATED.get(segment[0], {}) if request.param == "typed" else {}
        rows.append(delivery("sound", report(segment, base_overrides)))
        for rejected_by, faults in FAULTS.items():
            for fault in faults.get(segment[0], []):
                rows.append(
                    delivery(
                        f"{rejected_by} {fault}",
                        report(segment, base_overrides | fault),
                    )
                )
    return ParsedReports(make_deliveries_df(spark, rows), PROFILES[request.param])


def expected_fields(segment: tuple, profile: str) -> dict:
    family, fields = segment[0], SEGMENTS[segment]
    values = {
        name: field.text.ljust(field.end - field.start)
        for name, field in fields.items()
    }
    if profile == "typed":
        typed_values = {
            name: field.typed for name, field in fields.items() if field.typed
        }
        return values | typed_values | dict.fromkeys(UNDATED.get(family, ()), " " * 7)
    if family == "chequing_saving":
        return values | {"foreign_bureau_code": "01/2021", "date_reported": "02/2022"}
    column_renames = {"income_amount": "income_amount_or_blank_if_not_avaiable"}
    return {column_renames.get(name, name): value for name, value in values.items()}


@pytest.mark.parametrize("segment", SEGMENTS, ids=lambda segment: segment[0])
def test_parses_fields_and_applies_validation_rules(parsed, segment):
    family, code, description = segment
    profile = parsed.profile.name
    rows_by_case = {
        row.bus_ptnr: row for row in parsed.table(family).drop("match_flag").collect()
    }

    metadata = {
        "segment_code": code,
        "segment_description": description,
        "order_in_segment": 1,
    }
    actual_fields = list(rows_by_case.pop("sound").asDict().items())[2:]
    assert actual_fields == list((expected_fields(segment, profile) | metadata).items())

    accepted_groups = set(FAULTS) - {"both", profile}
    assert set(rows_by_case) == {
        f"{group} {fault}"
        for group in accepted_groups
        for fault in FAULTS[group].get(family, [])
    }


def test_dormant_load_returns_first_months_and_lien_amounts(spark, tmp_path):
    rows = [
        delivery("1", report(segment, UNDATED.get(segment[0], {})))
        for segment in SEGMENTS
    ]
    rows.append(delivery("FB", header() + record("FB", {3: "no date"})))
    actual_rows = typed_dormant_load(
        spark, write_data_folder(tmp_path, raw_reports=rows)
    ).collect()
    assert sorted(
        (row.segment_code, row.first_month, row.amount) for row in actual_rows
    ) == [
        ("FB", "no date", None),
        ("FC", " " * 7, None),
        ("FO", "202101", None),
        ("NR", "202101", None),
        ("NT", " " * 7, None),
        ("TL", "202101", 40_000),
    ]
