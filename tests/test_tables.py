"""Tests for parsing hand-built reports into each profile's tables."""

from datetime import date

import pytest

from bureaumill.layouts.profiles import HEADER, RAW, TYPED, get_profile
from bureaumill.operators.joins import join_header
from bureaumill.operators.parsing import parse_table
from bureaumill.plans.hit_tables import find_rejected_hits
from tests.builders import (
    address,
    make_deliveries_df,
    delivery,
    header,
    inquiry,
    record,
    trade,
)


@pytest.fixture
def parse(spark):
    def parse_segments(profile, table: str, *segments: str) -> list:
        reports_df = make_deliveries_df(
            spark, [delivery("R1", header() + "".join(segments))]
        )
        return parse_table(reports_df, profile, table).collect()

    return parse_segments


def test_profiles_define_expected_tables_and_codes():
    assert (len(RAW.tables), len(RAW.codes())) == (23, 29)
    assert (len(TYPED.tables), len(TYPED.codes())) == (18, 23)
    assert sorted(get_profile("typed", "dormant").codes()) == sorted(RAW.codes())


@pytest.mark.parametrize(
    "arguments", [("Typed",), ("raw", "dormant"), ("typed", "strict")]
)
def test_unknown_profiles_and_options_are_rejected(arguments):
    with pytest.raises(ValueError):
        get_profile(*arguments)


def test_parses_only_deliveries_with_date_and_report_body(spark):
    rows = [
        delivery("noise", "junk CAREFULLY" + header(birth="02/30/1980")[6:]),
        delivery("short", "FULL A1"),
        delivery("undated", header(), day=None),
        delivery("lower", header().lower()),
        delivery("empty", ""),
        delivery("null", None),
    ]
    noise, short = (
        parse_table(make_deliveries_df(spark, rows), TYPED, HEADER)
        .orderBy("id")
        .collect()
    )
    assert noise.mfile.startswith("FULLY")
    assert noise.subjects_birth_age_date is None
    assert (short.customer_reference_no, short.last_name) == ("A1", "")


def test_typed_trades_are_converted_and_keep_their_ordinal(parse):
    (row,) = parse(TYPED, "trade_check", trade(opened="1X/2020"), trade(balance="$3 K"))
    assert (row.bus_ptnr, row.file_date, row.order_in_segment) == (
        "R1",
        date(2024, 2, 10),
        2,
    )
    assert (row.date_opened, row.date_reported) == ("202001", "      ")
    assert (row.high_credit, row.balance, row.past_due) == (1_000, 3_000, None)


def test_raw_trades_preserve_source_values(parse):
    rows = parse(RAW, "trade_check", trade(opened="1X/2020"), trade(balance="$3 K"))
    assert [(row.date_opened, row.balance) for row in rows] == [
        ("1X/2020", "$100 "),
        ("01/2020", "$3 K "),
    ]


def test_salary_is_split_into_amount_and_indicator(parse):
    segments = [
        record("ES", {110: salary}, 2) for salary in ("$3500 NV", "$5K", "3500")
    ]
    rows = parse(TYPED, "employment", *segments)
    assert [(row.monthly_salary, row.monthly_salary_indicator) for row in rows] == [
        (3_500, "NV"),
        (5_000, ""),
    ]


def test_truncated_segment_reads_into_next_segment(parse):
    (row,) = parse(TYPED, "foreign_bureau", "FI 01/02/2023 ", inquiry())
    assert row.city_narrative == "IQ 01/15/2024 SOME"


def test_foreign_bureau_codes_share_columns_but_not_offsets(parse):
    foreign_report = record("FB", {3: "03/2020", 11: "U", 13: "HERE"})
    foreign_inquiry = record("FI", {3: "01/02/2023", 14: "THERE"})
    rows = parse(RAW, "foreign_bureau", foreign_inquiry, foreign_report)
    assert sorted(
        (row.match_flag[-1], *row[3:5], row.city_narrative.strip()) for row in rows
    ) == [
        ("0", "03/2020", "U", "HERE"),
        ("1", "01/02/2023", "", "THERE"),
    ]


@pytest.mark.parametrize("table", ["legal_item", "bureau_score"])
@pytest.mark.parametrize("profile", [RAW, TYPED], ids=["raw", "typed"])
def test_trailing_marker_without_data_is_skipped(parse, profile, table):
    assert parse(profile, table, f"{profile.tables[table].codes[0]} ") == []


def test_strict_option_also_validates_member(parse):
    bad_member = inquiry(member="12 BAD 345")
    assert len(parse(RAW, "inquries", bad_member, inquiry())) == 2
    assert (
        len(parse(get_profile("raw", "strict"), "inquries", bad_member, inquiry())) == 1
    )


def test_year_first_option_accepts_dated_service_entries(parse):
    entries = (record("LO", {3: "03/2020"}), record("LO"))
    default_rows = parse(TYPED, "local_special_service", *entries)
    year_first_rows = parse(
        get_profile("typed", "year_first"), "local_special_service", *entries
    )
    assert [row.date_reported for row in default_rows] == [" " * 7]
    assert [row.date_reported for row in year_first_rows] == ["202003", " " * 6]


def test_rejected_hits_list_all_failed_fields(spark):
    text = (
        header() + address(city="LONGTOWN") + record("TC", {66: "1X/2020"}, 3) + trade()
    )
    rejected = find_rejected_hits(
        make_deliveries_df(spark, [delivery("R1", text)])
    ).collect()
    assert {row.segment_code: row.failed_fields for row in rejected} == {
        "CA": "city",
        "TC": "account_designator_code,autodata_indicator,date_opened",
    }


def test_header_join_uses_given_join_key_and_sorts_output(spark):
    rows = [
        delivery("B", header() + address(), partner="A"),
        delivery("A", header(), partner="B"),
    ]
    headers_df, addresses_df = (
        parse_table(make_deliveries_df(spark, rows), TYPED, name)
        for name in (HEADER, "address")
    )

    def collect_joined_ids(*join_key: str) -> list:
        joined_df = join_header(headers_df, addresses_df, *join_key)
        return [(row.id, row.bus_ptnr) for row in joined_df.collect()]

    assert collect_joined_ids() == [("A", None), ("B", "B")]
    assert collect_joined_ids("business_partner_id") == [("A", "B"), ("B", None)]
    with pytest.raises(ValueError):
        collect_joined_ids("file_name")
