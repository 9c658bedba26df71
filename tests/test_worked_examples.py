"""Tests for queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import date

import pytest

from bureaumill.catalog import get_builtin_queries
from tests.builders import (
    address,
    delivery,
    header,
    inquiry,
    record,
    score,
    write_data_folder,
)


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query: str, *reports, **other_tables) -> list[tuple]:
        data_dir = write_data_folder(tmp_path, raw_reports=reports, **other_tables)
        return sorted(
            map(tuple, get_builtin_queries()[query](spark, data_dir).collect()), key=str
        )

    return run_query


def account(
    type_and_rate: str, balance: str, limit="", terms="", past_due="", number="777"
) -> str:
    """Build a trade line; ``type_and_rate`` combines the account type and rate, e.g. ``R1``."""
    amounts = {74: limit, 80: terms, 85: balance, 91: past_due}
    return record(
        "TC", {5: "I", 47: "123AB45678", **amounts, 97: type_and_rate, 120: number}, 3
    )


def test_credit_features(result):
    trades = [
        account("R1", "$300", limit="$1K", terms="$20"),
        account("R5", "$50", limit="0", past_due="$40"),
        account("Ix", "$2K", limit="$9K", terms="$100"),
        account("R2", "n/a", limit="$5K"),
    ]
    # The report is dated 10 February 2024, which is 90 days after 12 November 2023.
    inquiries = map(inquiry, ["11/11/2023", "11/12/2023", "02/10/2024", "02/11/2024"])
    other_segments = [
        record("CO", {70: "$75"}, 3),
        record("CO", {77: "X"}, 3),
        record("BP", lines=2),
    ]
    text = "".join(
        [
            header(),
            *trades,
            *inquiries,
            *other_segments,
            score("x"),
            score(701),
            score(1),
        ]
    )
    report_date = date(2024, 2, 10)
    assert result(
        "report_credit_features", delivery("1", text), delivery("2", header())
    ) == [
        ("1", report_date, "P1", 4, 2350, 40, 120, 0.3, 5, 2, 1, 75, 1, 701),
        ("2", report_date, "P1", 0, 0, 0, 0, None, None, 0, 0, 0, 0, None),
    ]


def test_latest_profile_is_not_filled_from_older_reports(result):
    employment = record("ES", {38: "Mill Co", 110: "$  3K NV"}, 2)
    full_report = (
        header("Old", "Al", birth="02/29/1980")
        + address(city="TOO LONG")
        + address()
        + employment
    )
    reports = [
        delivery("9", full_report + score(650), "2023-01-05"),
        delivery("1", header("New", ""), "2024-02-10"),
        delivery("5", full_report + score(650), "2023-01-05", partner="P2"),
        delivery("6", full_report, partner=None),
    ]
    first_date = date(2023, 1, 5)
    assert result("partner_latest_profile", *reports) == [
        (
            "P1",
            2,
            first_date,
            "1",
            date(2024, 2, 10),
            "New",
            "",
            None,
            None,
            None,
            None,
            None,
            None,
        ),
        ("P2", 1, first_date, "5", first_date, "Old", "Al", date(1980, 2, 29))
        + ("QQ", "A1B2C3", "Mill Co", 3000, 650),
    ]


def test_delinquency_with_subtotals(result):
    january = (
        header()
        + account("R1", "$100", past_due="$25")
        + account("R1", "$100", past_due="0")
    )
    february = header() + account("R1", "", past_due="$5") + account("r1", "$-50")
    reports = delivery("1", january, "2024-01-31"), delivery("2", february)
    assert result("delinquency_by_month", *reports) == [
        ("2024-01", "R", 2, 1, 200, 25, 0.125),
        ("2024-01", "all", 2, 1, 200, 25, 0.125),
        ("2024-02", "R", 1, 1, 0, 5, None),
        ("2024-02", "all", 2, 1, -50, 5, None),
        ("2024-02", "other", 1, 0, -50, 0, None),
        ("all", "R", 3, 2, 200, 30, 0.15),
        ("all", "all", 4, 2, 150, 30, 0.2),
        ("all", "other", 1, 0, -50, 0, None),
    ]


def test_score_stability(result):
    scores = {"2021-03-01": 100, "2022-01-01": 349, "2022-02-01": 350}
    reports = [
        delivery(day, header() + score(value), day) for day, value in scores.items()
    ]
    # Two score bands swap their proportions, 1.5 / 7 and 0.5 / 7.
    assert result("score_stability", *reports) == [
        ("2021-03", 1, 100, 0),
        ("2022-01", 1, 349, 0),
        ("2022-02", 1, 350, pytest.approx(2 / 7 * math.log(3))),
    ]


def test_intake_funnel(result):
    reports = [
        delivery("1", "noise" + header()[:319], loaded_at="2024-02-29"),
        delivery("1", "noise" + header()[:319], loaded_at="2024-03-01"),
        delivery("1", "noise" + header()[:318]),
        delivery("2", "full"),
        delivery("3", ""),
        delivery("4", None, None, loaded_at="2024-03-01"),
        delivery("4", None, None),
    ]
    assert result("report_intake_funnel", *reports) == [
        ("2024-02", 5, 3, 0, 2, 3, 1, 1, 1),
        ("none", 2, 1, 2, 0, 0, 0, 1, 0),
    ]


def test_request_check(result):
    requests = [
        (
            1,
            "typed",
            2024,
            2,
            None,
            None,
            ["header", "tax_lien", "tax_lien", "Name", None],
        ),
        (2, "raw", 2023, 12, 2024, 3, ["tax_lien"]),
        (3, "Raw", 2024, 13, None, None, []),
        (4, "raw", 2024, 13, 2024, None, []),
        (5, "raw", 2024, 1, None, 2, None),
        (6, "raw", 2024, 2, 2024, 1, []),
    ]
    reports = [
        *[delivery("1", header(), "2024-02-29")] * 2,
        delivery("2", header(), "2024-03-01"),
    ]
    runs = [(*request, None, True, None) for request in requests]
    assert result("run_request_check", *reports, delivery("3", ""), load_runs=runs) == [
        (1, "ok", date(2024, 2, 1), date(2024, 2, 29), 2, 2),
        (2, "ok", date(2023, 12, 1), date(2024, 3, 31), 3, 0),
        (3, "bad_profile", None, None, None, None),
        (4, "bad_begin", None, None, None, None),
        (5, "half_end", None, None, None, None),
        (6, "bad_end", None, None, None, None),
    ]


def test_conversion_failures(result):
    balances = ["$1", "", "1.5K", " $5k", "$5k", "1.5K"]
    trades = "".join(account("R1", balance) for balance in balances)
    rows = result(
        "conversion_failures", delivery("1", header(birth="02/30/1980") + trades)
    )
    by_column = {row[:2]: row[2:] for row in rows}
    assert len(by_column) == 26
    assert by_column["trade_check", "balance"] == (1, 1, 4, "$5k")
    assert by_column["trade_check", "past_due"] == (0, 6, 0, None)
    assert by_column["header", "subjects_birth_age_date"] == (0, 0, 1, "02/30/1980")
    assert by_column["collection", "amount"] == (0, 0, 0, None)


def test_profile_yields(result):
    months = [("01/2020", "02/2020"), ("01/2020", ""), ("", ""), ("junk", "")]
    incomes = "".join(
        record("OI", {3: reported, 59: verified}) for reported, verified in months
    )
    text = (
        header() + incomes + record("FO", {5: "01/2020"}) + record("AK", {3: "R2D2"}, 2)
    )
    rows = result("profile_yield_comparison", delivery("1", text))
    assert len(rows) == 29
    assert [row for row in rows if row[2]] == [
        ("AK", "name", 1, 0, 1, 0, 0),
        ("FO", "foreclosure", 1, 0, 1, 0, 0),
        ("OI", "other_income", 4, 1, 0, 2, 1),
    ]


def test_counter_reconciliation(result):
    def make_report(counter: str, address_count: int) -> tuple:
        return delivery(
            "1", record("FULL", {240: counter}, 4) + address() * address_count
        )

    two_addresses_one_score = "02" + "00" * 29 + "01"
    reports = [
        make_report(two_addresses_one_score, actual_count) for actual_count in (1, 2, 5)
    ]
    rows = result("segment_counter_reconciliation", *reports, make_report("01" * 30, 1))
    assert len(rows) == 29
    assert [row for row in rows if any(row[3:])] == [
        ("2024-02", "BS", 3, 3, 0, 0, 3),
        ("2024-02", "CA", 3, 6, 8, 1, 1),
    ]


def test_account_changes(result):
    unchanged_account = account("R1", "$5", number="1")
    snapshots = [
        unchanged_account
        + account("R1", "$1", number="2")
        + account("R1", "", number=" 2"),
        unchanged_account
        + account("R2", "", number="2")
        + account("R1", "$9", number=""),
        "",
    ]
    days = [date(2024, 1, day_of_month) for day_of_month in (1, 2, 3)]
    reports = [
        delivery("9", header() + text, str(day)) for day, text in zip(days, snapshots)
    ] * 2
    superseded = delivery("1", header() + account("R9", "$9"), "2024-01-02")
    rows = result("account_change_log", *reports, superseded)
    assert [(row[1], *row[3:8], *row[10:]) for row in rows] == [
        (days[0], "1", "appeared", None, None, 5, None, "1"),
        (days[0], "2", "appeared", None, None, None, None, "1"),
        (days[1], "2", "changed", days[0], None, None, "1", "2"),
        (days[2], "1", "vanished", days[1], 5, None, "1", None),
        (days[2], "2", "vanished", days[1], None, None, "2", None),
    ]


def test_cutoff_backtest(result):
    cases = [(700, False), (600, False), (600, True), (500, True), (500, None)]
    reports = [
        delivery("1", header() + score(n), "2023-12-30", f"P{n}")
        for n in (500, 600, 700)
    ]
    applications = [
        (application_id, f"P{credit_score}", date(2024, 1, 2), "card", 100, defaulted)
        for application_id, (credit_score, defaulted) in enumerate(cases)
    ]
    applications.append((9, "P500", date(2023, 12, 31), "card", 100, False))
    rows = result("score_cutoff_backtest", *reports, loan_applications=applications)
    assert rows[:4] == [
        ("2023", 500, 1, 0, 1, 0, None, None),
        ("2024", 500, 4, 2, 1, 0.5, 0.5, 0.875),
        ("2024", 600, 3, 1, 0.75, 1 / 3, 0.5, 0.875),
        ("2024", 700, 1, 0, 0.25, 0, 0.5, 0.875),
    ]
    assert rows[4] == (
        "all",
        500,
        5,
        2,
        1,
        0.4,
        pytest.approx(1 / 3),
        pytest.approx(2 / 3),
    )
