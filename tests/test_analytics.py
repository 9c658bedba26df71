"""Tests for analytics edge cases and for queries that have no exact SQL equivalent."""

import re
from collections import Counter
from datetime import date

import pytest

from bureaumill.analytics import queries
from bureaumill.analytics.customers import (
    build_address_history,
    join_applications_to_reports,
    deduplicate_inquiries,
    get_latest_public_records,
)
from bureaumill.analytics.links import cluster_identities
from bureaumill.analytics.portfolio import compute_roll_rates
from bureaumill.analytics.scores import compute_band_migration
from bureaumill.operators.frames import create_lookup_df
from bureaumill.sql_statements import expand_sql
from tests.brute_force import connected_components
from tests.builders import (
    address,
    make_deliveries_df,
    delivery,
    header,
    inquiry,
    record,
    score,
    trade,
)
from tests.compare import row_multiset, run_sql

APPLICATION_SCHEMA = (
    "application_id bigint, business_partner_id string, applied_on date"
)


@pytest.fixture(params=["small_dir", "damaged_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def collect_sql_rows(data_dir: str, query: str) -> list[tuple]:
    return [
        tuple(row.values()) for row in run_sql(data_dir, expand_sql(query)).to_pylist()
    ]


def test_returning_to_an_address_starts_a_new_period(spark):
    street_numbers = {
        "2021-01-01": "1",
        "2021-02-01": "1",
        "2021-03-01": "2",
        "2021-04-01": "1",
    }
    rows = [
        delivery(day, header() + address(number), day)
        for day, number in street_numbers.items()
    ]
    periods = (
        build_address_history(make_deliveries_df(spark, rows * 2))
        .orderBy("version")
        .collect()
    )
    assert [(p.street_number, p.valid_to, p.n_observations) for p in periods] == [
        ("1", date(2021, 3, 1), 2),
        ("2", date(2021, 4, 1), 1),
        ("1", None, 1),
    ]


def test_rolling_inquiry_count_looks_back_29_days(spark):
    text = (
        header() + inquiry("01/01/2024") + inquiry("01/30/2024") + inquiry("01/31/2024")
    )
    inquiries_df = deduplicate_inquiries(
        make_deliveries_df(spark, [delivery("1", text), delivery("2", text)])
    )
    rows = inquiries_df.orderBy("date_inquiry").collect()
    assert [(row.n_report_ids, row.n_in_30_days) for row in rows] == [
        (2, 1),
        (2, 2),
        (2, 2),
    ]


def test_applications_join_only_to_reports_within_90_day_lookback(spark):
    reports = [
        delivery("old", header() + score(600), "2024-01-01"),
        delivery("unscored", header(), "2024-04-02"),
        delivery("nobody's", header() + score(700), "2024-01-01", partner=None),
    ]
    dates = [
        date(2023, 12, 31),
        date(2024, 3, 31),
        date(2024, 4, 1),
        date(2024, 4, 2),
        None,
    ]
    applications_df = create_lookup_df(
        spark,
        [
            *((application_id, "P1", day) for application_id, day in enumerate(dates)),
            (5, None, dates[1]),
        ],
        APPLICATION_SCHEMA,
    )
    joined_df = join_applications_to_reports(
        applications_df, make_deliveries_df(spark, reports)
    )
    unmatched = (None, None, None, 0)
    assert [
        row[1:]
        for row in joined_df.drop("file_date").orderBy("application_id").collect()
    ] == [
        unmatched,
        ("old", 90, 600, 1),
        unmatched,
        ("unscored", 0, None, 1),
        unmatched,
        unmatched,
    ]


@pytest.mark.parametrize("direction", [1, -1], ids=["as listed", "reversed"])
def test_report_text_breaks_ties_between_duplicate_keys(spark, direction):
    def make_bankruptcy(amount: str) -> str:
        return record("BP", {5: "03/2020", 69: amount}, 2)

    max_text = (
        header("ZED")
        + make_bankruptcy("$5")
        + trade(rate="9")
        + trade(rate="2")
        + score("-0001")
    )
    min_text = (
        header("ABE") + make_bankruptcy("$6") * 2 + trade(rate="7") * 3 + score(800)
    )
    rows = [
        delivery("1", max_text, "2024-01-05"),
        delivery("1", min_text, "2024-01-05"),
        delivery("2", header() + trade(rate="3") + score(649), "2024-06-05"),
    ]
    reports_df = make_deliveries_df(spark, rows[::direction])
    application_df = create_lookup_df(
        spark, [(1, "P1", date(2024, 2, 1))], APPLICATION_SCHEMA
    )
    assert [row[:3] for row in compute_roll_rates(reports_df).collect()] == [(2, 3, 1)]
    assert [row[:3] for row in compute_band_migration(reports_df).collect()] == [
        (-50, 600, 1)
    ]
    assert [row.amount for row in get_latest_public_records(reports_df).collect()] == [
        5
    ]
    assert [
        row.score
        for row in join_applications_to_reports(application_df, reports_df).collect()
    ] == [-1]


def test_identities_are_linked_by_sin_or_name_and_birth_date(spark):
    # The SINs are synthetic.
    headers = {
        "a": header("DOE", sin="111111111", birth="01/02/1980"),
        "b": header("ROE", sin="111111111", birth="03/04/1990"),
        "c": header(" roe", birth="03-04-1990"),
        "d": header("RÉ", sin="000000000", birth="03/04/1990"),
        "e": header("Ré", sin="000000000", birth="03/04/1990"),
        "f": header("DOE", birth="02/30/1980"),
        "g": header("DOE", birth="02/30/1980"),
        "h": header("DOEJ", "O", birth="01/02/1980"),
    }
    clusters_df = cluster_identities(
        make_deliveries_df(spark, map(delivery, headers, headers.values()))
    )
    assert (
        "".join(row.cluster_id for row in clusters_df.orderBy("id").collect())
        == "aaadefgh"
    )


def test_identity_clusters_match_brute_force(spark, data_dir):
    headers = collect_sql_rows(
        data_dir,
        "SELECT id, business_partner_id, subjects_sin, STRIP(last_name) AS last, "
        "STRIP(first_name) AS first, subjects_birth_age_date FROM typed_header",
    )
    edges = [(report_id, ("own", report_id)) for report_id, *_ in headers]
    for report_id, _, sin, last_name, first_name, birth_date in headers:
        if re.fullmatch("[0-9]{9}", sin) and int(sin):
            edges.append((report_id, sin))
        if last_name and first_name and birth_date:
            edges.append(
                (
                    report_id,
                    (
                        last_name.encode().upper(),
                        first_name.encode().upper(),
                        birth_date,
                    ),
                )
            )
    expected = Counter()
    for ids in connected_components(edges):
        partners = {
            partner for report_id, partner, *_ in headers if report_id in ids
        } - {None}
        expected.update(
            (report_id, min(ids), len(ids), len(partners)) for report_id in ids
        )
    assert row_multiset(queries.identity_clusters(spark, data_dir)) == expected


@pytest.mark.parametrize("folder", ["large_dir", "damaged_dir"])
def test_balance_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    groups = collect_sql_rows(
        data_dir,
        "SELECT year(file_date), if(type_code IN ('R', 'I', 'O', 'M'), type_code, 'other'), "
        "list(balance ORDER BY balance) "
        "FROM typed_trade_check WHERE balance IS NOT NULL GROUP BY ALL",
    )
    estimates = sorted(queries.approx_balance_quantiles(spark, data_dir).collect())
    for row, (*key, balances) in zip(estimates, sorted(groups), strict=True):
        count = len(balances)
        assert row[:3] == (*key, count)
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = (
                rank for rank, balance in enumerate(balances, 1) if balance == value
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )
