"""Tests for purging expired reports of inactive customers."""

from datetime import date

import pytest

from bureaumill.cli import main
from bureaumill.layouts.profiles import HEADER
from bureaumill.plans.load import run_load
from bureaumill.plans.retention import purge_reports
from bureaumill.sources.inputs import read_table
from tests.builders import address, delivery, header, inquiry, write_rows
from tests.stops import list_files, stop_before_recording
from tests.work import counted_work, without_auto_broadcast


def report(label: str) -> str:
    return header(label) + address(label) + address(city="LONGTOWN")


DELIVERIES = [
    delivery("a, b", report("inactive"), "2022-12-31", "P1"),
    delivery("a, b", report("reported"), "2022-12-31", "P2"),
    delivery("c", report("new") + inquiry(), "2023-01-15", "P2"),
    delivery("d", report("applied") + inquiry(), "2022-11-30", "P3"),
    *[delivery("e", report("nobody's"), "2022-10-01", None)] * 2,
    delivery("f", report("too early"), "2023-01-14", "p2"),
    delivery("g", report("anonymous"), "2023-01-15", None),
]
APPLICATIONS = [
    (1, "P3", date(2023, 1, 15), None, None, None),
    (2, "P1", date(2023, 1, 14), None, None, None),
    (3, "P1", None, None, None, None),
    (4, None, date(2024, 1, 1), None, None, None),
]
RETAINED_REPORTS = ["anonymous", "applied", "new", "reported"]


@pytest.mark.parametrize("max_keys", [0, 1000], ids=["bitmap", "broadcast"])
def test_interrupted_purge_resumes_and_deletes_only_expired_reports(
    spark, tmp_path, target, monkeypatch, capsys, max_keys
):
    def read_values(table_name: str, column: str) -> list[str]:
        return sorted(
            row[column].strip() for row in warehouse.read(table_name).collect()
        )

    def list_unaffected_partitions() -> list[list[str]]:
        return [
            warehouse.table("inquries").folders(),
            warehouse.table(HEADER).folders(["2022-11"]),
        ]

    monkeypatch.setattr("bureaumill.operators.key_sets.MAX_BROADCAST_ROWS", max_keys)
    source = write_rows(tmp_path / "source.parquet", "raw_reports", DELIVERIES)
    applications_path = write_rows(
        tmp_path / "loans.parquet", "loan_applications", APPLICATIONS
    )
    request = {"profile": "raw", "tables": ["address", "inquries"]}
    warehouse = run_load(spark, source, target, 2022, 1, 2023, 12, **request).warehouse
    unaffected_before = list_unaffected_partitions()
    old_header_partitions = warehouse.table(HEADER).folders(["2022-12"])
    purge_args = ["purge", target, applications_path, "2023-01-15"]

    with stop_before_recording("raw_address"):
        main(purge_args)
    assert len(read_values(HEADER, "last_name")) == len(DELIVERIES)
    main(purge_args)
    assert (
        read_values(HEADER, "last_name")
        == read_values("address", "street_number")
        == RETAINED_REPORTS
    )
    assert list_unaffected_partitions() == unaffected_before
    assert (
        f"{target}/raw_header/data/{old_header_partitions[0]}"
        in capsys.readouterr().out.split("\n")
    )

    files_before_rerun = list_files(target)
    main(purge_args)
    assert list_files(target) == files_before_rerun


@pytest.mark.parametrize("max_keys", [0, 1000], ids=["bitmap", "broadcast"])
def test_purge_does_not_shuffle_flags_of_retained_reports(
    spark, tmp_path, target, monkeypatch, max_keys
):
    monkeypatch.setattr("bureaumill.operators.key_sets.MAX_BROADCAST_ROWS", max_keys)
    session = without_auto_broadcast(spark)
    rows = [
        delivery(f"{n}", header() + address() * 100, "2022-11-30", "P3")
        for n in range(50)
    ]
    rows.append(delivery("old", report("inactive"), "2022-11-30", "P1"))
    source = write_rows(tmp_path / "source.parquet", "raw_reports", rows)
    applications_path = write_rows(
        tmp_path / "loans.parquet", "loan_applications", APPLICATIONS
    )
    applications_df = read_table(session, applications_path, "loan_applications")
    load = run_load(
        session, source, target, 2022, 11, profile="raw", tables=["address"]
    )
    with counted_work(session) as metrics:
        purge_reports(session, target, applications_df, date(2023, 1, 15))
    assert [load.warehouse.read(name).count() for name in (HEADER, "address")] == [
        50,
        5_000,
    ]
    assert metrics["shuffled"] < 500
