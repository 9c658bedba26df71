"""Tests for load requests, write modes, dry runs and restarts after interruption."""

from datetime import date
from pathlib import Path

import pytest

from bureaumill.errors import RequestError
from bureaumill.layouts.profiles import HEADER, RAW, TYPED
from bureaumill.operators.frames import create_lookup_df
from bureaumill.operators.parsing import parse_table
from bureaumill.operators.window import MonthWindow
from bureaumill.plans.backfill import run_backfill, find_pending_months
from bureaumill.plans.load import Load, restart_load, run_load
from bureaumill.plans.progress import load_progress
from bureaumill.plans.run_log import resume_runs
from bureaumill.sources.inputs import INPUT_SCHEMAS, read_source
from bureaumill.sources.warehouse import Warehouse
from tests.builders import (
    address,
    make_deliveries_df,
    delivery,
    header,
    inquiry,
    trade,
    write_rows,
)
from tests.compare import row_multiset
from tests.stops import list_files, stop_before_recording

REPORT = header() + address() + trade() + inquiry()
DAYS = (
    "2023-12-31",
    "2024-01-01",
    "2024-01-31",
    "2024-02-01",
    "2024-02-29",
    "2024-03-01",
)
TABLES = ["address", "trade_check", "inquries"]


@pytest.fixture
def source(spark, tmp_path) -> str:
    rows = [delivery(day, REPORT, day) for day in DAYS]
    write_rows(tmp_path / "the source" / "first [1].parquet", "raw_reports", rows)
    return str(tmp_path / "the source")


def report_ids(warehouse: Warehouse, table_name: str) -> list[str]:
    column = "id" if table_name == HEADER else "bus_ptnr"
    return sorted(row[column] for row in warehouse.table(table_name).read().collect())


def test_windows_cover_whole_months():
    assert MonthWindow.of(2024, 2) == MonthWindow(date(2024, 2, 1), date(2024, 2, 29))
    assert MonthWindow.of(2023, 11, 2024, 1).months == ["2023-11", "2023-12", "2024-01"]


@pytest.mark.parametrize(
    ("window", "options"),
    [
        ((2024, 13), {}),
        ((0, 1), {}),
        ((2024, 1, 2024), {}),
        ((2024, 1, None, 3), {}),
        ((2024, 2, 2024, 1), {}),
        ((2024, 2), {"tables": ["inquiries"]}),
        ((2024, 2), {"tables": ["tax_lien"]}),
        ((2024, 2), {"tables": [], "header": False}),
        ((2024, 2), {"mode": "overwrite"}),
        ((2024, 2), {"run_id": "../elsewhere"}),
    ],
)
def test_rejects_invalid_requests_before_writing(
    spark, source, target, window, options
):
    with pytest.raises(RequestError):
        run_load(spark, source, target, *window, **options)
    assert not Path(target).exists()


def test_writes_only_selected_non_empty_tables(spark, source, target):
    load = run_load(
        spark, source, target, 2024, 2, tables=["death", "address"], header=False
    )
    assert load.warehouse.stored_table_names() == ["address"]
    assert report_ids(load.warehouse, "address") == ["2024-02-01", "2024-02-29"]
    assert load.finished() == {"death": 1, "address": 1}


def test_dry_run_parses_without_writing_to_target(spark, source, target):
    dry_run = run_load(spark, source, target, 2024, 1, profile="raw", debug=True)
    assert [row.match_flag[-2:] for row in dry_run.table("address").collect()] == [
        "00",
        "01",
    ]
    assert dry_run.table(HEADER).count() == 2
    assert not Path(target).exists()
    single_row_run = run_load(spark, source, target, 2024, 1, debug=True, debug_rows=1)
    assert [row.id for row in single_row_run.table(HEADER).collect()] == ["2024-01-01"]


def test_range_load_matches_monthly_loads_but_numbers_flags_across_months(
    spark, source, tmp_path
):
    def load_window(target_name: str, *window: int) -> Warehouse:
        request = {"profile": "raw", "tables": ["address"], "header": False}
        return run_load(
            spark, source, str(tmp_path / target_name), *window, **request
        ).warehouse

    load_window("monthly", 2024, 2)
    monthly_df = load_window("monthly", 2024, 1).table("address").read()
    range_df = load_window("range", 2024, 1, 2024, 2).table("address").read()
    assert row_multiset(monthly_df.drop("match_flag")) == row_multiset(
        range_df.drop("match_flag")
    )
    assert sorted(row.match_flag[-1] for row in monthly_df.collect()) == [*"0011"]
    assert sorted(row.match_flag[-1] for row in range_df.collect()) == [*"0123"]


def test_append_duplicates_month_and_replace_is_idempotent(spark, source, target):
    def load_and_get_ids(*window: int, **options: str) -> list[str]:
        load = run_load(spark, source, target, *window, tables=[], **options)
        return report_ids(load.warehouse, HEADER)

    assert load_and_get_ids(2023, 12, 2024, 3) == list(DAYS)
    assert load_and_get_ids(2024, 2) == sorted([*DAYS, "2024-02-01", "2024-02-29"])
    assert load_and_get_ids(2024, 2, mode="replace") == list(DAYS)
    assert load_and_get_ids(2024, 2, mode="replace") == list(DAYS)


def test_replace_with_empty_result_clears_month(spark, source, target, tmp_path):
    run_load(spark, source, target, 2024, 2, 2024, 3, tables=TABLES)
    header_only_source = write_rows(
        tmp_path / "bare.parquet", "raw_reports", [delivery("bare", header())]
    )
    warehouse = run_load(
        spark, header_only_source, target, 2024, 2, tables=TABLES, mode="replace"
    ).warehouse
    assert report_ids(warehouse, "address") == ["2024-03-01"]
    assert report_ids(warehouse, HEADER) == ["2024-03-01", "bare"]


def test_restart_matches_uninterrupted_run(spark, source, target, tmp_path):
    request = {"profile": "raw", "tables": TABLES, "run_id": "feb"}
    baseline = run_load(spark, source, str(tmp_path / "whole"), 2024, 2, **request)
    with stop_before_recording("raw_trade_check"):
        run_load(spark, source, target, 2024, 2, **request)
    pending_df = (
        load_progress(spark, target).filter("status = 'left'").select("table_name")
    )
    assert sorted(row_multiset(pending_df)) == [(HEADER,), ("trade_check",)]
    address_files = list_files(f"{target}/raw_address")

    # This late-arriving delivery sorts first and would shift every match flag if the restart read it.
    write_rows(
        f"{source}/late.parquet",
        "raw_reports",
        [delivery("late", REPORT, partner=None)],
    )
    assert restart_load(spark, target, "feb") == ["trade_check", HEADER]

    restarted = Load(spark, target, "feb")
    assert restarted.finished() == {
        "address": 1,
        "inquries": 1,
        "trade_check": 2,
        HEADER: 2,
    }
    assert all(
        row_multiset(restarted.table(name)) == row_multiset(baseline.table(name))
        for name in [*TABLES, HEADER]
    )
    assert list_files(f"{target}/raw_address") == address_files

    files_before_rerun = list_files(target)
    assert restart_load(spark, target, "feb") == []
    assert list_files(target) == files_before_rerun


def test_rejects_conflicting_or_unknown_run_id(spark, source, target):
    run_load(spark, source, target, 2024, 2, tables=[], run_id="feb")
    with pytest.raises(RequestError):
        run_load(spark, source, target, 2024, 3, tables=[], run_id="feb")
    with pytest.raises(RequestError):
        restart_load(spark, target, "mar")


def test_monthly_load_prunes_source_partitions(spark, target, tmp_path):
    source = str(tmp_path / "by month")
    deliveries_df = make_deliveries_df(
        spark, [delivery(day, REPORT, day) for day in DAYS]
    )
    with_month_df = deliveries_df.selectExpr("*", "left(id, 7) AS file_month")
    with_month_df.write.partitionBy("file_month").parquet(source)
    # Add a corrupt file to another partition; the load would fail if it read this file.
    Path(source, "file_month=2024-03", "broken.parquet").write_text("not Parquet")
    load = run_load(spark, source, target, 2024, 2, tables=[])
    assert report_ids(load.warehouse, HEADER) == ["2024-02-01", "2024-02-29"]


def test_backfill_loads_only_missing_months(spark, source, target):
    run_load(spark, source, target, 2024, 1, tables=["address"])
    with stop_before_recording("typed_inquries"):
        run_backfill(spark, source, target, "2023-12", "2024-04", months_per_step=3)
    months = MonthWindow.parse("2023-12", "2024-04").months
    pending_months = find_pending_months(Warehouse(spark, target, TYPED), months)
    assert (pending_months["address"], pending_months["inquries"]) == (
        months[3:],
        months,
    )

    warehouse = run_backfill(spark, source, target, "2023-12", "2024-04")
    for name in [*TABLES, HEADER]:
        expected_df = parse_table(read_source(spark, source), TYPED, name)
        assert row_multiset(
            warehouse.table(name).read().drop("file_month")
        ) == row_multiset(expected_df)

    files_before_rerun = list_files(target)
    run_backfill(spark, source, target, "2023-12", "2024-04")
    assert list_files(target) == files_before_rerun


def test_resuming_logged_runs_is_idempotent(spark, source, target):
    run_log = [
        (
            1,
            "typed",
            2024,
            2,
            None,
            None,
            ["address", "header", "phone"],
            ["address"],
            None,
            None,
        ),
        (2, "typed", 2024, 2, 2024, 3, ["header"], None, False, None),
        (3, "typed", 2024, 1, None, None, ["header"], [], True, None),
    ]
    runs_df = create_lookup_df(spark, run_log, INPUT_SCHEMAS["load_runs"])
    assert sorted(resume_runs(runs_df, source, target)) == [1, 2]
    warehouse = Warehouse(spark, target, TYPED)
    assert warehouse.stored_table_names() == [HEADER]
    assert report_ids(warehouse, HEADER) == sorted([*DAYS[3:5], *DAYS[3:]])

    files_before_rerun = list_files(target)
    resume_runs(runs_df, source, target)
    assert list_files(target) == files_before_rerun


def test_stored_tables_can_be_read_with_sql(spark, source, target):
    run_load(spark, source, target, 2024, 3, tables=TABLES).warehouse.create_views(
        prefix="march_"
    )
    joined_df = spark.sql(
        "SELECT id, balance FROM march_header JOIN march_trade_check ON id = bus_ptnr"
    )
    assert list(row_multiset(joined_df)) == [("2024-03-01", 100)]


def test_published_views_expose_only_current_rows_to_other_sessions(
    spark, source, target
):
    run_load(spark, source, target, 2024, 2, 2024, 3, tables=[])
    warehouse = run_load(
        spark, source, target, 2024, 2, tables=[], mode="replace"
    ).warehouse
    spark.sql(f"CREATE DATABASE published LOCATION '{target}/catalog'")
    warehouse.create_views("published", prefix="", numbered=True)
    reader_session = spark.newSession()
    headers = reader_session.table("published.segment_0_header").collect()
    assert sorted(row.id for row in headers) == list(DAYS[3:])
    assert {row.file_month for row in headers} == {"2024-02", "2024-03"}
    assert reader_session.table("published.segment_6_death").count() == 0


def test_numbered_view_names():
    names = [
        TYPED.numbered_name(name) for name in (HEADER, "address", "foreign_bureau")
    ]
    assert names == [
        "segment_0_header",
        "segment_1_2_3_address",
        "segment_27_foreign_bureau",
    ]
    assert TYPED.table_named("locate_special_service") == "local_special_service"


@pytest.mark.parametrize("kind", ["catalog table", "wildcard"])
def test_restart_ignores_new_files_in_catalog_and_wildcard_sources(
    spark, source, target, kind
):
    table_name = f"landed_for_{kind.replace(' ', '_')}"
    spark.catalog.createTable(table_name, source)
    source_spec = (
        f"table:{table_name}" if kind == "catalog table" else f"{source}/*.parquet"
    )
    with stop_before_recording("typed_header"):
        run_load(spark, source_spec, target, 2024, 2, tables=[], run_id="feb")
    write_rows(f"{source}/late.parquet", "raw_reports", [delivery("late", REPORT)])
    spark.catalog.refreshTable(table_name)
    restart_load(spark, target, "feb")
    assert report_ids(Warehouse(spark, target, TYPED), HEADER) == [
        "2024-02-01",
        "2024-02-29",
    ]


@pytest.mark.parametrize("kind", ["folder", "table", "view"])
def test_restart_rejects_overwritten_source(spark, source, target, kind):
    spark.catalog.createTable(f"rewritten_{kind}", source)
    spark.sql(f"CREATE VIEW over_{kind} AS SELECT * FROM rewritten_{kind}")
    source_spec = {
        "folder": source,
        "table": "table:rewritten_table",
        "view": "table:over_view",
    }[kind]
    with stop_before_recording("typed_trade_check"):
        run_load(spark, source_spec, target, 2024, 2, tables=TABLES, run_id="feb")
    modified_df = make_deliveries_df(
        spark, [delivery(day, REPORT + " ", day) for day in DAYS]
    )
    modified_df.write.parquet(source, mode="overwrite")
    with pytest.raises(RequestError, match="source has changed"):
        restart_load(spark, target, "feb")
    assert Load(spark, target, "feb").left() == ["trade_check", HEADER]


def test_source_snapshot_includes_only_files_in_window(spark, source, target):
    may_rows = [delivery("may", REPORT, "2024-05-01")]
    write_rows(f"{source}/may.parquet", "raw_reports", may_rows)
    with stop_before_recording("typed_header"):
        run_load(spark, source, target, 2024, 2, tables=[], run_id="feb")
    assert spark.read.parquet(f"{target}/run_sources/feb-*").count() == 1
    write_rows(f"{source}/may.parquet", "raw_reports", may_rows * 2)
    assert restart_load(spark, target, "feb") == [HEADER]


def test_restart_skips_months_replaced_by_later_load(spark, source, target):
    with stop_before_recording("typed_header"):
        run_load(
            spark,
            source,
            target,
            2024,
            2,
            2024,
            3,
            tables=["address"],
            run_id="stopped",
        )
    load = run_load(spark, source, target, 2024, 2, tables=["address"], mode="replace")
    assert restart_load(spark, target, "stopped") == [HEADER]
    assert report_ids(load.warehouse, HEADER) == list(DAYS[3:])
    assert report_ids(load.warehouse, "address") == list(DAYS[3:])


@pytest.mark.parametrize("profile", [RAW, TYPED], ids=["raw", "typed"])
def test_header_is_not_visible_until_segments_are_committed(
    spark, source, target, profile
):
    with stop_before_recording(f"{profile.name}_address"):
        run_load(
            spark,
            source,
            target,
            2024,
            2,
            profile=profile.name,
            tables=TABLES,
            run_id="feb",
        )
    warehouse = Warehouse(spark, target, profile)
    assert (
        warehouse.table(HEADER).unused_folders() and report_ids(warehouse, HEADER) == []
    )
    assert restart_load(spark, target, "feb") == ["address", HEADER]
    assert (
        report_ids(warehouse, HEADER)
        == report_ids(warehouse, "address")
        == list(DAYS[3:5])
    )


def test_empty_month_stays_pending_for_next_backfill(spark, source, target):
    run_load(spark, source, target, 2024, 4, tables=[])
    run_backfill(spark, source, target, "2024-03", "2024-04")
    write_rows(
        f"{source}/april.parquet",
        "raw_reports",
        [delivery("april", REPORT, "2024-04-02")],
    )
    warehouse = run_backfill(spark, f"{source}/", target, "2024-03", "2024-04")
    for name in ("address", HEADER):
        assert report_ids(warehouse, name) == ["2024-03-01", "april"]


def test_raw_header_populates_only_selected_segment_families(spark, source, target):
    load = run_load(
        spark, source, target, 2024, 3, profile="raw", tables=["address", "death"]
    )
    (row,) = load.table(HEADER).collect()
    assert (row.address_nrecords, row.death_nrecords, row.death_flag) == (1, 0, "")
    assert (row.trade_check_nrecords, row.trade_check_flag) == (None, None)


def test_named_tables_stay_in_sync_across_load_restart_and_replace(
    spark, source, target
):
    def read_ids(table_name: str) -> list[str]:
        return sorted(
            row[0]
            for row in spark.newSession().table(f"named.typed_{table_name}").collect()
        )

    request = {"tables": ["address"], "database": "named"}
    with pytest.raises(RequestError, match="no database"):
        run_load(spark, source, target, 2024, 2, **request)
    spark.sql(f"CREATE DATABASE named LOCATION '{target}/catalog'")
    run_load(spark, source, target, 2024, 3, **request)
    with stop_before_recording("typed_header"):
        run_load(spark, source, target, 2024, 2, run_id="feb", **request)
    assert (read_ids("address"), read_ids(HEADER)) == (list(DAYS[3:]), ["2024-03-01"])
    restart_load(spark, target, "feb")
    run_load(spark, source, target, 2024, 3, mode="replace", **request)
    assert read_ids("address") == read_ids(HEADER) == list(DAYS[3:])
    for name in ("address", "death"):
        assert spark.table(f"named.typed_{name}").drop(
            "file_month"
        ).schema == TYPED.schema(name)
