"""Tests for applying corrections to the report table and the typed tables."""

from datetime import date

import pytest

from bureaumill.layouts.profiles import HEADER, RAW
from bureaumill.operators.frames import create_lookup_df
from bureaumill.plans.corrections import ReportTable, SegmentRefresh
from bureaumill.plans.load import run_load
from bureaumill.sources.inputs import INPUT_SCHEMAS
from bureaumill.sources.warehouse import Warehouse
from tests.builders import make_deliveries_df, delivery, header, trade, write_rows
from tests.compare import row_multiset
from tests.stops import list_files, stop_before_recording


def report(balance: int) -> str:
    return header() + trade(balance=f"${balance}")


DELIVERIES = [
    delivery("kept", report(1), "2023-06-01"),
    delivery("moved", report(2), "2024-01-10"),
    delivery("gone", report(3), "2024-02-10"),
    delivery("resent", report(4), "2024-02-10", loaded_at="2024-03-01"),
    delivery("resent", report(5), "2024-02-11"),
]
CHANGES = [
    (1, "upsert", *delivery("gone", report(6))),
    (2, "upsert", *delivery("moved", report(7), "2024-04-10")),
    (3, "delete", *delivery("gone", None, None, None, None)),
    (4, "upsert", *delivery("moved", report(8), "2024-03-10")),
    (5, "hold", *delivery("kept", report(9))),
    (6, "upsert", *delivery("new", report(10), partner=None)),
    (7, "delete", *delivery("never seen", None, None, None, None)),
]
BATCHINGS = {
    "at once": [CHANGES + CHANGES],
    "in order": [CHANGES[:2], CHANGES[2:]],
    "newest first and again": [CHANGES[2:], CHANGES[:2], CHANGES],
}


def corrections(spark, changes):
    return create_lookup_df(spark, changes, INPUT_SCHEMAS["report_corrections"])


@pytest.fixture
def refresh(spark, target, tmp_path) -> SegmentRefresh:
    source = write_rows(tmp_path / "source.parquet", "raw_reports", DELIVERIES)
    load = run_load(spark, source, target, 2023, 1, 2024, 12, tables=["trade_check"])
    return SegmentRefresh(load.warehouse)


def assert_refreshed(warehouse: Warehouse) -> None:
    trades_df = warehouse.table("trade_check").read()
    assert sorted(
        row_multiset(trades_df.select("balance", "bus_ptnr", "file_month")).elements()
    ) == [
        (1, "kept", "2023-06"),
        (4, "resent", "2024-02"),
        (5, "resent", "2024-02"),
        (8, "moved", "2024-03"),
        (10, "new", "2024-02"),
    ]
    assert row_multiset(warehouse.table(HEADER).read().select("id")) == row_multiset(
        trades_df.select("bus_ptnr")
    )


@pytest.mark.parametrize("batches", BATCHINGS.values(), ids=BATCHINGS)
def test_merge_result_is_independent_of_batching(spark, target, batches):
    ReportTable(spark, target).take_deliveries(make_deliveries_df(spark, DELIVERIES))
    for changes in batches:
        ReportTable(spark, target).apply(corrections(spark, changes))
    table = ReportTable(spark, target)
    current_df = table.current().select(
        "id", "file_date", "file_raw_content", "change_id"
    )
    assert sorted(row_multiset(current_df).elements()) == [
        ("kept", date(2023, 6, 1), report(1), None),
        ("moved", date(2024, 3, 10), report(8), 4),
        ("new", date(2024, 2, 10), report(10), 6),
        ("resent", date(2024, 2, 10), report(4), None),
    ]
    assert [row.change_id for row in table.unknown_changes.read().collect()] == [5]


def test_merged_table_can_be_used_as_load_source(spark, target):
    table = ReportTable(spark, target)
    table.take_deliveries(make_deliveries_df(spark, DELIVERIES))
    table.apply(corrections(spark, CHANGES))
    load = run_load(
        spark, table.stored.path, target, 2024, 1, 2024, 12, tables=["trade_check"]
    )
    assert sorted(row.balance for row in load.table("trade_check").collect()) == [
        4,
        8,
        10,
    ]


def test_incremental_merge_upserts_deliveries_without_reverting_corrections(
    spark, target
):
    table = ReportTable(spark, target)
    table.take_deliveries(make_deliveries_df(spark, DELIVERIES))
    table.apply(corrections(spark, CHANGES))
    incoming_rows = [
        *DELIVERIES,
        *[delivery("fresh", report(11), "2024-05-01")] * 2,
        delivery("kept", report(12), "2024-05-01", loaded_at="2024-06-01"),
        delivery("resent", report(13), loaded_at="2024-01-01"),
        delivery("gone", report(14), loaded_at="2024-06-01"),
        delivery("moved", report(15), loaded_at="2024-06-01"),
    ]
    table.take_deliveries(make_deliveries_df(spark, incoming_rows))
    assert row_multiset(table.current().select("id", "file_raw_content")) == {
        (report_id, report(balance)): 1
        for report_id, balance in dict(
            fresh=11, kept=12, resent=4, moved=8, new=10
        ).items()
    }

    merged_files = list_files(target)
    table.take_deliveries(make_deliveries_df(spark, incoming_rows))
    assert list_files(target) == merged_files


def test_refresh_rewrites_only_affected_partitions_and_ignores_stale_changes(
    spark, refresh, target
):
    trades_table = refresh.warehouse.table("trade_check")
    unaffected_dirs = trades_table.folders(["2023-06"])
    refresh.apply(corrections(spark, CHANGES[2:]))
    assert_refreshed(refresh.warehouse)
    assert trades_table.folders(["2023-06"]) == unaffected_dirs

    refreshed_files = list_files(target)
    refresh.apply(corrections(spark, CHANGES[:2]))
    refresh.apply(corrections(spark, CHANGES))
    assert list_files(target) == refreshed_files


def test_refresh_gives_same_result_above_broadcast_threshold(
    spark, refresh, monkeypatch
):
    monkeypatch.setattr("bureaumill.operators.key_sets.MAX_BROADCAST_ROWS", 0)
    refresh.apply(corrections(spark, CHANGES))
    assert_refreshed(refresh.warehouse)


def test_interrupted_refresh_completes_on_retry(spark, refresh):
    with stop_before_recording("typed_header"):
        refresh.apply(corrections(spark, CHANGES))
    refresh.apply(corrections(spark, CHANGES))
    assert_refreshed(refresh.warehouse)


def test_refresh_rejects_raw_profile(spark, target):
    with pytest.raises(ValueError):
        SegmentRefresh(Warehouse(spark, target, RAW))
