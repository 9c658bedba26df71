"""Tests for interleaved loads, restarts, corrections and replacements."""

from datetime import datetime
from functools import partial

import pytest

from bureaumill.cli import main
from bureaumill.errors import ConflictError
from bureaumill.layouts.profiles import HEADER, QUARANTINE, TYPED, get_profile
from bureaumill.operators.frames import create_lookup_df
from bureaumill.plans.backfill import run_backfill
from bureaumill.plans.changes import append_tables
from bureaumill.plans.compaction import compact_warehouse
from bureaumill.plans.corrections import (
    ReportTable,
    SegmentRefresh,
    apply_corrections,
    apply_deliveries,
)
from bureaumill.plans.load import restart_load, run_load
from bureaumill.plans.repair import repair_tables
from bureaumill.sources.inputs import INPUT_SCHEMAS, read_source
from bureaumill.sources.stored_table import Step
from bureaumill.sources.warehouse import Warehouse
from tests.builders import (
    make_deliveries_df,
    delivery,
    full_header,
    record,
    trade,
    write_rows,
)
from tests.stops import interrupted_by, stop_before_recording


def report(balance: int, reference: str = "OURS") -> str:
    return full_header(reference) + trade(f"${balance}")


DELIVERIES = [
    delivery("kept", report(1)),
    delivery("gone", report(2)),
    delivery("moved", report(3)),
    delivery("fixed", report(4), "2024-03-10"),
    delivery("later", report(5), "2024-03-10"),
]
CHANGES = [
    (1, "delete", *delivery("gone", None, None, None, None)),
    (2, "upsert", *delivery("moved", report(6), "2024-03-20")),
    (3, "upsert", *delivery("fixed", report(7), "2024-03-10")),
]
EXPECTED_REPORTS = [("fixed", 7), ("kept", 1), ("later", 5), ("moved", 6)]


class Jobs:
    """Run each job using only its inputs and persisted state."""

    def __init__(self, spark, source: str, target: str):
        self.spark = spark
        self.source = source
        self.target = target

    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.target, TYPED)

    def load(self, start_month: int = 2, end_month: int = 3, **options) -> None:
        options = {"tables": ["trade_check"]} | options
        run_load(
            self.spark,
            self.source,
            self.target,
            2024,
            start_month,
            2024,
            end_month,
            **options,
        )

    def refresh(self, changes=CHANGES) -> None:
        SegmentRefresh(self.warehouse()).apply(self.corrections(changes))

    def corrections(self, changes):
        return create_lookup_df(
            self.spark, changes, INPUT_SCHEMAS["report_corrections"]
        )

    def use_report_table(self, deliveries=DELIVERIES) -> None:
        table = ReportTable(self.spark, self.target)
        table.take_deliveries(make_deliveries_df(self.spark, deliveries))
        self.source = table.stored.path

    def stored(self) -> list[tuple]:
        """Return (report ID, balance) per trade, asserting the header table has the same IDs."""
        trades = (
            self.warehouse().read("trade_check").select("bus_ptnr", "balance").collect()
        )
        header_ids = [row.id for row in self.warehouse().read(HEADER).collect()]
        assert sorted(header_ids) == sorted(row.bus_ptnr for row in trades)
        return sorted(trades)


@pytest.fixture
def jobs(spark, tmp_path, target) -> Jobs:
    return Jobs(
        spark,
        write_rows(tmp_path / "source.parquet", "raw_reports", DELIVERIES),
        target,
    )


def test_appending_month_after_correction_creates_no_duplicates(jobs):
    jobs.use_report_table()
    jobs.load(2, 2)
    apply_corrections(jobs.warehouse(), jobs.corrections(CHANGES))
    jobs.load(3, 3)
    assert jobs.stored() == EXPECTED_REPORTS


@pytest.mark.parametrize("max_keys", [0, 1000], ids=["bitmap", "broadcast"])
def test_load_of_uncorrected_source_applies_earlier_corrections(
    jobs, monkeypatch, max_keys
):
    monkeypatch.setattr("bureaumill.operators.key_sets.MAX_BROADCAST_ROWS", max_keys)
    jobs.refresh()
    jobs.load()
    assert jobs.stored() == EXPECTED_REPORTS


@pytest.mark.parametrize("merged", [False, True], ids=["files", "report table"])
def test_restart_does_not_restore_deleted_or_superseded_reports(jobs, merged):
    if merged:
        jobs.use_report_table()
    with stop_before_recording("typed_header"):
        jobs.load(run_id="stopped")
    apply_corrections(jobs.warehouse(), jobs.corrections(CHANGES))
    assert restart_load(jobs.spark, jobs.target, "stopped") == [HEADER]
    assert jobs.stored() == EXPECTED_REPORTS


def test_next_load_completes_interrupted_refresh(jobs):
    jobs.load(2, 2)
    jobs.refresh(CHANGES[2:])
    compact_warehouse(jobs.warehouse())
    with stop_before_recording("typed_header"):
        jobs.refresh()
    jobs.load(3, 3)
    assert jobs.stored() == EXPECTED_REPORTS


def test_replacing_month_preserves_corrections(jobs):
    jobs.load()
    jobs.refresh()
    jobs.load(mode="replace")
    assert jobs.stored() == EXPECTED_REPORTS


def test_backfill_and_repair_honour_corrections(jobs):
    job_args = (jobs.spark, jobs.source, jobs.target, "2024-02", "2024-03")
    jobs.load(2, 2)
    jobs.refresh()
    run_backfill(*job_args)
    assert jobs.stored() == EXPECTED_REPORTS
    assert repair_tables(*job_args).filter("n_missing + n_surplus > 0").isEmpty()


def test_streaming_batch_honours_corrections(jobs):
    jobs.refresh()
    batch_df = read_source(jobs.spark, jobs.source)
    append_tables(batch_df, jobs.warehouse(), ["trade_check", HEADER], Step("batch"))
    assert jobs.stored() == EXPECTED_REPORTS


def test_load_conflicts_with_concurrent_refresh_and_can_be_restarted(jobs):
    only_trades = {"header": False}
    jobs.load(3, 3, **only_trades)
    with interrupted_by("typed_trade_check", jobs.refresh), pytest.raises(
        ConflictError
    ):
        jobs.load(2, 2, run_id="slow", **only_trades)
    restart_load(jobs.spark, jobs.target, "slow")
    jobs.load(tables=[])
    assert jobs.stored() == EXPECTED_REPORTS


def test_initial_load_applies_concurrent_refresh(jobs):
    with interrupted_by("typed_trade_check", jobs.refresh):
        jobs.load()
    assert jobs.stored() == EXPECTED_REPORTS


def test_concurrent_replace_of_same_month_rejects_stale_load(jobs, tmp_path):
    new_path = write_rows(
        tmp_path / "newer.parquet", "raw_reports", [delivery("newer", report(9))]
    )
    fast_load = partial(
        Jobs(jobs.spark, new_path, jobs.target).load,
        2,
        2,
        mode="replace",
        run_id="fast",
    )
    jobs.load()
    with interrupted_by("typed_trade_check", fast_load), pytest.raises(
        ConflictError, match="fast"
    ):
        jobs.load(mode="replace", run_id="slow")
    restart_load(jobs.spark, jobs.target, "slow")
    assert jobs.stored() == [("fixed", 4), ("later", 5), ("newer", 9)]


def test_split_option_persists_for_later_loads_and_corrections(jobs):
    def concat_reports(balance: int) -> str:
        return report(balance) + report(99, f"NOT {balance}") + report(balance + 1)

    jobs.use_report_table(
        [
            delivery("a", concat_reports(1)),
            delivery("b", concat_reports(3), "2024-03-01"),
            delivery("c", "FULL"),
        ]
    )
    jobs.load(2, 2, options=["split"])
    jobs.refresh([(1, "upsert", *delivery("a", concat_reports(5)))])
    jobs.load(3, 3)
    assert jobs.stored() == [("a", 5), ("a", 6), ("b", 3), ("b", 4)]
    quarantined = (
        jobs.warehouse()
        .read(QUARANTINE)
        .select("id", "reference_no", "status")
        .collect()
    )
    assert sorted(quarantined) == [
        ("a", "NOT 5", "foreign"),
        ("b", "NOT 3", "foreign"),
        ("c", "", "no_header"),
    ]


def test_upkeep_merges_late_and_redelivered_reports_into_loaded_months(
    jobs, tmp_path, target
):
    def run_upkeep(name: str, deliveries, changes) -> None:
        deliveries_path = write_rows(
            tmp_path / f"{name}.parquet", "raw_reports", deliveries
        )
        changes_path = write_rows(
            tmp_path / f"{name}-changes.parquet", "report_corrections", changes
        )
        main(["upkeep", deliveries_path, changes_path, target])

    jobs.source = f"{target}/reports"
    run_upkeep("first", DELIVERIES, CHANGES[:1])
    jobs.load(2, 2)
    new_deliveries = [
        delivery("late", report(8)),
        delivery("on time", report(9), "2024-03-02"),
        delivery("kept", report(10), "2024-03-02", loaded_at="2024-03-02"),
        delivery("moved", report(11), loaded_at="2024-03-02"),
        delivery("gone", report(12), loaded_at="2024-03-02"),
    ]
    run_upkeep("second", DELIVERIES + new_deliveries, CHANGES)
    jobs.load(3, 3)
    assert dict(jobs.stored()) == dict(EXPECTED_REPORTS) | {
        "late": 8,
        "on time": 9,
        "kept": 10,
    }
    assert len(jobs.stored()) == 6


def test_restart_keeps_report_delivered_before_first_commit(jobs):
    jobs.use_report_table(DELIVERIES[:1])
    with stop_before_recording("typed_trade_check"):
        jobs.load(run_id="stopped")
    apply_deliveries(
        jobs.warehouse(), make_deliveries_df(jobs.spark, [delivery("late", report(8))])
    )
    restart_load(jobs.spark, jobs.target, "stopped")
    assert jobs.stored() == [("kept", 1), ("late", 8)]


def test_refresh_does_not_require_original_load_options(jobs, tmp_path):
    text = (
        report(1) + record("NR", {5: "03/2020", 13: "S"}) + record("LO", {3: "03/2020"})
    )
    rows = [delivery("gone", text), delivery("fixed", text)]
    jobs.source = write_rows(tmp_path / "dated.parquet", "raw_reports", rows)
    options = ["dormant", "year_first"]
    tables = ["non_responsibility", "local_special_service"]
    jobs.load(options=options, tables=tables, header=False)
    corrected = delivery("fixed", text.replace("03/2020", "04/2020"))
    jobs.refresh([CHANGES[0], (2, "upsert", *corrected)])

    warehouse = Warehouse(jobs.spark, jobs.target, get_profile("typed", *options))
    actual = [
        warehouse.read(name).select("bus_ptnr", "date_reported").collect()
        for name in tables
    ]
    assert actual == [[("fixed", "202004")]] * 2


def test_split_merge_and_load_end_to_end(spark, jobs, tmp_path, target):
    deliveries = [
        delivery("a", report(1) + report(2, "THEIRS"), loaded_at="2024-03-02"),
        delivery("a", report(3), loaded_at="2024-03-01"),
    ]
    empty_changes_path = write_rows(
        tmp_path / "changes.parquet", "report_corrections", []
    )
    main(
        [
            "split",
            write_rows(tmp_path / "landed.parquet", "raw_reports", deliveries),
            target,
        ]
    )
    main(["merge", f"{target}/single_reports", empty_changes_path, target])
    main(["load", f"{target}/reports", target, "2024-02", "--tables", "trade_check"])
    assert jobs.stored() == [("a", 1)]
    assert ReportTable(spark, target).stored.read().first().loaded_at == datetime(
        2024, 3, 2
    )
