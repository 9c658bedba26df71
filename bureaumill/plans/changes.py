"""Keep the typed tables consistent with corrections, regardless of job order.

A target's *change log* holds the latest upsert or delete for every corrected report, and may hold
late-arriving deliveries that missed their load. Changes are logged in numbered batches, and each
table records the last batch applied to it as its *version*. Every job that writes a typed table
follows two rules:

- It first applies the table's pending batches. The table therefore contains each corrected report
  as of its version exactly once across all months, and no deleted reports.
- It excludes logged reports from its own source, however old or new that source is.

If the table's version advances while the job is writing, the job's commit is rejected.
"""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from bureaumill.functions.months import file_month
from bureaumill.operators.frames import rebalance_for_write
from bureaumill.operators.key_sets import KeySet
from bureaumill.operators.window import MonthWindow
from bureaumill.plans.build import Prepare, build_tables
from bureaumill.plans.summaries import report_id, read_stored_rows
from bureaumill.sources.inputs import DELIVERY_COLUMNS, DELIVERY_SCHEMA
from bureaumill.sources.scratch import scratch_space
from bureaumill.sources.stored_table import Entry, Snapshot, Step, StoredTable
from bureaumill.sources.warehouse import Warehouse

CHANGE_FIELDS = (
    StructField("change_id", LongType()),
    StructField("deleted", BooleanType()),
)

_LOG_SCHEMA = StructType(
    [*DELIVERY_SCHEMA, *CHANGE_FIELDS, StructField("batch", LongType())]
)


class ChangeLog:
    """The latest change for each report id, stored under ``<target>/report_changes``."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = StoredTable(
            warehouse.spark, f"{warehouse.target}/report_changes", _LOG_SCHEMA
        )

    def add(self, changes: DataFrame) -> None:
        """Upsert the changes that are newer than those already logged. Expects one row per id."""
        snapshot = self.table.snapshot()
        batch_id = snapshot.version + 1
        new_changes = filter_unapplied_changes(
            changes, self.table.read_folders(snapshot.folders)
        )
        df = new_changes.select(
            "*", F.lit(batch_id).cast("bigint").alias("batch"), file_month()
        )
        with scratch_space(self.warehouse.spark) as scratch:
            df = scratch.stage(df.select(*self.table.schema.names))
            upsert_by_id(self.table, snapshot, df, Step.unique("changes"), batch_id)

    def catch_up(self, table_names: Collection[str] = ()) -> Snapshot:
        """Apply pending batches to all loaded and named tables, and return the log snapshot."""
        log_snapshot = self.table.snapshot()
        if not log_snapshot.version:
            return log_snapshot
        warehouse = self.warehouse.with_every_loaded_table()
        names_to_sync = {*table_names, *warehouse.loaded_table_names()}
        tables = (
            name for name in warehouse.profile.table_names if name in names_to_sync
        )
        snapshots = ((name, warehouse.table(name).snapshot()) for name in tables)
        if stale := {
            name: snap
            for name, snap in snapshots
            if snap.version < log_snapshot.version
        }:
            min_version = min(snap.version for snap in stale.values())
            pending = self.table.read_folders(log_snapshot.folders).filter(
                F.col("batch") > min_version
            )
            with scratch_space(warehouse.spark) as scratch:
                changes = scratch.stage(pending.select(*DELIVERY_COLUMNS))
                _apply_changes(changes, warehouse, stale, log_snapshot.version)
        return log_snapshot


def build_corrected_tables(
    deliveries: DataFrame,
    warehouse: Warehouse,
    table_names: Sequence[str],
    prepare: Prepare,
    *,
    replacing: MonthWindow | None = None,
    listed: Sequence[str] = (),
    mixed_months: bool = True,
) -> None:
    """Run :func:`build_tables` under this module's change log rules. Raw tables skip corrections.

    When overwriting the months in ``replacing``, their corrected reports are read from the log.
    """
    options = {"listed": listed, "mixed_months": mixed_months}
    if warehouse.profile.keyed or not table_names:
        build_tables(deliveries, warehouse, table_names, prepare, **options)
        return
    change_log = ChangeLog(warehouse)
    log_snapshot = change_log.catch_up(table_names)

    def prepare_with_version(name: str, df: DataFrame) -> Entry | None:
        entry = prepare(name, df)
        return entry and replace(entry, version=log_snapshot.version)

    with scratch_space(warehouse.spark) as scratch:
        if log_snapshot.version:
            changes = change_log.table.read_folders(log_snapshot.folders)
            # The log grows without bound, but few of its ids appear in any one load.
            superseded_ids = scratch.stage(
                changes.select("id").join(deliveries, "id", "semi")
            )
            deliveries = deliveries.select(*DELIVERY_COLUMNS)
            deliveries = KeySet(superseded_ids).without(deliveries, F.col("id"))
            if replacing:
                deliveries = deliveries.union(
                    replacing.select(changes).select(*DELIVERY_COLUMNS)
                )
        build_tables(
            deliveries, warehouse, table_names, prepare_with_version, **options
        )
    # A concurrent refresh would have skipped any tables that had not been started yet.
    change_log.catch_up(table_names)


def append_tables(
    deliveries: DataFrame, warehouse: Warehouse, table_names: Sequence[str], step: Step
) -> None:
    """Append the deliveries to each named table that has not already committed the step."""
    pending_tables = [
        name for name in table_names if not warehouse.table(name).is_finished(step)
    ]

    def prepare(name: str, df: DataFrame) -> Entry:
        return warehouse.table(name).prepare(df, step)

    build_corrected_tables(
        deliveries, warehouse, pending_tables, prepare, listed=table_names
    )


def filter_unapplied_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Drop changes whose id already has the same or a newer change applied.

    Deliveries have no change_id. They supersede other deliveries, but never an upsert or delete.
    """
    seen = applied.select(
        F.col("id").alias("seen_id"), F.col("change_id").alias("seen_change")
    )
    is_stale = F.isnull("change_id") | (F.col("change_id") <= F.col("seen_change"))
    return changes.join(
        seen.dropna(), (F.col("id") == F.col("seen_id")) & is_stale, "left_anti"
    )


def upsert_by_id(
    table: StoredTable,
    snapshot: Snapshot,
    df: DataFrame,
    step: Step,
    version: int | None = None,
) -> None:
    """Upsert already staged rows by id, provided the table is unchanged since ``snapshot``."""
    ids = KeySet(df.select("id"))
    if not ids.count:
        return
    matched_df = ids.rows_in(table.read_folders(snapshot.folders), F.col("id"))
    months = [
        month for (month,) in matched_df.select("file_month").distinct().collect()
    ]
    entry = _prepare_partition_rewrite(
        table, snapshot, ids, months, rebalance_for_write(df, "file_month"), step
    )
    table.record(replace(entry, version=version))


def _apply_changes(
    changes: DataFrame,
    warehouse: Warehouse,
    snapshots: dict[str, Snapshot],
    version: int,
) -> None:
    """Delete all rows of each changed report and insert those parsed from its corrected text."""
    step = Step.unique("corrections")
    ids = KeySet(changes.select("id"))
    matched_df = ids.rows_in(
        read_stored_rows(warehouse, [*snapshots], report_id), F.col("report_id")
    )
    months_by_table = dict(
        matched_df.groupBy("table_name").agg(F.collect_set("file_month")).collect()
    )

    def prepare(name: str, corrected_df: DataFrame) -> Entry:
        table = warehouse.table(name)
        entry = _prepare_partition_rewrite(
            table,
            snapshots[name],
            ids,
            months_by_table.get(name, []),
            corrected_df,
            step,
        )
        return replace(entry, version=version)

    build_tables(changes, warehouse, [*snapshots], prepare)


def _prepare_partition_rewrite(
    table: StoredTable,
    snapshot: Snapshot,
    ids: KeySet,
    months: Collection[str],
    new_df: DataFrame,
    step: Step,
) -> Entry:
    """Prepare a rewrite that drops ``ids`` from the given months and adds new rows to any month."""
    replaced_folders = snapshot.folders_of(months)
    existing_df = table.read_folders(replaced_folders)
    merged_df = ids.without(existing_df, report_id(existing_df)).unionByName(new_df)
    return table.prepare(merged_df, step, replaced_folders, snapshot)
