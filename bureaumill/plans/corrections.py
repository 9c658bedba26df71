"""Apply upserts and deletes to the report table and the typed tables.

For each report id, the highest change_id takes precedence regardless of arrival order. Both jobs
track the last change applied to each id, including deletes, so replayed and out-of-order changes
are safe. Only month partitions that contain or receive a changed report are rewritten.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bureaumill.errors import RequestError
from bureaumill.functions.months import file_month
from bureaumill.operators.frames import (
    rebalance_for_write,
    broadcast_if_small,
    row_digest,
)
from bureaumill.operators.key_sets import KeySet
from bureaumill.operators.reports import REPORT_ORDER
from bureaumill.operators.ties import flag_possible_duplicates
from bureaumill.plans.changes import (
    CHANGE_FIELDS,
    ChangeLog,
    filter_unapplied_changes,
    upsert_by_id,
)
from bureaumill.plans.progress import get_pinned_months
from bureaumill.sources.inputs import DELIVERY_COLUMNS, INPUT_SCHEMAS, LANDED_SCHEMA
from bureaumill.sources.scratch import scratch_space
from bureaumill.sources.stored_table import Step, StoredTable
from bureaumill.sources.warehouse import Warehouse

UPSERT = "upsert"
DELETE = "delete"

_LANDED_COLUMNS = tuple(LANDED_SCHEMA.names)


def get_latest_changes(corrections: DataFrame) -> DataFrame:
    """Return the latest upsert or delete per id: delivery columns, change_id and ``deleted``."""
    is_delete = F.col("change_type") == DELETE
    value_cols = (
        F.when(~is_delete, F.col(name)).alias(name) for name in DELIVERY_COLUMNS[1:]
    )
    change = F.struct(*value_cols, "change_id", is_delete.alias("deleted"))
    grouped = corrections.filter(_is_valid_change_type()).groupBy("id")
    return grouped.agg(F.max_by(change, "change_id").alias("change")).select(
        "id", "change.*"
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per id by ``loaded_at``; ties go to the last in report order."""
    flagged_df = flag_possible_duplicates(deliveries, ["id"])
    latest = F.max(F.struct("loaded_at", *REPORT_ORDER)).alias("last")
    # Most ids are unique, so their rows can skip the shuffle.
    deduped_df = (
        flagged_df.filter("may_repeat").groupBy("id").agg(latest).select("last.*")
    )
    unique_df = flagged_df.filter(~F.col("may_repeat"))
    return unique_df.select(*_LANDED_COLUMNS).unionByName(
        deduped_df.select(*_LANDED_COLUMNS)
    )


class ReportTable:
    """The current row for each report id, stored under ``<target>/reports``.

    Deleted ids are kept as tombstones with no date or text, so an older, late-arriving upsert
    cannot restore them. The table's path can be used as the source of a load.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.stored = StoredTable(
            spark, f"{target}/reports", StructType([*LANDED_SCHEMA, *CHANGE_FIELDS])
        )
        self.unknown_changes = StoredTable(
            spark,
            f"{target}/unknown_changes",
            StructType.fromDDL(INPUT_SCHEMAS["report_corrections"]),
        )

    def take_deliveries(
        self,
        deliveries: DataFrame,
        before_upsert: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Upsert the latest delivery for each id, unless the id has been corrected or deleted.

        Deliveries may be replayed or arrive out of order. Only upsert candidates are shuffled.
        ``before_upsert`` is called with the rows about to be written, unless the table is empty.
        """
        step = Step.unique("deliveries")
        snapshot = self.stored.snapshot()
        deliveries = deliveries.select(*_LANDED_COLUMNS)
        if not snapshot.folders:
            initial_df = _with_default_change_columns(get_latest_deliveries(deliveries))
            self.stored.rewrite(
                snapshot, rebalance_for_write(initial_df, "file_month"), step
            )
            return
        with scratch_space(self.spark) as scratch:
            existing_df = self.stored.read_folders(snapshot.folders)
            candidate_ids = KeySet(
                scratch.stage(_find_upsert_candidate_ids(deliveries, existing_df))
            )
            combined_df = deliveries.unionByName(existing_df.select(*_LANDED_COLUMNS))
            latest_df = get_latest_deliveries(
                scratch.stage(candidate_ids.rows_in(combined_df, F.col("id")))
            )
            matched_df = candidate_ids.rows_in(existing_df, F.col("id")).select(
                *_LANDED_COLUMNS
            )
            upserts = _with_default_change_columns(
                scratch.stage(latest_df.subtract(matched_df))
            )
            if before_upsert:
                before_upsert(upserts)
            upsert_by_id(self.stored, snapshot, upserts, step)

    def apply(self, corrections: DataFrame) -> None:
        """Apply upserts and deletes. Other change types are quarantined in ``unknown_changes``."""
        step = Step.unique("corrections")
        snapshot = self.stored.snapshot()
        self._set_aside(corrections, step)
        with scratch_space(self.spark) as scratch:
            existing_df = self.stored.read_folders(snapshot.folders)
            changes = scratch.stage(
                filter_unapplied_changes(get_latest_changes(corrections), existing_df)
            )
            null_loaded_at = F.lit(None).cast("timestamp_ntz").alias("loaded_at")
            upserts = changes.select("*", null_loaded_at, file_month())
            upsert_by_id(
                self.stored, snapshot, upserts.select(*self.stored.schema.names), step
            )

    def current(self) -> DataFrame:
        """Return non-deleted rows, with the change_id of the upsert that produced each, if any."""
        return (
            self.stored.read()
            .filter(~F.col("deleted"))
            .select(*DELIVERY_COLUMNS, "change_id")
        )

    def _set_aside(self, corrections: DataFrame, step: Step) -> None:
        unknown_df = corrections.filter(~_is_valid_change_type()).dropDuplicates(
            ["change_id"]
        )
        new_df = unknown_df.join(self.unknown_changes.read(), "change_id", "left_anti")
        self.unknown_changes.append(
            rebalance_for_write(new_df.select("*", file_month()), "file_month"), step
        )


class SegmentRefresh:
    """Incrementally applies corrections to the stored typed tables.

    Raw tables can't be refreshed this way because their match flags number hits across a whole run.
    """

    def __init__(self, warehouse: Warehouse):
        if warehouse.profile.keyed:
            raise RequestError(
                "raw tables can't be corrected by report; reload their months"
            )
        self.warehouse = warehouse
        self.log = ChangeLog(warehouse)

    def apply(self, corrections: DataFrame) -> None:
        """Delete all rows of each changed report and insert those parsed from its corrected text.

        Changes are logged first. If a table misses them because this job is interrupted or the
        table is not loaded yet, the next job that writes applies them.
        """
        self.log.add(get_latest_changes(corrections))
        self.log.catch_up()

    def with_change_id(self, df: DataFrame) -> DataFrame:
        """Add the change_id of each report's upsert, if any, by joining on ``report_id``."""
        changes = self.log.table.read().select(
            F.col("id").alias("report_id"), "change_id"
        )
        return df.join(broadcast_if_small(changes), "report_id", "left")


def apply_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Merge deliveries into a target's report table and propagate those that loads would miss.

    These are reports that arrive after a load of their month has started, and reports that
    supersede an earlier delivery of their id. The typed tables must be loaded from the report table.
    """
    change_log = SegmentRefresh(warehouse).log
    reports = ReportTable(warehouse.spark, warehouse.target)
    tables = map(warehouse.table, warehouse.profile.table_names)
    loaded_months = {
        month
        for table in tables
        for entry in table.entries()
        for month in entry.step.months
    }
    loaded_months |= get_pinned_months(
        warehouse.spark, warehouse.target, warehouse.profile.name
    )

    def log_late_arrivals(upserts: DataFrame) -> None:
        is_late = F.col("file_month").isin(*loaded_months)
        superseding_df = upserts.filter(~is_late).join(
            reports.stored.read(), "id", "semi"
        )
        change_log.add(
            upserts.filter(is_late).unionByName(superseding_df).drop("file_month")
        )

    reports.take_deliveries(deliveries, log_late_arrivals)
    change_log.catch_up()


def apply_corrections(warehouse: Warehouse, corrections: DataFrame) -> None:
    """Apply corrections to both the report table and the typed tables of a target."""
    refresh = SegmentRefresh(warehouse)
    ReportTable(warehouse.spark, warehouse.target).apply(corrections)
    refresh.apply(corrections)


def _is_valid_change_type() -> Column:
    return F.coalesce(F.col("change_type").isin(UPSERT, DELETE), F.lit(False))


def _with_default_change_columns(deliveries: DataFrame) -> DataFrame:
    default_cols = (
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(False).alias("deleted"),
    )
    return deliveries.select(*_LANDED_COLUMNS, *default_cols, file_month())


def _find_upsert_candidate_ids(
    deliveries: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return ids with a delivery that is not already stored, stale or superseded by a change."""
    digest = row_digest(deliveries).alias("digest")
    new_df = deliveries.select("id", "loaded_at", digest).alias("new")
    old_df = existing_df.select("id", "loaded_at", digest, "change_id").alias("old")
    is_stale_or_duplicate = F.expr(
        "new.id = old.id AND (old.change_id IS NOT NULL"
        " OR new.loaded_at < old.loaded_at OR new.digest = old.digest)"
    )
    return (
        new_df.join(old_df, is_stale_or_duplicate, "left_anti").select("id").distinct()
    )
