"""Reconcile the stored typed tables with the source and repair the months that differ."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaumill.functions.wide import force_codegen_split
from bureaumill.layouts.profiles import get_profile
from bureaumill.operators.frames import (
    rebalance_for_write,
    flat_row_digest,
    create_lookup_df,
)
from bureaumill.operators.window import MonthWindow
from bureaumill.plans.changes import build_corrected_tables
from bureaumill.plans.summaries import fill_missing_tables
from bureaumill.sources.file_dates import read_months
from bureaumill.sources.stored_table import Entry, Step
from bureaumill.sources.warehouse import Warehouse

_DIFF_SCHEMA = "table_name string, file_month string, n_before bigint, n_missing bigint, n_surplus bigint"


def repair_tables(
    spark: SparkSession,
    source: str,
    target: str,
    first_month: str,
    last_month: str,
    *,
    options: Sequence[str] = (),
    database: str | None = None,
) -> DataFrame:
    """Make the typed tables match the source exactly for a range of months.

    This repairs months that were skipped, appended twice, or loaded before late reports arrived.
    Rows are compared by content, counting duplicates; partitions that match are not rewritten.
    The source is authoritative for all reports that no refresh has corrected or deleted.

    Returns the pre-repair counts of stored, missing and surplus rows per table and month.
    """
    window = MonthWindow.parse(first_month, last_month)
    warehouse = Warehouse(spark, target, get_profile("typed", *options), database)
    run_id = Step.unique("repair").run_id
    diff_rows = []

    def reconcile(name: str, expected_df: DataFrame) -> Entry | None:
        table = warehouse.table(name)
        snapshot = table.snapshot(window.months)
        diffs = _diff_by_month(
            table.read_folders(snapshot.folders), expected_df
        ).collect()
        diff_rows.extend((name, *row) for row in diffs)
        if mismatched := sorted(
            row.file_month for row in diffs if row.n_missing or row.n_surplus
        ):
            df = rebalance_for_write(
                expected_df.filter(F.col("file_month").isin(mismatched)), "file_month"
            )
            step = Step(run_id, mismatched, settled=mismatched)
            return table.prepare(df, step, snapshot.folders_of(mismatched), snapshot)
        return None

    names = warehouse.profile.table_names
    deliveries = window.select(read_months(spark, source, target, window.months))
    # Only mismatched months are written, so only their rows are clustered by month.
    build_corrected_tables(
        deliveries, warehouse, names, reconcile, replacing=window, mixed_months=False
    )
    diff_df = create_lookup_df(spark, diff_rows, _DIFF_SCHEMA)
    return fill_missing_tables(diff_df, names, window.months).select(diff_df.columns)


def _diff_by_month(actual_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Count stored, missing and surplus rows per month, shuffling only a digest of each row."""
    month = force_codegen_split("file_month").alias("file_month")
    digest = flat_row_digest(actual_df).alias("digest")
    actual_df, expected_df = (
        df.select(month, digest, F.lit(sign).alias("sign"))
        for df, sign in ((actual_df, 1), (expected_df, -1))
    )
    return (
        actual_df.union(expected_df)
        .groupBy("file_month", "digest")
        .agg(
            F.count_if(F.col("sign") > 0).alias("stored"), F.sum("sign").alias("excess")
        )
        .groupBy("file_month")
        .agg(
            F.sum("stored").alias("n_before"),
            F.sum(F.greatest(-F.col("excess"), F.lit(0))).alias("n_missing"),
            F.sum(F.greatest("excess", F.lit(0))).alias("n_surplus"),
        )
    )
