"""Purge the expired reports of inactive customers from the stored raw tables.

Rows are logically deleted from the stored and catalog tables immediately. The library never deletes
earlier jobs' files, so rows are *physically* deleted only once the returned folders are removed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaumill.concurrency import run_in_parallel
from bureaumill.layouts.profiles import HEADER, RAW
from bureaumill.operators.key_sets import KeySet
from bureaumill.operators.match_flags import split_flag_list
from bureaumill.operators.reports import PARTNER
from bureaumill.plans.summaries import match_flag, read_stored_rows
from bureaumill.sources.scratch import ScratchSpace, scratch_space
from bureaumill.sources.stored_table import Step, StoredTable
from bureaumill.sources.warehouse import Warehouse


def purge_reports(
    spark: SparkSession, target: str, applications: DataFrame, cutoff: date
) -> list[str]:
    """Delete headers dated before the cutoff, and their segments, unless the partner is active.

    A partner is active if it has a header or an application on or after the cutoff; an old header
    with a null partner always expires. Segments are matched through the header's flag lists, so
    other rows with the same id and date are retained. Only partitions that lose rows are rewritten.

    Headers are deleted last, so retrying an interrupted purge still finds their segments. Returns
    the folders that no table references any more. They may contain purged rows; delete them while
    no job is writing.
    """
    warehouse = Warehouse(spark, target, RAW)
    step = Step.unique("purge")
    header_table = warehouse.table(HEADER)
    snapshot = header_table.snapshot()
    headers = header_table.read_folders(snapshot.folders)
    cutoff_date = F.lit(str(cutoff)).cast("date")
    is_old = (F.col("file_date") < cutoff_date) & (
        F.col("file_month") <= str(cutoff)[:7]
    )

    with scratch_space(spark) as scratch:
        recent_applications = applications.filter(F.col("applied_on") >= cutoff_date)
        active_df = (
            headers.filter(~is_old)
            .select(PARTNER)
            .union(recent_applications.select(PARTNER))
        )
        old_df = headers.filter(is_old).select(
            PARTNER, "file_month", _match_flags_by_table().alias("lists")
        )
        # Find the inactive partners first to avoid shuffling the flag lists of active ones.
        inactive_keys = KeySet(
            scratch.stage(
                old_df.select(PARTNER).dropna().subtract(active_df.distinct())
            )
        )
        inactive_df = inactive_keys.rows_in(old_df, F.col(PARTNER))
        expired_df = scratch.stage(
            inactive_df.union(old_df.filter(F.isnull(PARTNER))).drop(PARTNER)
        )
        if months := [
            month for (month,) in expired_df.select("file_month").distinct().collect()
        ]:
            _remove_segments(warehouse, expired_df, months, step, scratch)
            replaced_folders = snapshot.folders_of(months)
            stored_df = header_table.read_folders(replaced_folders).filter(
                ~is_old | F.isnotnull(PARTNER)
            )
            retained_df = inactive_keys.without(
                stored_df, F.when(is_old, F.col(PARTNER))
            )
            header_table.record(
                header_table.prepare(retained_df, step, replaced_folders, snapshot)
            )

    unused = run_in_parallel(
        spark, StoredTable.unused_folders, map(warehouse.table, RAW.table_names)
    )
    return [folder for folders in unused for folder in folders]


def _match_flags_by_table() -> Column:
    flag_lists = F.array(*(f"{name}_flag" for name in RAW.tables))
    flags_by_table = F.map_from_arrays(F.lit([*RAW.tables]), flag_lists)
    return F.map_filter(flags_by_table, lambda _, flags: flags != "")


def _remove_segments(
    warehouse: Warehouse,
    expired_df: DataFrame,
    months: list[str],
    step: Step,
    scratch: ScratchSpace,
) -> None:
    flag_lists_df = expired_df.select(F.explode("lists").alias("table_name", "flags"))
    flag = F.explode(split_flag_list(F.col("flags"))).alias("match_flag")
    flags_df = scratch.stage(flag_lists_df.select(flag, "table_name"), "table_name")
    # Flag lists also include rejected hits, so check the tables to find the affected partitions.
    stored_df = read_stored_rows(warehouse, [*RAW.tables], match_flag)
    key = F.concat("table_name", F.lit(" "), "match_flag")
    matched_df = KeySet(flags_df.select(key)).rows_in(
        stored_df.filter(F.col("file_month").isin(months)), key
    )
    affected_df = matched_df.groupBy("table_name").agg(F.collect_set("file_month"))

    def purge_table(name: str, months: list[str]) -> None:
        table = warehouse.table(name)
        snapshot = table.snapshot(months)
        expired_keys = KeySet(
            flags_df.filter(F.col("table_name") == name).select("match_flag")
        )
        retained_df = expired_keys.without(
            table.read_folders(snapshot.folders), F.col("match_flag")
        )
        table.rewrite(snapshot, retained_df, step)

    run_in_parallel(
        warehouse.spark, lambda row: purge_table(*row), affected_df.collect()
    )
