"""Build and write multiple tables from a single segment search over the reports.

Hits for all codes are staged on shared storage, partitioned by family, so each table is built by a
shuffle-free job that reads only its own hits. Tables are partitioned by month. If source partitions
mix months, rows are first shuffled by month to avoid small files; adaptive query execution splits
skewed months. A typed load of a single month needs no shuffle unless its tables are bucketed.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bureaumill.concurrency import run_in_parallel
from bureaumill.functions.months import file_month
from bureaumill.layouts.profiles import HEADER, QUARANTINE, Profile
from bureaumill.layouts.tables import SegmentTable
from bureaumill.operators.frames import rebalance_for_write
from bureaumill.operators.hits import segment_property
from bureaumill.operators.parsing import ParsedReports
from bureaumill.operators.segments import build_segment_rows
from bureaumill.sources.scratch import scratch_space
from bureaumill.sources.stored_table import Entry
from bureaumill.sources.warehouse import Warehouse

# Writes a named table's rows and returns the manifest entry to commit, or None if nothing changes.
Prepare = Callable[[str, DataFrame], Entry | None]


def build_tables(
    deliveries: DataFrame,
    warehouse: Warehouse,
    table_names: Sequence[str],
    prepare: Prepare,
    *,
    listed: Sequence[str] = (),
    mixed_months: bool = True,
) -> None:
    """Parse the deliveries, add ``file_month`` and write each named table using ``prepare``.

    Tables are written in parallel. The header is committed last, so any reader that sees a report's
    header also sees its segments. A raw header lists the families in both ``table_names`` and
    ``listed``.
    """
    if not table_names:
        return
    spark = deliveries.sparkSession
    profile = warehouse.profile
    # Bucketed writes already cluster rows by month.
    mixed_months = mixed_months and not warehouse.buckets

    def partition_by_month(df: DataFrame, *leading_cols: str) -> DataFrame:
        df = df.select("*", file_month())
        return (
            rebalance_for_write(df, *leading_cols, "file_month") if mixed_months else df
        )

    def write_table(name: str, df: DataFrame) -> None:
        if entry := prepare(name, df):
            warehouse.table(name).record(entry)

    def write_segments() -> None:
        if len(parsed.families) == 1:
            write_table(
                parsed.families[0], partition_by_month(parsed.table(parsed.families[0]))
            )
        elif parsed.families:
            code = F.col("segment_code")
            family = segment_property(code, "family", profile.codes(), profile.segments)
            hits = partition_by_month(
                parsed.hits().withColumn("family", family), "family"
            )
            staged_hits = scratch.stage(hits.drop("file_month"), "family").select(
                "*", file_month()
            )
            if profile.keyed:
                # Sort now, or the writer sorts the parsed rows, which use far more memory.
                staged_hits = staged_hits.sortWithinPartitions("file_month")
            tables = [profile.tables[name] for name in parsed.families]
            run_in_parallel(
                spark,
                lambda table: write_table(
                    table.name, _select_table_rows(staged_hits, table)
                ),
                tables,
            )

    def write_quarantine() -> None:
        if QUARANTINE in table_names:
            write_table(QUARANTINE, partition_by_month(parsed.table(QUARANTINE)))

    def prepare_header() -> Entry | None:
        if HEADER not in table_names:
            return None
        if not parsed.numbering:
            return prepare(HEADER, partition_by_month(parsed.table(HEADER)))
        # Avoid a second shuffle of the report text. Whole ranges are large enough to fill files.
        header_df = parsed.table(HEADER).coalesce(parsed.numbering.ranges)
        return prepare(HEADER, header_df.select("*", file_month()))

    with scratch_space(spark, warehouse.text_compression) as scratch:
        parsed = ParsedReports(deliveries, profile, table_names, listed, scratch.stage)
        jobs = [write_segments, write_quarantine, prepare_header]
        *_, header_entry = run_in_parallel(spark, operator.call, jobs)
    if header_entry:
        warehouse.table(HEADER).record(header_entry)


def are_months_mixed(
    source_df: DataFrame, profile: Profile, months: Sequence[str]
) -> bool:
    """Return whether a task would span several months. Numbering raw hits always mixes months."""
    return len(months) > 1 and (profile.keyed or "file_month" not in source_df.columns)


def _select_table_rows(staged_hits: DataFrame, table: SegmentTable) -> DataFrame:
    matches_table = (F.col("family") == table.family) & F.col("segment_code").isin(
        *table.codes
    )
    return build_segment_rows(staged_hits.filter(matches_table), table, "file_month")
