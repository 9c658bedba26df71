"""Generate the join keys that link raw segment rows to their header row.

A ``match_flag`` concatenates the segment code, the report id, the report date as ``YYYYMMDD`` and a
sequence number of at least ten digits. The sequence is zero-based and covers all hits of a family,
including rejected ones, sorted by report order, code and position. It is computed as a two-level
prefix sum: across the range partitions of the report order, then across the reports in each range.
"""

from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bureaumill.functions.text import zero_pad
from bureaumill.functions.wide import force_codegen_split
from bureaumill.layouts.tables import SegmentTable
from bureaumill.operators.frames import create_lookup_df
from bureaumill.operators.hits import (
    REPORT_KEYS,
    code_array,
    hit_counts,
    explode_hit_array,
    code_position,
    report_hits,
)
from bureaumill.operators.markers import may_have_hit
from bureaumill.operators.ordering import ORDER_RANGE, assign_order_ranges, range_count
from bureaumill.operators.reports import REPORT_ORDER, TEXT, filter_valid_reports
from bureaumill.operators.ties import (
    COMPACT_ORDER,
    transform_comparable_reports,
    with_row_locations_if_large,
)
from bureaumill.sources.scratch import Materializer, scratch_space

COUNT_DIGITS = 10
FLAG_SEPARATOR = ", "
_DATE_DIGITS = 8


class HitNumbering:
    """Sequence numbers for all hits of the given tables in a set of deliveries.

    The constructor scans each text once, shuffles the result once and persists it with
    ``materialize``. The result includes the report texts if ``with_texts`` is set (for the header
    table) and the hits if ``with_hits`` is set (for segment tables).
    """

    def __init__(
        self,
        deliveries: DataFrame,
        tables: Sequence[SegmentTable],
        materialize: Materializer,
        *,
        with_texts: bool,
        with_hits: bool,
    ):
        self._tables = tuple(tables)
        self._codes = codes = _codes(tables)
        n_rows = deliveries.count()
        self.ranges = range_count(deliveries, n_rows)
        with scratch_space(deliveries.sparkSession) as scratch:
            # Minimize shuffle size: shuffle the texts if they are needed anyway, otherwise the hits.
            if with_texts:
                ranged_df = assign_order_ranges(deliveries, n_rows, scratch)
                reports = filter_valid_reports(ranged_df).repartitionById(
                    self.ranges, ORDER_RANGE
                )
                scanned_df, sort_cols = self._searched(reports, with_hits), REPORT_ORDER
            else:
                ranged_df = assign_order_ranges(
                    with_row_locations_if_large(deliveries, n_rows), n_rows, scratch
                )
                find_hits = partial(self._without_texts, with_hits=with_hits)
                scanned_df = transform_comparable_reports(
                    ranged_df, n_rows, find_hits, scratch.stage
                )
                scanned_df, sort_cols = (
                    scanned_df.repartitionById(self.ranges, ORDER_RANGE),
                    COMPACT_ORDER,
                )
            preceding_window = Window.partitionBy(ORDER_RANGE).orderBy(*sort_cols)
            preceding_window = preceding_window.rowsBetween(
                Window.unboundedPreceding, -1
            )
            in_range_offsets = (
                F.sum(_count_hits(codes, table.codes))
                .over(preceding_window)
                .alias(f"{table.name}_in_range")
                for table in tables
            )
            keep_cols = (REPORT_ORDER if with_texts else REPORT_KEYS) + (
                ("hits",) if with_hits else ()
            )
            materialized_df = materialize(
                scanned_df.select(
                    *keep_cols, ORDER_RANGE, "hit_counts", *in_range_offsets
                )
            )
        self._numbered = _with_code_starts(materialized_df, tables)

    def flagged_hits(self, codes: Sequence[str]) -> DataFrame:
        """Return one row per hit, with its ``match_flag``, for a subset of the tables' codes."""
        keep_cols = (*REPORT_KEYS, "report_key", "code_starts")
        code = F.col("segment_code")
        hits = explode_hit_array(self._numbered, self._codes, keep_cols)
        if len(codes) < len(self._codes):
            hits = hits.filter(code.isin(*codes))
        flag = _build_match_flag(
            code, code_position(code, self._codes) - 1, F.col("order_in_segment") - 1
        )
        return hits.withColumn("match_flag", flag).drop("report_key", "code_starts")

    def reports_with_flag_lists(self) -> DataFrame:
        """Return all reports with ``<family>_nrecords`` and ``<family>_flag`` for each table."""

        def build_code_flags(code: Column, code_index: Column) -> Column:
            repeated_codes = F.array_repeat(code, F.get("hit_counts", code_index))
            return F.transform(
                repeated_codes,
                lambda _, hit_index: _build_match_flag(code, code_index, hit_index),
            )

        columns = {"file_date": force_codegen_split("file_date")}
        for table in self._tables:
            flags_sql = ", ".join(
                f"flags[{self._codes.index(code)}]" for code in table.codes
            )
            columns[f"{table.name}_nrecords"] = _count_hits(self._codes, table.codes)
            columns[f"{table.name}_flag"] = F.expr(
                f"concat_ws('{FLAG_SEPARATOR}', {flags_sql})"
            )
        flagged_df = self._numbered.withColumn(
            "flags", F.transform(code_array(self._codes), build_code_flags)
        )
        return flagged_df.withColumns(columns)

    def _without_texts(self, reports: DataFrame, with_hits: bool) -> DataFrame:
        candidates_df = reports.filter(may_have_hit(F.col(TEXT), self._codes))
        return self._searched(candidates_df, with_hits).drop(TEXT)

    def _searched(self, reports: DataFrame, with_hits: bool) -> DataFrame:
        if not with_hits:
            return reports.select("*", hit_counts(self._codes))
        scanned_df = reports.select("*", report_hits(self._codes))
        return scanned_df.select("*", hit_counts(self._codes, F.col("hits")))


def split_flag_list(flag_list: Column) -> Column:
    """Split a non-empty flag list into an array, ignoring separators inside an id."""
    suffix_pattern = f"[0-9]{{{_DATE_DIGITS + COUNT_DIGITS}}}"
    return F.split(flag_list, f"{FLAG_SEPARATOR}(?<={suffix_pattern}{FLAG_SEPARATOR})")


def _with_code_starts(
    materialized_df: DataFrame, tables: Sequence[SegmentTable]
) -> DataFrame:
    """Add the match flag components: ``report_key`` and each code's first sequence number."""
    code_starts = (
        F.expr(f"{table.name}_before + coalesce({table.name}_in_range, 0)")
        + _count_hits(_codes(tables), table.codes[:n])
        for table in tables
        for n in range(len(table.codes))
    )
    report_key = F.concat(
        "id", F.replace(F.col("file_date").cast("string"), F.lit("-"))
    )
    return materialized_df.join(
        _count_earlier_ranges(materialized_df, tables), ORDER_RANGE, "left"
    ).withColumns({"code_starts": F.array(*code_starts), "report_key": report_key})


def _count_earlier_ranges(
    materialized_df: DataFrame, tables: Sequence[SegmentTable]
) -> DataFrame:
    """Count the hits in all preceding ranges, per range and table.

    The result is a lookup DataFrame whose exact size is known to Spark.
    """
    sums = (
        F.sum(_count_hits(_codes(tables), table.codes)).alias(table.name)
        for table in tables
    )
    totals = sorted(materialized_df.groupBy(ORDER_RANGE).agg(*sums).collect())
    range_ids = (row[ORDER_RANGE] for row in totals)
    offsets = (
        accumulate([row[table.name] for row in totals], initial=0) for table in tables
    )
    columns = [
        f"{ORDER_RANGE} int",
        *(f"{table.name}_before bigint" for table in tables),
    ]
    return create_lookup_df(
        materialized_df.sparkSession, zip(range_ids, *offsets), ", ".join(columns)
    )


def _codes(tables: Sequence[SegmentTable]) -> list[str]:
    return [code for table in tables for code in table.codes]


def _count_hits(counted_codes: Sequence[str], codes: Sequence[str]) -> Column:
    """Sum a report's ``hit_counts`` entries for the given codes."""
    terms = (f"hit_counts[{counted_codes.index(code)}]" for code in codes)
    return F.expr(" + ".join(["0L", *terms]))


def _build_match_flag(code: Column, code_index: Column, hit_index: Column) -> Column:
    """Build a hit's match flag from its zero-based index among the report's hits of that code."""
    sequence_number = F.get("code_starts", code_index) + hit_index
    return F.concat(code, "report_key", zero_pad(sequence_number, COUNT_DIGITS))
