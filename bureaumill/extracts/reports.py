"""Report extracts that are not tied to a single profile table."""

from pyspark.sql import DataFrame, SparkSession

from bureaumill.extracts.raw import raw_address
from bureaumill.operators.hits import explode_hit_counts, hit_counts
from bureaumill.operators.joins import join_header
from bureaumill.operators.overlap import select_non_overlapping_hits
from bureaumill.operators.reports import body, filter_valid_reports
from bureaumill.operators.window import MonthWindow
from bureaumill.periods import HISTORY_WINDOW, MONTHLY_WINDOW
from bureaumill.sources.inputs import read_deliveries

_REPORT_KEYS = ("id", "file_name", "file_date", "business_partner_id")


def scan_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and body of each valid report in the monthly load window."""
    return _extract_report_bodies(read_deliveries(spark, data_dir), MONTHLY_WINDOW)


def scan_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and body of each valid report in the full history window."""
    return _extract_report_bodies(read_deliveries(spark, data_dir), HISTORY_WINDOW)


def marker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-zero hit counts per report and code, before any rules are applied."""
    report_counts = filter_valid_reports(read_deliveries(spark, data_dir)).select(
        "id", "file_date", hit_counts()
    )
    return explode_hit_counts(report_counts)


def overlap_free_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each report into non-overlapping segments."""
    return select_non_overlapping_hits(
        filter_valid_reports(read_deliveries(spark, data_dir))
    )


def header_address_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join reports to their raw addresses; a report with no address appears once."""
    # The join only needs the header's key columns, which the reports already have.
    headers = filter_valid_reports(read_deliveries(spark, data_dir))
    return join_header(headers, raw_address(spark, data_dir))


def _extract_report_bodies(deliveries: DataFrame, window: MonthWindow) -> DataFrame:
    return filter_valid_reports(window.select(deliveries)).select(
        *_REPORT_KEYS, body().alias("mfile")
    )
