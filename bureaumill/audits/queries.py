"""Audit queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bureaumill.audits.conversions import audit_conversion_failures
from bureaumill.audits.discovery import propose_layouts
from bureaumill.audits.flags import audit_flag_links
from bureaumill.audits.intake import compute_intake_funnel
from bureaumill.audits.runs import validate_load_requests, audit_load_coverage
from bureaumill.audits.yields import (
    reconcile_segment_counts,
    count_hidden_segments,
    compare_profile_yields,
)
from bureaumill.layouts.profiles import RAW
from bureaumill.operators.parsing import ParsedReports
from bureaumill.operators.verdicts import kept_by
from bureaumill.periods import HISTORY_WINDOW
from bureaumill.sources.inputs import read_deliveries, read_input


def report_intake_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable, empty, truncated, duplicate and late-arriving rows per month."""
    return compute_intake_funnel(read_deliveries(spark, data_dir))


def run_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged load request and count the reports it selects."""
    run_log = read_input(spark, data_dir, "load_runs")
    return validate_load_requests(run_log, read_deliveries(spark, data_dir))


def load_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the history for skipped months, duplicate loads and missed late-arriving reports."""
    run_log = read_input(spark, data_dir, "load_runs")
    return audit_load_coverage(
        run_log, read_deliveries(spark, data_dir), HISTORY_WINDOW
    )


def flag_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count header flags with no matching raw segment row, per family and month."""
    parsed = ParsedReports(read_deliveries(spark, data_dir), RAW, list(RAW.tables))
    return audit_flag_links(
        parsed.numbering.reports_with_flag_lists(), parsed.hits().filter(kept_by(RAW))
    )


def profile_yield_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code, what would be gained and lost by moving from the raw to the typed profile."""
    return compare_profile_yields(read_deliveries(spark, data_dir))


def conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per converted column of the typed profile, the values that were blank or unreadable."""
    return audit_conversion_failures(read_deliveries(spark, data_dir))


def segment_counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the segment counts declared in headers with actual hits, per month and code."""
    return reconcile_segment_counts(read_deliveries(spark, data_dir))


def hidden_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segments missed because a line feed hides their marker, per month and code."""
    return count_hidden_segments(read_deliveries(spark, data_dir))


def unknown_layout_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segment codes that have no layout and infer their fields and types."""
    return propose_layouts(read_deliveries(spark, data_dir))
