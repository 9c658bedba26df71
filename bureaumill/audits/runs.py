"""Audits of the load run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bureaumill.functions.months import file_month
from bureaumill.layouts.profiles import RAW, TYPED
from bureaumill.operators.frames import create_lookup_df
from bureaumill.operators.reports import filter_valid_reports
from bureaumill.operators.window import MonthWindow
from bureaumill.plans.run_log import (
    OK,
    validate_runs,
    filter_writable_runs,
    window_months,
)

_COVERAGE_KEY = ("profile_name", "table_name", "file_month")


def validate_load_requests(load_runs: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each run's status and, if valid, its window and counts of reports and unknown tables.

    Windows are whole months, so the range join becomes an equi-join on monthly counts.
    """
    monthly_counts = (
        filter_valid_reports(deliveries)
        .groupBy(F.trunc("file_date", "month").alias("month"))
        .count()
    )
    n_unknown = F.array_size(F.array_except("need_pushed", "known_tables")).cast(
        "bigint"
    )
    run_cols = ("run_id", "status", "first_day", "last_day")
    run_months = validate_runs(load_runs).select(
        *run_cols,
        n_unknown.alias("n_unknown_tables"),
        F.explode_outer(window_months()).alias("month"),
    )
    n_reports = F.when(F.col("status") == OK, F.coalesce(F.sum("count"), F.lit(0)))
    return (
        run_months.join(monthly_counts, "month", "left")
        .groupBy(*run_cols)
        .agg(
            n_reports.alias("n_reports"),
            F.max("n_unknown_tables").alias("n_unknown_tables"),
        )
    )


def audit_load_coverage(
    load_runs: DataFrame, deliveries: DataFrame, window: MonthWindow
) -> DataFrame:
    """Count loads and the reports missed by every load, per profile, table and month.

    A report counts as loaded if it had landed when the latest run covering it started, so reports
    are compared only against that start time, the grid cell's cutoff.
    """
    coverage_grid = _build_coverage_grid(load_runs, window)
    # Safe to broadcast: at most one row per grid cell, and the grid size depends only on the window.
    cutoffs = F.broadcast(coverage_grid.select("file_month", "cutoff").distinct())
    was_loaded = F.coalesce(
        F.col("loaded_at") <= F.col("cutoff.started_at"), F.lit(False)
    )
    report_counts = (
        filter_valid_reports(window.select(deliveries))
        .select(file_month(), "loaded_at")
        .join(cutoffs, "file_month")
        .groupBy("file_month", "cutoff")
        .agg(F.count("*").alias("n_reports"), F.count_if(~was_loaded).alias("n_missed"))
    )
    coverage = coverage_grid.join(report_counts, ["file_month", "cutoff"], "left")
    return coverage.select(*_COVERAGE_KEY, "n_loads", "n_reports", "n_missed").fillna(0)


def _build_coverage_grid(load_runs: DataFrame, window: MonthWindow) -> DataFrame:
    grid_rows = (
        (profile.name, table_name, month)
        for profile in (RAW, TYPED)
        for table_name in profile.table_names
        for month in window.months
    )
    grid = create_lookup_df(
        load_runs.sparkSession,
        grid_rows,
        ", ".join(f"{c} string" for c in _COVERAGE_KEY),
    )
    load_stats = (
        filter_writable_runs(load_runs)
        .withColumn("file_date", F.explode(window_months()))
        .transform(window.select)
        .withColumn("table_name", F.explode("already_pushed"))
        .groupBy("profile_name", "table_name", file_month())
        .agg(F.count("*").alias("n_loads"), F.max("started_at").alias("started_at"))
    )
    # Wrap the timestamp in a struct to make it a null-safe join key.
    return grid.join(load_stats, list(_COVERAGE_KEY), "left").withColumn(
        "cutoff", F.struct("started_at")
    )
