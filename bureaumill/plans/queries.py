"""The standard jobs. Each reads a data directory, writes to a new target and summarises the result.

Targets are created under the session's checkpoint directory. To load into a persistent target, call
the jobs directly or use the command line.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaumill.audits.flags import count_matched_flags
from bureaumill.concurrency import run_in_parallel
from bureaumill.errors import ConflictError
from bureaumill.layouts.announced import FIRST_VERSIONS, SECOND_VERSIONS
from bureaumill.layouts.fields import MONTH
from bureaumill.layouts.profiles import HEADER, RAW, SPLIT, TYPED, get_profile
from bureaumill.layouts.segments import SEGMENTS
from bureaumill.layouts.typed import DORMANT_TABLE_NAMES
from bureaumill.operators.frames import create_lookup_df, union_all
from bureaumill.operators.joins import join_header
from bureaumill.operators.reports import TEXT
from bureaumill.operators.window import MonthWindow
from bureaumill.periods import (
    HISTORY,
    HISTORY_WINDOW,
    MONTHLY_RUN,
    MONTHLY_WINDOW,
    RETENTION_CUTOFF,
)
from bureaumill.plans import summaries
from bureaumill.plans.backfill import run_backfill
from bureaumill.plans.changes import append_tables
from bureaumill.plans.corrections import ReportTable, SegmentRefresh, apply_corrections
from bureaumill.plans.hit_tables import (
    extract_all_hits,
    append_hits,
    get_hits_table,
    get_quarantine_table,
    read_hits,
    find_rejected_hits,
)
from bureaumill.plans.load import DryRun, Load, restart_load, run_load
from bureaumill.plans.request import REPLACE, LoadRequest
from bureaumill.plans.retention import purge_reports
from bureaumill.plans.run_log import resume_runs
from bureaumill.plans.splitting import ReportSplitter
from bureaumill.plans.summaries import (
    fill_missing_tables,
    max_flag,
    n_ids,
    n_rows,
    read_stored_rows,
)
from bureaumill.sources.inputs import input_path, read_deliveries, read_input
from bureaumill.sources.scratch import checkpoint, new_scratch_path
from bureaumill.sources.stored_table import Step
from bureaumill.sources.warehouse import Warehouse

CREDIT_TABLES = ("collection", "trade_check", "inquries", "bureau_score")
RELOADED_TABLES = ("trade_check", "inquries")
LISTED_TABLES = ("trade_check", "address", "inquries")
TABLES_BEFORE_INTERRUPTION = (
    "address",
    "name",
    "death",
    "employment",
    "other_income",
    "bankruptcy",
)
JOIN_BUCKETS = 4
ALL_REPORTS_STEP = Step("all-reports")


def raw_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one raw month; return the row count, report count and max match flag per table."""
    load = _load(spark, data_dir, *MONTHLY_RUN, profile="raw")
    df = read_stored_rows(
        load.warehouse, RAW.table_names, summaries.report_id, summaries.match_flag
    )
    summary = df.groupBy("table_name").agg(n_rows(), n_ids(), max_flag())
    return fill_missing_tables(summary, RAW.table_names)


def raw_range_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history in a single raw run, so match flag numbering continues across months."""
    load = _load(spark, data_dir, *HISTORY, profile="raw")
    df = read_stored_rows(load.warehouse, RAW.table_names, summaries.match_flag)
    return df.groupBy("table_name", "file_month").agg(n_rows(), max_flag())


def typed_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one month with the typed profile; per table, counts and a checksum of its numbers."""
    load = _load(spark, data_dir, *MONTHLY_RUN)
    measures = (summaries.report_id, summaries.null_values, summaries.value_sum)
    summary = (
        read_stored_rows(load.warehouse, TYPED.table_names, *measures)
        .groupBy("table_name")
        .agg(
            n_rows(),
            n_ids(),
            F.sum("null_values").alias("n_null_values"),
            F.sum("value_sum").alias("value_sum"),
        )
    )
    return fill_missing_tables(summary, TYPED.table_names)


def typed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the typed tables; return row and report counts per month and table."""
    months = HISTORY_WINDOW.months
    target = new_scratch_path(spark, "backfill")
    warehouse = run_backfill(spark, input_path(data_dir), target, months[0], months[-1])
    df = read_stored_rows(warehouse, TYPED.table_names, summaries.report_id)
    summary = df.groupBy("file_month", "table_name").agg(n_rows(), n_ids())
    return fill_missing_tables(summary, TYPED.table_names, months)


def selected_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into four typed tables only, without the header table."""
    load = _load(spark, data_dir, *HISTORY, tables=CREDIT_TABLES, header=False)
    summary = (
        read_stored_rows(
            load.warehouse, CREDIT_TABLES, summaries.report_id, summaries.file_date
        )
        .groupBy("table_name")
        .agg(
            n_rows(),
            n_ids(),
            F.min("file_date").alias("first_date"),
            F.max("file_date").alias("last_date"),
        )
    )
    return fill_missing_tables(summary, CREDIT_TABLES)


def raw_selected_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three raw tables and their header; count matched flags per report and segment family."""
    load = _load(spark, data_dir, *HISTORY, profile="raw", tables=LISTED_TABLES)
    return count_matched_flags(load.warehouse)


def named_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, interrupt, resume and replace in a new database; summarise its tables at each stage."""
    source = input_path(data_dir)
    target = new_scratch_path(spark, "named")
    database = _create_database(spark, target)
    months = HISTORY_WINDOW.months
    split_index = months.index(MONTHLY_WINDOW.months[0])

    def create_load(window: MonthWindow, **options: str) -> Load:
        request = LoadRequest.of(TYPED, window, **options)
        return Load.create(spark, source, target, request, database=database)

    def summarise_stage(stage: str) -> DataFrame:
        def read_catalog_table(name: str) -> DataFrame:
            df = spark.table(f"{database}.{TYPED.name}_{name}")
            report_id = summaries.report_id(df).alias("report_id")
            return df.select(F.lit(name).alias("table_name"), report_id, "file_date")

        df = union_all(run_in_parallel(spark, read_catalog_table, TYPED.table_names))
        last_date = F.max("file_date").alias("last_date")
        summary = df.groupBy("table_name").agg(n_rows(), n_ids(), last_date)
        summary = fill_missing_tables(summary, TYPED.table_names)
        return checkpoint(summary.select(F.lit(stage).alias("stage"), "*"))

    create_load(MonthWindow.parse(months[0], months[split_index - 1])).run()
    stages = [summarise_stage("loaded")]
    interrupted_load = create_load(MonthWindow.parse(months[split_index], months[-1]))
    interrupted_load.run(only=TABLES_BEFORE_INTERRUPTION)
    stages.append(summarise_stage("stopped"))
    restart_load(spark, target, interrupted_load.run_id, database)
    stages.append(summarise_stage("resumed"))
    create_load(MONTHLY_WINDOW, mode=REPLACE).run()
    return union_all([*stages, summarise_stage("replaced")])


def split_glued_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split concatenated reports, quarantine those from other requests, and return all pieces."""
    splitter = ReportSplitter(spark, new_scratch_path(spark, "split"))
    splitter.split(read_deliveries(spark, data_dir))
    pieces = splitter.pieces().withColumnRenamed(TEXT, "piece_text")
    return pieces.select(
        "id",
        "file_date",
        "piece_no",
        "start_offset",
        "reference_no",
        "status",
        "piece_text",
    )


def typed_dormant_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the discontinued segments of all reports; return each row's first month and amount."""
    warehouse = _load_all_reports(
        spark, data_dir, "dormant", tables=DORMANT_TABLE_NAMES
    )

    def read_dormant_table(name: str) -> DataFrame:
        segment_fields = SEGMENTS[warehouse.profile.tables[name].codes[0]].fields
        first_month_col = next(
            field.name for field in segment_fields if field.kind == MONTH
        )
        df = warehouse.table(name).read()
        amount = F.col("amount") if ("amount", "bigint") in df.dtypes else F.lit(None)
        return df.select(
            "bus_ptnr",
            "file_date",
            "segment_code",
            "order_in_segment",
            F.col(first_month_col).alias("first_month"),
            amount.cast("bigint").alias("amount"),
        )

    return union_all(run_in_parallel(spark, read_dormant_table, DORMANT_TABLE_NAMES))


def debug_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run both profiles on a month's first rows; count the rows each table would receive."""

    def count_rows(profile_name: str) -> DataFrame:
        dry_run = _load(spark, data_dir, *MONTHLY_RUN, profile=profile_name, debug=True)
        return dry_run.row_counts().select(
            F.lit(profile_name).alias("profile_name"), "*"
        )

    return union_all(run_in_parallel(spark, count_rows, (RAW.name, TYPED.name)))


def month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, reload one month in append then replace mode, and count rows per stage."""
    source = input_path(data_dir)
    target = new_scratch_path(spark, "reload")

    def run_stage(name: str, *window: int, **options: str) -> DataFrame:
        load = run_load(
            spark, source, target, *window, tables=RELOADED_TABLES, **options
        )
        return read_stored_rows(load.warehouse, load.request.tables).withColumn(
            "stage", F.lit(name)
        )

    # Each read is pinned to a snapshot of the folders, so later loads don't affect earlier stages.
    stages = [
        run_stage("initial", *HISTORY),
        run_stage("appended", *MONTHLY_RUN),
        run_stage("replaced", *MONTHLY_RUN, mode=REPLACE),
    ]
    return union_all(stages).groupBy("stage", "table_name", "file_month").agg(n_rows())


def resume_logged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume every interrupted run in the log; return row counts per run and resumed table."""
    run_log = read_input(spark, data_dir, "load_runs")
    loads = resume_runs(
        run_log, input_path(data_dir), new_scratch_path(spark, "resume")
    )
    keys = [
        (run_id, name, load.request.profile.name)
        for run_id, load in loads.items()
        for name in load.request.tables
    ]
    tables = create_lookup_df(
        spark, keys, "run_id bigint, table_name string, profile_name string"
    )

    def read_rows(key: tuple[int, str, str]) -> DataFrame:
        run_id, name, _ = key
        labels = (
            F.lit(value).alias(column) for column, value in zip(tables.columns, key)
        )
        return loads[run_id].table(name).select(*labels, F.lit(1).alias("stored"))

    df = union_all(
        [
            tables.withColumn("stored", F.lit(0)),
            *run_in_parallel(spark, read_rows, keys),
        ]
    )
    return df.groupBy(*tables.columns).agg(F.sum("stored").alias("n_rows"))


def merge_report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the deliveries by id, merge in the corrections, and return the table."""
    reports = ReportTable(spark, new_scratch_path(spark, "merge"))
    reports.take_deliveries(read_deliveries(spark, data_dir))
    reports.apply(read_input(spark, data_dir, "report_corrections"))
    return reports.current()


def refresh_corrected_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all reports and apply corrections; count total and corrected rows per table and month."""
    refresh = SegmentRefresh(_load_all_reports(spark, data_dir))
    refresh.apply(read_input(spark, data_dir, "report_corrections"))
    df = read_stored_rows(refresh.warehouse, TYPED.table_names, summaries.report_id)
    return (
        refresh.with_change_id(df)
        .groupBy("table_name", "file_month")
        .agg(n_rows(), F.count("change_id").alias("n_corrected"))
    )


def warehouse_upkeep_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load split reports, interrupt, correct, resume and continue; summarise by table and month."""
    target, (year, month) = new_scratch_path(spark, "upkeep"), MONTHLY_RUN
    reports = ReportTable(spark, target)
    reports.take_deliveries(read_deliveries(spark, data_dir))
    source = reports.stored.path
    profile = get_profile("typed", SPLIT)

    run_load(spark, source, target, *HISTORY[:2], year - 1, 12, options=[SPLIT])
    request = LoadRequest.of(profile, MonthWindow.of(year, 1, year, month))
    interrupted_load = Load.create(spark, source, target, request)
    interrupted_load.run(only=["trade_check"])
    corrections = read_input(spark, data_dir, "report_corrections")
    apply_corrections(Warehouse(spark, target, TYPED), corrections)
    restart_load(spark, target, interrupted_load.run_id)
    warehouse = run_load(spark, source, target, year, month + 1, *HISTORY[2:]).warehouse

    df = read_stored_rows(
        warehouse, TYPED.table_names, summaries.report_id, summaries.value_sum
    )
    group_cols = ["table_name", "file_month"]
    value_sum = F.sum("value_sum").alias("value_sum")
    # A report's rows are co-located, so pre-aggregate them before any shuffle or join.
    report_totals = df.groupBy(*group_cols, "report_id").agg(n_rows(), value_sum)
    corrected_count = F.when(F.isnotnull("change_id"), F.col("n_rows")).otherwise(0)
    summary = (
        SegmentRefresh(warehouse)
        .with_change_id(report_totals)
        .groupBy(group_cols)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("report_id").alias("n_ids"),
            F.sum(corrected_count).alias("n_corrected"),
            value_sum,
        )
    )
    filled_summary = fill_missing_tables(
        summary, TYPED.table_names, HISTORY_WINDOW.months
    )
    return filled_summary.select(summary.columns)


def competing_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace one month from two loads; report which hit a conflict and the rows left from each."""
    source = input_path(data_dir)
    target = new_scratch_path(spark, "competing")
    year, month = MONTHLY_RUN
    windows = {"earlier": MonthWindow.of(year, 1, year, month), "later": MONTHLY_WINDOW}
    loads, rejected_ids = [], []
    for run_id, window in windows.items():
        request = LoadRequest.of(TYPED, window, RELOADED_TABLES, mode=REPLACE)
        loads.append(Load.create(spark, source, target, request, run_id))
    for load in loads:
        try:
            load.run()
        except ConflictError:
            rejected_ids.append(load.run_id)
    for run_id in rejected_ids:
        restart_load(spark, target, run_id)

    def read_rows(load: Load, name: str) -> DataFrame:
        labels = {
            "run_id": load.run_id,
            "was_refused": load.run_id in rejected_ids,
            "table_name": name,
        }
        columns = (F.lit(value).alias(column) for column, value in labels.items())
        return (
            load.warehouse.table(name)
            .read(run_id=load.run_id)
            .select(*columns, "file_month")
        )

    df = union_all(
        read_rows(load, name) for load in loads for name in load.request.tables
    )
    return df.groupBy(df.columns).agg(n_rows())


def bucketed_header_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load headers and addresses bucketed by report; join the catalog tables without a shuffle."""
    target = new_scratch_path(spark, "bucketed")
    storage = {"database": _create_database(spark, target), "buckets": JOIN_BUCKETS}
    load = run_load(
        spark, input_path(data_dir), target, *HISTORY, tables=["address"], **storage
    )
    return join_header(load.warehouse.read(HEADER), load.warehouse.read("address"))


def layout_change_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two custom segment types before and after each gains a field, and return all rows."""
    source = input_path(data_dir)
    target = new_scratch_path(spark, "layouts")
    table_names = [layout.table for layout in FIRST_VERSIONS]
    cutover_year = min(layout.valid_from.year for layout in SECOND_VERSIONS)
    date_range = (
        read_deliveries(spark, data_dir)
        .agg(F.min("file_date"), F.max("file_date"))
        .first()
    )
    years = [cutover_year - 1, cutover_year, *(day.year for day in date_range if day)]
    for window, layouts in (
        ((min(years), 1, cutover_year - 1, 12), FIRST_VERSIONS),
        ((cutover_year, 1, max(years), 12), FIRST_VERSIONS + SECOND_VERSIONS),
    ):
        run_load(
            spark,
            source,
            target,
            *window,
            layouts=layouts,
            tables=table_names,
            header=False,
        )

    phones, rents = (Warehouse(spark, target, TYPED).read(name) for name in table_names)
    df = phones.unionByName(rents, allowMissingColumns=True)
    leading_cols = [
        "bus_ptnr",
        "file_date",
        "segment_code",
        "order_in_segment",
        "layout_version",
    ]
    return df.select(
        *leading_cols, *df.drop(*leading_cols, "segment_description").columns
    )


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw tables and purge old reports; count removed and kept rows per table and month."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "purge"), RAW)
    keys = ["table_name", "file_month"]
    append_tables(
        read_deliveries(spark, data_dir), warehouse, RAW.table_names, ALL_REPORTS_STEP
    )
    before = checkpoint(
        read_stored_rows(warehouse, RAW.table_names).groupBy(keys).agg(n_rows())
    )
    applications = read_input(spark, data_dir, "loan_applications")
    purge_reports(spark, warehouse.target, applications, RETENTION_CUTOFF)

    df = read_stored_rows(warehouse, RAW.table_names, summaries.match_flag)
    after = df.groupBy(keys).agg(F.count("*").alias("n_kept"), max_flag())
    n_removed = (F.col("n_rows") - F.col("n_kept")).alias("n_removed")
    return (
        before.join(after, keys, "left")
        .fillna(0)
        .select(*keys, n_removed, "n_kept", "max_flag")
    )


def segment_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the hits for all segment codes with their position and text, and return the table."""
    table = get_hits_table(spark, new_scratch_path(spark, "hits"))
    append_hits(
        table, extract_all_hits(read_deliveries(spark, data_dir)), ALL_REPORTS_STEP
    )
    return read_hits(table)


def rejected_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every hit that the typed rules reject, and return the table."""
    table = get_quarantine_table(spark, new_scratch_path(spark, "quarantine"))
    append_hits(
        table, find_rejected_hits(read_deliveries(spark, data_dir)), ALL_REPORTS_STEP
    )
    return read_hits(table)


def _load(spark: SparkSession, data_dir: str, *window: int, **options) -> Load | DryRun:
    return run_load(
        spark, input_path(data_dir), new_scratch_path(spark, "load"), *window, **options
    )


def _create_database(spark: SparkSession, target: str) -> str:
    database = f"reports_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{target}/catalog'")
    return database


def _load_all_reports(
    spark: SparkSession,
    data_dir: str,
    *options: str,
    tables: tuple[str, ...] = TYPED.table_names,
) -> Warehouse:
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "load"), get_profile("typed", *options)
    )
    append_tables(read_deliveries(spark, data_dir), warehouse, tables, ALL_REPORTS_STEP)
    return warehouse
