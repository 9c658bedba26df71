"""The command line: one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaumill.catalog import get_builtin_queries
from bureaumill.errors import ConflictError, RequestError
from bureaumill.layouts.dated import parse_layouts
from bureaumill.layouts.profiles import PROFILE_OPTIONS, get_profile
from bureaumill.operators.window import MonthWindow
from bureaumill.plans.backfill import run_backfill
from bureaumill.plans.compaction import compact_warehouse
from bureaumill.plans.corrections import (
    ReportTable,
    SegmentRefresh,
    apply_corrections,
    apply_deliveries,
)
from bureaumill.plans.load import restart_load, run_load
from bureaumill.plans.progress import build_run_log
from bureaumill.plans.repair import repair_tables
from bureaumill.plans.request import APPEND, MODES
from bureaumill.plans.retention import purge_reports
from bureaumill.plans.run_log import resume_runs
from bureaumill.plans.splitting import ReportSplitter
from bureaumill.session import create_session_builder
from bureaumill.sources.exports import ExportIngestor
from bureaumill.sources.inputs import LANDED_SCHEMA, read_source, read_table
from bureaumill.sources.warehouse import Warehouse
from bureaumill.streaming.job import read_landing
from bureaumill.streaming.latest_scores import LatestScoreStream
from bureaumill.streaming.request_sessions import RequestSessionStream
from bureaumill.streaming.segment_yield import SegmentYieldStream
from bureaumill.streaming.typed_load import TypedLoadStream

STREAMS = {
    job.name: job
    for job in (
        TypedLoadStream,
        SegmentYieldStream,
        LatestScoreStream,
        RequestSessionStream,
    )
}
MAX_DISPLAY_ROWS = 100
# The exit status of a job that another has got ahead of, and that may be run again.
EXIT_CONFLICT = 75


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("bureaumill").setLevel(logging.INFO)
    try:
        args.job(
            SparkSession.getActiveSession() or create_session_builder().getOrCreate(),
            args,
        )
    except RequestError as error:
        parser.error(str(error))
    except ConflictError as error:
        parser.exit(EXIT_CONFLICT, f"refused: {error}\n")


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse the reports of a month, or of a range of months, into tables."""
    result = run_load(
        spark,
        args.source,
        args.target,
        *args.month,
        *args.through,
        profile=args.profile,
        options=args.options,
        layouts=parse_layouts(args.layouts.read_text()) if args.layouts else (),
        tables=args.tables,
        header=args.header,
        mode=args.mode,
        debug=args.debug,
        debug_rows=args.debug_rows,
        run_id=args.run_id,
        database=args.database,
        buckets=args.buckets,
    )
    if args.debug:
        _show(result.row_counts())
    else:
        print(f"run {result.run_id} is complete")


def restart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Finish a load that stopped."""
    built = restart_load(spark, args.target, args.run_id, args.database)
    print(f"built {', '.join(built)}" if built else "nothing was left")


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the loads under a target with the tables that they have left."""
    runs = build_run_log(spark, args.target).drop(
        "debug_mode", "need_pushed", "already_pushed"
    )
    unfinished_first = runs.orderBy(F.size("left_pushed") == 0, F.desc("started_at"))
    unfinished_first.show(MAX_DISPLAY_ROWS, truncate=False)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every month of a range that the typed tables lack."""
    run_backfill(
        spark,
        args.source,
        args.target,
        args.first_month,
        args.last_month,
        options=args.options,
        months_per_step=args.months_per_step,
        database=args.database,
    )


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare the typed tables with the source, and rewrite the months that differ."""
    months = (args.first_month, args.last_month)
    found = repair_tables(
        spark,
        args.source,
        args.target,
        *months,
        options=args.options,
        database=args.database,
    )
    _show(found.filter("n_missing + n_surplus > 0").orderBy("table_name", "file_month"))


def split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cut glued reports apart into the source table <target>/single_reports."""
    deliveries = read_source(spark, args.source, LANDED_SCHEMA)
    months = None
    if args.month:
        window = MonthWindow.of(*args.month, *args.through)
        deliveries = window.select(deliveries)
        months = window.months
    ReportSplitter(spark, args.target).split(deliveries, months)


def resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Finish the stopped runs of a run log."""
    loads = resume_runs(
        read_table(spark, args.run_log, "load_runs"), args.source, args.target
    )
    print(f"{len(loads)} stopped runs are complete")


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read the new files in a folder of JSON lines into the source table <target>/deliveries."""
    ExportIngestor(spark, args.target).ingest(args.export)


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new deliveries and corrections into the source table <target>/reports."""
    reports = ReportTable(spark, args.target)
    reports.take_deliveries(read_source(spark, args.source, LANDED_SCHEMA))
    reports.apply(read_table(spark, args.corrections, "report_corrections"))


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry corrections into the stored typed tables."""
    warehouse = Warehouse(
        spark, args.target, get_profile("typed", *args.options), args.database
    )
    SegmentRefresh(warehouse).apply(
        read_table(spark, args.corrections, "report_corrections")
    )


def upkeep(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge, and carry corrected, late and redelivered reports into the typed tables."""
    warehouse = Warehouse(
        spark, args.target, get_profile("typed", *args.options), args.database
    )
    apply_deliveries(warehouse, read_source(spark, args.source, LANDED_SCHEMA))
    apply_corrections(
        warehouse, read_table(spark, args.corrections, "report_corrections")
    )


def purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove inactive customers' old reports from the raw tables; list the folders to erase."""
    applications = read_table(spark, args.applications, "loan_applications")
    for folder in purge_reports(spark, args.target, applications, args.cutoff):
        print(folder)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small writes in a profile's tables, and list the folders no longer in use."""
    profile = get_profile(args.profile, *args.options)
    warehouse = Warehouse(spark, args.target, profile, args.database)
    compact_warehouse(warehouse)
    for name in warehouse.profile.table_names:
        for folder in warehouse.table(name).unused_folders():
            print(folder)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Name a profile's tables in a catalog database, where all later jobs keep them current."""
    warehouse = Warehouse(spark, args.target, get_profile(args.profile, *args.options))
    warehouse.create_views(args.database, args.prefix, args.numbered)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the deliveries that land in a folder."""
    if args.database and args.name != TypedLoadStream.name:
        raise RequestError(
            f"only the stream {TypedLoadStream.name} keeps tables in a database"
        )
    options = {"database": args.database} if args.database else {}
    job = STREAMS[args.name](spark, args.target, **options)
    deliveries = read_landing(spark, args.landing, args.files_per_batch)
    job.start(deliveries, args.every).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder."""
    result = get_builtin_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bureaumill")
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(job: Callable, *positionals: str) -> argparse.ArgumentParser:
        summary = inspect.getdoc(job)
        subparser = commands.add_parser(job.__name__, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for name in positionals:
            subparser.add_argument(name)
        if job in (load, restart, backfill, repair, refresh, upkeep, compact, stream):
            subparser.add_argument(
                "--database", help="keep the tables current by name in it"
            )
        return subparser

    def profile_options(subparser: argparse.ArgumentParser, *profiles: str) -> None:
        if len(profiles) > 1:
            subparser.add_argument("--profile", choices=profiles, default="typed")
        choices = [
            option for profile in profiles for option in PROFILE_OPTIONS[profile]
        ]
        subparser.add_argument("--options", nargs="+", choices=choices, default=())

    loading = command(load, "source", "target")
    loading.add_argument("month", type=_year_and_month, help="YYYY-MM")
    loading.add_argument(
        "--through", type=_year_and_month, default=(), help="the last month"
    )
    profile_options(loading, *PROFILE_OPTIONS)
    loading.add_argument(
        "--tables", nargs="*", help="the segment tables to build; default: all"
    )
    loading.add_argument(
        "--header", action=argparse.BooleanOptionalAction, default=True
    )
    loading.add_argument("--mode", choices=MODES, default=APPEND)
    loading.add_argument(
        "--debug", action="store_true", help="parse a few rows and store nothing"
    )
    loading.add_argument(
        "--debug-rows", type=int, help="the number of rows for --debug"
    )
    loading.add_argument(
        "--layouts", type=Path, help="a JSON file of new or changed layouts"
    )
    loading.add_argument(
        "--buckets", type=int, help="bucket a new target's tables by report"
    )
    loading.add_argument("--run-id", help="a name under which the run can be restarted")

    command(restart, "target", "run_id")
    command(status, "target")
    filling = command(backfill, "source", "target", "first_month", "last_month")
    filling.add_argument("--months-per-step", type=int)
    profile_options(filling, "typed")
    profile_options(
        command(repair, "source", "target", "first_month", "last_month"), "typed"
    )
    splitting = command(split, "source", "target")
    splitting.add_argument(
        "month", nargs="?", type=_year_and_month, help="YYYY-MM; default: all"
    )
    splitting.add_argument(
        "--through", type=_year_and_month, default=(), help="the last month"
    )
    command(resume, "run_log", "source", "target")
    command(ingest, "export", "target")
    command(merge, "source", "corrections", "target")
    profile_options(command(refresh, "corrections", "target"), "typed")
    profile_options(command(upkeep, "source", "corrections", "target"), "typed")
    purging = command(purge, "target", "applications")
    purging.add_argument("cutoff", type=date.fromisoformat, help="YYYY-MM-DD")
    profile_options(command(compact, "target"), *PROFILE_OPTIONS)
    publishing = command(publish, "target", "database")
    publishing.add_argument("--prefix", help="the start of every view's name")
    publishing.add_argument(
        "--numbered", action="store_true", help="put segment numbers in names"
    )
    profile_options(publishing, *PROFILE_OPTIONS)

    streaming = command(stream)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument("landing")
    streaming.add_argument("target")
    streaming.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    streaming.add_argument("--files-per-batch", type=int)

    querying = command(query)
    querying.add_argument("name", choices=get_builtin_queries(), metavar="name")
    querying.add_argument("data_dir")
    querying.add_argument(
        "--output", help="write the result to this new folder as Parquet"
    )
    return parser


def _year_and_month(text: str) -> tuple[int, int]:
    year, month = text.split("-")
    return int(year), int(month)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=60)
