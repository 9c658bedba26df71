"""Parse the reports for a month or range of months and load them into a profile's tables.

A load persists its request under ``<target>/runs`` before writing any table, and each table records
when the run has finished it. Pending tables are derived from these two records, so any process that
knows the target and run id can resume an interrupted run.
"""

import json
import logging
import re
import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaumill.errors import RequestError
from bureaumill.layouts.dated import Layout
from bureaumill.layouts.profiles import HEADER, get_profile
from bureaumill.operators.frames import union_all
from bureaumill.operators.parsing import ParsedReports
from bureaumill.operators.reports import take_first_deliveries
from bureaumill.operators.segments import build_segment_rows
from bureaumill.operators.verdicts import dispatch_by_table, kept_by
from bureaumill.operators.window import MonthWindow
from bureaumill.plans.build import are_months_mixed
from bureaumill.plans.changes import build_corrected_tables
from bureaumill.plans.claims import Claims
from bureaumill.plans.request import APPEND, REPLACE, LoadRequest
from bureaumill.plans.summaries import fill_missing_tables, n_rows
from bureaumill.sources.file_dates import read_months
from bureaumill.sources.files import Folder, TempFolder
from bureaumill.sources.inputs import (
    CATALOG_PREFIX,
    qualify_source_name,
    read_source,
    get_stored_source,
)
from bureaumill.sources.pinned import pin_parts, read_pinned
from bureaumill.sources.scratch import checkpoint
from bureaumill.sources.settings import SettingsStore
from bureaumill.sources.stored_table import Entry, Step, StoredTable
from bureaumill.sources.warehouse import Warehouse, require_database

_log = logging.getLogger(__name__)

RUNS = "runs"
RUN_SOURCES = "run_sources"


class Load:
    """A single load run, which may span several attempts.

    The source is pinned when the run is created. Otherwise, deliveries arriving between attempts
    would shift the match flags of tables built later. The run skips any month of a table that a
    replace, backfill or repair has since finalized. It also excludes source reports that have been
    corrected or deleted, whether before or after the run started.
    """

    def __init__(
        self, spark: SparkSession, target: str, run_id: str, database: str | None = None
    ):
        """Open an existing run from its persisted state under the target."""
        runs_dir = Folder(spark, f"{target}/{RUNS}")
        if not runs_dir.exists(_run_file_name(run_id)):
            raise RequestError(f"there is no run {run_id!r} under {target}")
        self._stored = json.loads(runs_dir.read_text(_run_file_name(run_id)))
        self._listed_source: DataFrame | None = None
        self.run_id = run_id
        self.request = LoadRequest.from_dict(self._stored)
        self.warehouse = Warehouse(spark, target, self.request.profile, database)
        self._claims = Claims(self.warehouse)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        source: str,
        target: str,
        request: LoadRequest,
        run_id: str | None = None,
        database: str | None = None,
        buckets: int | None = None,
    ) -> "Load":
        """Persist a new run, or open the existing run with the same run id and request."""
        now = datetime.now(UTC).replace(tzinfo=None)
        run_id = run_id or f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        runs_dir = Folder(spark, f"{target}/{RUNS}")
        config = {
            "run_id": run_id,
            "source": qualify_source_name(spark, source),
            **request.to_dict(),
        }
        if runs_dir.exists(_run_file_name(run_id)):
            load = cls(spark, target, run_id, database)
            if any(load._stored.get(key, []) != value for key, value in config.items()):
                raise RequestError(
                    f"run {run_id!r} already exists with another source or request"
                )
            return load

        require_database(spark, database)
        months = request.window.months
        state = {"started_at": now.isoformat()}
        if source_table := get_stored_source(spark, config["source"]):
            state["source_folders"] = source_table.folders(months)
        deliveries = _read_run_source(spark, target, config | state, months)
        warehouse = Warehouse(spark, target, request.profile, database, buckets)
        parts_dir = TempFolder(spark, f"{target}/{RUN_SOURCES}", f"{run_id}-")
        state["source_parts"] = parts_dir.name
        state["delivered_months"] = pin_parts(
            deliveries, request.window, parts_dir.path
        )
        if request.mode == REPLACE:
            state["claim"] = Claims(warehouse).stake(run_id, request.tables, months)
        state["settlements"] = {
            name: _count_commits_by_month(warehouse.table(name))
            for name in request.tables
        }
        runs_dir.create_text(_run_file_name(run_id), json.dumps(config | state))
        load = cls(spark, target, run_id)
        if not source.startswith(CATALOG_PREFIX):
            # A file-based DataFrame keeps its original file listing, so it needs no validation.
            load._listed_source = deliveries
        return load

    def finished(self) -> dict[str, int]:
        """Map each finished table to the attempt that committed it."""
        step = Step(self.run_id, self._stored["delivered_months"])
        entries = {
            name: self.warehouse.table(name).entry(step) for name in self.request.tables
        }
        return {name: entry.step.attempt for name, entry in entries.items() if entry}

    def left(self) -> list[str]:
        """Return the names of the pending tables."""
        finished = self.finished()
        return [name for name in self.request.tables if name not in finished]

    def deliveries(self) -> DataFrame:
        """Return the run's pinned source rows. Fails if any are missing from the source."""
        return self._in_window(self._source())

    def run(self, only: Collection[str] | None = None) -> list[str]:
        """Build the pending tables, optionally limited to ``only``, and return their names."""
        pending_tables = self.left()
        table_names = [name for name in pending_tables if only is None or name in only]
        if HEADER in table_names and table_names != pending_tables:
            raise RequestError("the header table can only be finished last")
        if not table_names:
            return []
        request, source_df = self.request, self._source()
        attempt = max(self.finished().values(), default=0) + 1
        _log.info("run %s, attempt %d: building %s", self.run_id, attempt, table_names)
        build_corrected_tables(
            self._in_window(source_df),
            self.warehouse,
            table_names,
            partial(self._prepare, attempt),
            replacing=request.window if request.mode == REPLACE else None,
            listed=[*request.tables, *request.built_before],
            mixed_months=are_months_mixed(
                source_df, request.profile, request.window.months
            ),
        )
        return table_names

    def table(self, name: str) -> DataFrame:
        """Return the rows that this run wrote to a table."""
        return self.warehouse.table(name).read(run_id=self.run_id).drop("file_month")

    def _source(self) -> DataFrame:
        spark = self.warehouse.spark
        target = self.warehouse.target
        months = self.request.window.months
        return self._listed_source or _read_run_source(
            spark, target, self._stored, months
        )

    def _in_window(self, source_df: DataFrame) -> DataFrame:
        if source_df is self._listed_source:
            return self.request.window.select(source_df)
        parts_path = (
            f"{self.warehouse.target}/{RUN_SOURCES}/{self._stored['source_parts']}"
        )
        return read_pinned(source_df, self.request.window, parts_path)

    def _prepare(self, attempt: int, name: str, df: DataFrame) -> Entry:
        table = self.warehouse.table(name)
        superseded = _count_commits_by_month(table) - Counter(
            self._stored["settlements"][name]
        )
        months = [
            month for month in self.request.window.months if month not in superseded
        ]
        if months != self.request.window.months:
            _log.warning(
                "run %s: a later job has settled months of %s", self.run_id, name
            )
            df = df.filter(F.col("file_month").isin(months))
        months_to_replace = months if self.request.mode == REPLACE else []
        step = Step(
            self.run_id, self._stored["delivered_months"], attempt, months_to_replace
        )
        if not months_to_replace:
            return table.prepare(df, step)
        snapshot = table.snapshot(months_to_replace)
        require_claim = partial(
            self._claims.require_held, self._stored.get("claim", -1), name
        )
        require_claim(months_to_replace)
        entry = table.prepare(df, step, snapshot.folders, snapshot)
        require_claim(months_to_replace)
        return entry


class DryRun:
    """A load that parses the first few rows of its window without writing any tables.

    The sample is taken before invalid rows are dropped, so it reflects a real run's input.
    """

    def __init__(
        self, deliveries: DataFrame, request: LoadRequest, num_rows: int | None = None
    ):
        sample_size = request.profile.debug_rows if num_rows is None else num_rows
        self.request = request
        self._sample = checkpoint(
            take_first_deliveries(request.window.select(deliveries), sample_size)
        )
        self._parsed = ParsedReports(self._sample, request.profile, request.tables)

    @cached_property
    def _hits(self) -> DataFrame:
        return checkpoint(self._parsed.hits())

    def table(self, name: str) -> DataFrame:
        """Return the rows that a real run would write to a table for the sample."""
        if name not in self.request.tables:
            raise RequestError(f"table {name!r} is not part of the request")
        if name in self.request.profile.report_tables:
            return self._parsed.table(name)
        table = self.request.profile.tables[name]
        return build_segment_rows(
            self._hits.filter(F.col("segment_code").isin(*table.codes)), table
        )

    def row_counts(self) -> DataFrame:
        """Count the rows that a real run would write to each requested table for the sample."""
        profile, table_dfs = self.request.profile, []
        if self._parsed.families:
            name_col = dispatch_by_table(
                profile.tables.values(), lambda table, _: F.lit(table.name)
            )
            table_dfs.append(
                self._hits.filter(kept_by(profile)).select(name_col.alias("table_name"))
            )
        for name in set(profile.report_tables).intersection(self.request.tables):
            table_dfs.append(
                self._parsed.table(name).select(F.lit(name).alias("table_name"))
            )
        counts_df = union_all(table_dfs).groupBy("table_name").agg(n_rows())
        return fill_missing_tables(counts_df, self.request.tables)


def run_load(
    spark: SparkSession,
    source: str,
    target: str,
    begin_year: int,
    begin_month: int,
    end_year: int | None = None,
    end_month: int | None = None,
    *,
    profile: str = "typed",
    options: Sequence[str] = (),
    layouts: Iterable[Layout] = (),
    tables: Iterable[str] | None = None,
    header: bool = True,
    mode: str = APPEND,
    debug: bool = False,
    debug_rows: int | None = None,
    run_id: str | None = None,
    database: str | None = None,
    buckets: int | None = None,
) -> Load | DryRun:
    """Load one month, or an inclusive range of months, from ``source`` to ``target``.

    Args:
        profile: ``raw`` for verbatim fields with match flags, ``typed`` for converted values.
        options: ``strict`` if raw; ``dormant``, ``year_first`` and ``split`` if typed.
        layouts: new segment types and newer layout versions, for the typed profile.
        tables: the segment tables to build; defaults to all.
        header: whether to build the header table.
        mode: ``append`` adds to existing data; ``replace`` overwrites the window's months.
        debug: parse only the first few rows and leave the target untouched.
        debug_rows: the debug sample size; defaults to 20 for raw and 200 for typed.
        run_id: an identifier for the run. Calling again with the same id resumes it.
        database: a catalog database where other jobs can query each table's current rows by name.
        buckets: the number of buckets per month, by report, so catalog table joins avoid a shuffle.

    ``database``, ``buckets``, ``layouts``, ``split`` and ``year_first`` are persisted in the target
    and apply to all later jobs.
    """
    window = MonthWindow.of(begin_year, begin_month, end_year, end_month)
    base_profile = SettingsStore(spark, target, profile).completed(
        get_profile(profile, *options)
    )
    request = LoadRequest.of(
        base_profile.extended(layouts=layouts), window, tables, header, mode
    )
    if debug:
        return DryRun(read_source(spark, source), request, debug_rows)
    load = Load.create(spark, source, target, request, run_id, database, buckets)
    load.run()
    return load


def restart_load(
    spark: SparkSession, target: str, run_id: str, database: str | None = None
) -> list[str]:
    """Resume an interrupted run from its saved state and return the tables this attempt built."""
    return Load(spark, target, run_id, database).run()


def _read_run_source(
    spark: SparkSession, target: str, state: dict, months: list[str]
) -> DataFrame:
    """Read a run's source. Stored tables retain replaced folders, so pinned ones stay readable."""
    if "source_folders" not in state:
        return read_months(spark, state["source"], target, months)
    source_table = get_stored_source(spark, state["source"])
    if not (source_table and source_table.still_has(state["source_folders"])):
        raise RequestError(
            "the source has changed, and the folders that the run read are gone"
        )
    return source_table.read_folders(state["source_folders"])


def _count_commits_by_month(table: StoredTable) -> Counter:
    """Count the commits that finalized each month of the table (see ``Step.settled``)."""
    return Counter(month for entry in table.entries() for month in entry.step.settled)


def _run_file_name(run_id: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", run_id):
        raise RequestError(
            f"a run id holds only letters, digits, '.', '_' and '-', not {run_id!r}"
        )
    return f"{run_id}.json"
