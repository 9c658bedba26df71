"""Backfill the typed tables from historical reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaumill.errors import RequestError
from bureaumill.functions.months import file_month
from bureaumill.layouts.profiles import get_profile
from bureaumill.operators.window import MonthWindow
from bureaumill.plans.build import are_months_mixed
from bureaumill.plans.changes import build_corrected_tables
from bureaumill.sources.file_dates import read_months
from bureaumill.sources.stored_table import Entry, Step, StoredTable
from bureaumill.sources.warehouse import Warehouse

BACKFILL_RUN = "backfill"


def run_backfill(
    spark: SparkSession,
    source: str,
    target: str,
    first_month: str,
    last_month: str,
    *,
    options: Sequence[str] = (),
    months_per_step: int | None = None,
    database: str | None = None,
) -> Warehouse:
    """Load each month (``YYYY-MM``) into every typed table that has no completed load for it.

    Progress is tracked per month and table, so rerunning after an interruption or after monthly
    loads adds only what is missing. Months with no deliveries stay pending for a later call;
    reports that arrive after their month was loaded are picked up by a repair. All months are
    parsed in one batch by default; set ``months_per_step`` to limit the work lost on failure.
    """
    warehouse = Warehouse(spark, target, get_profile("typed", *options), database)
    months = MonthWindow.parse(first_month, last_month).months
    batch_size = len(months) if months_per_step is None else months_per_step
    if batch_size < 1:
        raise RequestError("months_per_step must be positive")
    for start in range(0, len(months), batch_size):
        if pending := find_pending_months(
            warehouse, months[start : start + batch_size]
        ):
            _load_months(source, warehouse, pending)
    return warehouse


def find_pending_months(
    warehouse: Warehouse, months: Sequence[str]
) -> dict[str, list[str]]:
    """Return the months not yet loaded for each table, omitting fully loaded tables."""
    table_names = warehouse.profile.table_names
    by_table = {
        name: _find_pending_table_months(warehouse.table(name), months)
        for name in table_names
    }
    return {name: pending for name, pending in by_table.items() if pending}


def _find_pending_table_months(table: StoredTable, months: Sequence[str]) -> list[str]:
    loaded_months = {month for entry in table.entries() for month in entry.step.months}
    return [month for month in months if month not in loaded_months]


def _load_months(
    source: str, warehouse: Warehouse, pending: Mapping[str, list[str]]
) -> None:
    requested_months = sorted(
        {month for months in pending.values() for month in months}
    )
    source_df = read_months(warehouse.spark, source, warehouse.target, requested_months)
    window_df = MonthWindow.parse(requested_months[0], requested_months[-1]).select(
        source_df
    )
    deliveries = window_df.filter(file_month().isin(requested_months))
    delivered = {
        month for (month,) in deliveries.select(file_month()).distinct().collect()
    }
    to_load = {
        name: sorted(delivered.intersection(months)) for name, months in pending.items()
    }

    def prepare(name: str, df: DataFrame) -> Entry | None:
        # A concurrent job may have loaded some of these months, or may do so during the write.
        table = warehouse.table(name)
        snapshot = table.snapshot(to_load[name])
        months = _find_pending_table_months(table, to_load[name])
        if not months:
            return None
        if len(months) < len(delivered):
            df = df.filter(F.col("file_month").isin(months))
        return table.prepare(
            df, Step(BACKFILL_RUN, months, settled=months), basis=snapshot
        )

    table_names = [name for name, months in to_load.items() if months]
    mixed_months = are_months_mixed(source_df, warehouse.profile, sorted(delivered))
    build_corrected_tables(
        deliveries, warehouse, table_names, prepare, mixed_months=mixed_months
    )
