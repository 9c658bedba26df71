"""Validate the requests in the log of earlier loads and resume interrupted runs."""

from datetime import MAXYEAR, MINYEAR

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bureaumill.concurrency import run_in_parallel
from bureaumill.layouts.profiles import PROFILE_OPTIONS, get_profile
from bureaumill.operators.window import MonthWindow
from bureaumill.plans.load import Load
from bureaumill.plans.request import LoadRequest

OK = "ok"


def validate_runs(load_runs: DataFrame) -> DataFrame:
    """Add each run's ``status`` and, for valid runs, first_day, last_day and known_tables.

    The status is ok or the first failed check: bad_profile, bad_begin, half_end or bad_end. Nulls
    and duplicates are removed from need_pushed and already_pushed.
    """
    begin = _first_day("begin_year", "begin_month")
    end = _first_day("end_year", "end_month")
    no_end_year = F.isnull("end_year")
    no_end_month = F.isnull("end_month")
    tables_by_profile = F.create_map(
        *(
            F.lit(value)
            for name in PROFILE_OPTIONS
            for value in (name, list(get_profile(name).table_names))
        )
    )
    known_tables = tables_by_profile[F.col("profile_name")]
    status = (
        F.when(known_tables.isNull(), "bad_profile")
        .when(begin.isNull(), "bad_begin")
        .when(no_end_year != no_end_month, "half_end")
        .when(no_end_year | (end >= begin), OK)
        .otherwise("bad_end")
    )
    is_valid = F.col("status") == OK
    return load_runs.withColumn("status", status).withColumns(
        {
            "first_day": F.when(is_valid, begin),
            "last_day": F.when(is_valid, F.last_day(F.coalesce(end, begin))),
            "known_tables": F.when(is_valid, known_tables),
            "need_pushed": _names("need_pushed"),
            "already_pushed": _names("already_pushed"),
        }
    )


def filter_writable_runs(load_runs: DataFrame) -> DataFrame:
    """Return the valid runs that are not in debug mode."""
    is_debug = F.col("debug_mode").eqNullSafe(True)
    return validate_runs(load_runs).filter((F.col("status") == OK) & ~is_debug)


def window_months() -> Column:
    """Return the first day of each month in a validated run's window."""
    return F.sequence("first_day", "last_day", F.expr("INTERVAL 1 MONTH"))


def resume_runs(load_runs: DataFrame, source: str, target: str) -> dict[int, Load]:
    """Build the pending tables of logged runs, and return the resumed loads keyed by run_id.

    Each run becomes a load named ``logged-<run_id>``, which makes this idempotent. Only incomplete
    runs are collected to the driver; the log doesn't grow with the number of reports.
    """
    spark = load_runs.sparkSession
    pending_tables = F.array_except(
        F.array_intersect("known_tables", "need_pushed"), "already_pushed"
    )
    built_tables = F.array_intersect("known_tables", "already_pushed")
    incomplete_runs = (
        filter_writable_runs(load_runs)
        .withColumns({"left": pending_tables, "built": built_tables})
        .select("run_id", "profile_name", "first_day", "last_day", "left", "built")
        .filter(F.size("left") > 0)
    )

    def resume(run: Row) -> tuple[int, Load]:
        profile = get_profile(run.profile_name)
        window = MonthWindow(run.first_day, run.last_day)
        request = LoadRequest(
            profile, window, tuple(run.left), built_before=tuple(run.built)
        )
        load = Load.create(spark, source, target, request, f"logged-{run.run_id}")
        load.run()
        return run.run_id, load

    return dict(run_in_parallel(spark, resume, incomplete_runs.collect()))


def _first_day(year_col: str, month_col: str) -> Column:
    is_valid = F.col(year_col).between(MINYEAR, MAXYEAR) & F.col(month_col).between(
        1, 12
    )
    return F.when(is_valid, F.make_date(year_col, month_col, F.lit(1)))


def _names(column: str) -> Column:
    return F.array_distinct(F.array_compact(F.coalesce(column, F.array())))
