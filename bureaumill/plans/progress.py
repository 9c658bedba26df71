"""Report the status of all loads under a target as DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaumill.plans.load import RUNS
from bureaumill.sources.files import Folder
from bureaumill.sources.stored_table import MANIFEST, MANIFEST_SCHEMA

FINISHED = "finished"
PENDING = "left"

_RUN_SCHEMA = (
    "run_id string, profile_name string, first_month string, last_month string, mode string, "
    "started_at timestamp_ntz, tables array<string>"
)


def load_progress(spark: SparkSession, target: str) -> DataFrame:
    """Return one row per run and requested table, with its status and the committing attempt."""
    root = Folder(spark, target)

    def read_json(schema: str, folders: list[str]) -> DataFrame:
        paths = [
            f"{root.path}/{folder}" for folder in folders if root.is_folder(folder)
        ]
        return spark.read.schema(schema).json(paths)

    requested_df = read_json(_RUN_SCHEMA, [RUNS]).withColumn(
        "table_name", F.explode("tables")
    )
    table_name = F.regexp_extract(
        "_metadata.file_path", rf"/[a-z]+_(\w+)/{MANIFEST}/[^/]+$", 1
    )
    finished_df = read_json(
        MANIFEST_SCHEMA, [f"{name}/{MANIFEST}" for name in root.list()]
    ).select("step.run_id", table_name.alias("table_name"), "step.attempt")
    status = F.when(F.isnull("attempt"), PENDING).otherwise(FINISHED)
    progress_df = requested_df.drop("tables").join(
        finished_df, ["run_id", "table_name"], "left"
    )
    return progress_df.withColumn("status", status)


def get_pinned_months(spark: SparkSession, target: str, profile_name: str) -> set[str]:
    """Return the months whose deliveries a load has pinned, even if none are written yet."""
    runs_dir = Folder(spark, f"{target}/{RUNS}")
    if not runs_dir.is_folder():
        return set()
    reader = spark.read.schema("profile_name string, delivered_months array<string>")
    runs_df = reader.json(runs_dir.path).filter(F.col("profile_name") == profile_name)
    return {
        month
        for (month,) in runs_df.select(F.explode("delivered_months"))
        .distinct()
        .collect()
    }


def build_run_log(spark: SparkSession, target: str) -> DataFrame:
    """Return one row per run with its requested, finished and pending tables.

    The columns match the ``load_runs`` input table, so the result can be passed to the run history
    audits. ``started_at`` is in UTC.
    """

    def collect_tables(*statuses: str) -> Column:
        matching_name = F.when(F.col("status").isin(*statuses), F.col("table_name"))
        return F.sort_array(F.collect_list(matching_name))

    begin_date = F.col("first_month").cast("date")
    end_date = F.col("last_month").cast("date")
    grouped = load_progress(spark, target).groupBy(
        "run_id",
        "profile_name",
        F.year(begin_date).alias("begin_year"),
        F.month(begin_date).alias("begin_month"),
        F.year(end_date).alias("end_year"),
        F.month(end_date).alias("end_month"),
        F.lit(False).alias("debug_mode"),
        "started_at",
    )
    return grouped.agg(
        collect_tables(FINISHED, PENDING).alias("need_pushed"),
        collect_tables(FINISHED).alias("already_pushed"),
        collect_tables(PENDING).alias("left_pushed"),
    )
