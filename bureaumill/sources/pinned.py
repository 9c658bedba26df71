"""Repeatable reads of a source's month window, pinned to its state at the start of a run.

A source is tracked as *parts*: its files, identified by path, size and modification time. If it has
no files (a view, for example), each distinct row is a part. Parts with rows in the window are saved
to a table. Later reads ignore new parts and fail if a pinned part is missing or modified.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaumill.errors import RequestError
from bureaumill.functions.months import file_month
from bureaumill.operators.frames import broadcast_if_small, row_digest
from bureaumill.operators.window import MonthWindow

_PARTS_SCHEMA = "part string, file_month string, count bigint"


def pin_parts(source_df: DataFrame, window: MonthWindow, path: str) -> list[str]:
    """Write the window's parts to a new path and return the non-empty months."""
    _parts(source_df, window).write.parquet(path)
    months_df = (
        _read_pinned_parts(source_df.sparkSession, path).select("file_month").distinct()
    )
    return sorted(month for (month,) in months_df.collect())


def read_pinned(source_df: DataFrame, window: MonthWindow, path: str) -> DataFrame:
    """Return the window's rows that belong to the parts pinned at ``path``."""
    pinned_df = _read_pinned_parts(source_df.sparkSession, path)
    if missing := pinned_df.subtract(_parts(source_df, window)).first():
        raise RequestError(
            f"the source has changed since the run began, and no longer holds {missing.part}; "
            "load these months again in replace mode"
        )
    part_keys_df = broadcast_if_small(pinned_df.select("part"))
    return (
        window.select(_with_part_column(source_df))
        .join(part_keys_df, "part", "semi")
        .drop("part")
    )


def file_fingerprint(df: DataFrame) -> Column:
    """Return a column combining the path, size and modification time of each row's file."""
    metadata = df.metadataColumn("_metadata")
    modified_ms = F.unix_millis(metadata["file_modification_time"])
    return F.concat_ws(" ", metadata["file_path"], metadata["file_size"], modified_ms)


def _read_pinned_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_PARTS_SCHEMA).parquet(path)


def _parts(source_df: DataFrame, window: MonthWindow) -> DataFrame:
    return (
        window.select(_with_part_column(source_df))
        .groupBy("part", file_month())
        .count()
    )


def _with_part_column(source_df: DataFrame) -> DataFrame:
    try:
        return source_df.withColumn("part", file_fingerprint(source_df))
    except AnalysisException:
        return source_df.withColumn(
            "part", F.concat(F.lit("row "), F.hex(row_digest(source_df)))
        )
