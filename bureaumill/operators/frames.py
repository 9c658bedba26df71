"""General DataFrame helpers."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name.

    A balanced union tree avoids quadratic plan analysis time with dozens of DataFrames.
    """
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def create_lookup_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small lookup DataFrame from Python rows, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def rebalance_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance for a partitioned write, splitting large partitions and coalescing small ones.

    This is a no-op without adaptive execution, since a skewed partition would become one task.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() != "true":
        return df
    return df.hint("rebalance", *partition_by)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised DataFrame if its row count is small enough.

    Adaptive execution would also broadcast it, but only after shuffling the join's other side.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def row_digest(df: DataFrame) -> Column:
    """Return the SHA-256 digest of all columns, for null-safe row comparison."""
    return F.unhex(F.sha2(F.to_json(F.struct(*df.columns)), 256))


def flat_row_digest(df: DataFrame) -> Column:
    """Return a digest as collision-safe as :func:`row_digest`, for strings, numbers and dates.

    Concatenating the values avoids escaping them and hashing column names. Delimiters and nulls
    are encoded with NUL, so a row containing NUL falls back to JSON, which escapes it.
    """
    strings = F.concat_ws("", *(name for name, dtype in df.dtypes if dtype == "string"))
    values = (
        F.expr(f"coalesce(string(`{name}`), chr(0) || '-')") for name in df.columns
    )
    delimited = F.concat_ws("\0,", F.lit(""), *values)
    payload = F.when(
        strings.contains("\0"), F.to_json(F.struct(*df.columns))
    ).otherwise(delimited)
    return F.unhex(F.sha2(payload, 256))
