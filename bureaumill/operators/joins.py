"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bureaumill.errors import RequestError

HEADER_JOIN_COLUMNS = ("id", "business_partner_id")


def join_summary(
    df: DataFrame, summary: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join ``df`` to a summary that was aggregated on the join keys.

    A plain join would reuse the summary's partitioning, and adaptive execution splits a skewed key
    only when both sides are shuffled for the join itself. A redundant join key forces that shuffle.
    """
    left, right = (
        side.withColumn("key_hash", F.xxhash64(*join_keys)) for side in (df, summary)
    )
    return left.join(right, ["key_hash", *join_keys]).drop("key_hash")


def join_header(
    header: DataFrame, segments: DataFrame, header_column: str = "id"
) -> DataFrame:
    """Left join headers to their segment rows, ordered by id and file_date.

    A segment row matches on ``file_date`` and ``bus_ptnr``. Loads fill ``bus_ptnr`` with the report
    id; pass ``header_column="business_partner_id"`` for tables in which it holds the partner id.

    Each of k duplicate headers matches the segments of all k. To keep that fan-out out of the join
    and the sort, duplicates are counted per input partition and only expanded at the end.
    """
    if header_column not in HEADER_JOIN_COLUMNS:
        raise RequestError(f"header_column must be one of {HEADER_JOIN_COLUMNS}")
    header_columns = ["id", "file_date", "file_name"]
    segment_columns = [
        name for name in segments.columns if name not in ("file_date", "file_month")
    ]

    header_counts = (
        header.withColumns(
            {"link": F.col(header_column), "part": F.spark_partition_id()}
        )
        .groupBy(*header_columns, "link", "part")
        .count()
    )
    keyed_segments = segments.withColumn("link", F.col("bus_ptnr"))
    joined_df = header_counts.join(keyed_segments, ["link", "file_date"], "left")
    # The last two sort keys only serve to spread a skewed (id, file_date) across partitions.
    sorted_df = joined_df.orderBy("id", "file_date", "part", segment_columns[0])
    repeats = F.explode(F.array_repeat(F.lit(True), F.col("count").cast("int")))
    return sorted_df.withColumn("repeat", repeats).select(
        *header_columns, *segment_columns
    )
