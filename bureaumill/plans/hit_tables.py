"""Hit-level tables: all segment hits before validation, and the hits that fail it."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bureaumill.functions.months import file_month
from bureaumill.layouts.profiles import TYPED, Profile
from bureaumill.operators.frames import rebalance_for_write
from bureaumill.operators.hits import (
    explode_hits,
    explode_located_hits,
    segment_property,
    with_located_hits,
)
from bureaumill.operators.reports import filter_valid_reports
from bureaumill.operators.verdicts import failed_fields, kept_by
from bureaumill.sources.stored_table import Step, StoredTable

HITS_SCHEMA = (
    "id string, file_date date, family string, segment_code string, order_in_segment bigint, "
    "hit_offset bigint, segment_text string"
)
QUARANTINE_SCHEMA = (
    "bus_ptnr string, file_date date, segment_code string, order_in_segment bigint, "
    "failed_fields string, segment_text string"
)


def extract_all_hits(deliveries: DataFrame) -> DataFrame:
    """Return the hits for all segment codes, with their text and offset in the report body."""
    return explode_located_hits(
        with_located_hits(filter_valid_reports(deliveries))
    ).select(
        "id",
        "file_date",
        segment_property(F.col("segment_code"), "family").alias("family"),
        "segment_code",
        "order_in_segment",
        F.col("hit_offset").cast("bigint"),
        "segment_text",
    )


def find_rejected_hits(deliveries: DataFrame, profile: Profile = TYPED) -> DataFrame:
    """Return hits for the profile's codes that fail validation, with the fields that failed."""
    hits = explode_hits(filter_valid_reports(deliveries), profile.codes())
    return hits.filter(~kept_by(profile)).select(
        F.col("id").alias("bus_ptnr"),
        "file_date",
        "segment_code",
        "order_in_segment",
        failed_fields(profile).alias("failed_fields"),
        "segment_text",
    )


def get_hits_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table that stores all hits."""
    return StoredTable(spark, f"{target}/segment_hits", StructType.fromDDL(HITS_SCHEMA))


def get_quarantine_table(
    spark: SparkSession, target: str, profile: Profile = TYPED
) -> StoredTable:
    """Return the table that stores the hits rejected by a profile."""
    path = f"{target}/{profile.name}_rejected_segments"
    return StoredTable(spark, path, StructType.fromDDL(QUARANTINE_SCHEMA))


def append_hits(table: StoredTable, hits: DataFrame, step: Step) -> None:
    """Append hits, partitioned by month and sorted by segment code within each file."""
    if table.is_finished(step):
        return
    rebalanced_df = rebalance_for_write(hits.select("*", file_month()), "file_month")
    table.append(rebalanced_df.sortWithinPartitions("file_month", "segment_code"), step)


def read_hits(
    table: StoredTable,
    months: Collection[str] | None = None,
    codes: Collection[str] | None = None,
) -> DataFrame:
    """Read hits by month and code, using partition pruning and Parquet statistics to skip data."""
    hits = table.read(months).drop("file_month")
    return hits if codes is None else hits.filter(F.col("segment_code").isin(*codes))
