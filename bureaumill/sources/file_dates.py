"""A per-file date index of a source, used to prune files when loading a month.

Using Parquet statistics requires opening every file, and a few late-arriving rows make a file's
min/max date range too wide for pruning. Instead, each file's date column is scanned once, when the
file is discovered, and its months are stored under the target. Modified files are reindexed.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bureaumill.functions.months import file_month
from bureaumill.operators.frames import create_lookup_df
from bureaumill.sources.files import Folder, escape_glob
from bureaumill.sources.inputs import (
    CATALOG_PREFIX,
    DELIVERY_SCHEMA,
    qualify_source_name,
    read_source,
)
from bureaumill.sources.pinned import file_fingerprint
from bureaumill.sources.stored_table import Step, StoredTable

_SCHEMA = (
    "part string, n_rows bigint, first_date date, last_date date, months array<string>"
)


class FileDateIndex:
    """Date index of the files in a Parquet directory, stored in ``<target>/source_files``."""

    def __init__(self, spark: SparkSession, source: str, target: str):
        self.spark = spark
        self.source = qualify_source_name(spark, source)
        self._key = f"s{hashlib.sha256(self.source.encode()).hexdigest()[:16]}"
        schema = StructType.fromDDL(_SCHEMA)
        self._table = StoredTable(
            spark, f"{target}/source_files", schema, partition_by="source"
        )

    def files(self) -> DataFrame:
        """Return each file's ``path``, row count, date range and months. Scans only new files."""
        listing_df = self.spark.read.format("binaryFile").load(self.source)
        files_df = listing_df.select("path", file_fingerprint(listing_df).alias("part"))
        files_df = files_df.coalesce(self.spark.sparkContext.defaultParallelism)
        new_files_df = files_df.join(self._known(), "part", "left_anti")
        if paths := _collect_paths(new_files_df):
            deliveries_df = self._read(paths)
            stats_df = deliveries_df.groupBy(
                file_fingerprint(deliveries_df).alias("part")
            ).agg(
                F.count("*").alias("n_rows"),
                F.min("file_date").alias("first_date"),
                F.max("file_date").alias("last_date"),
                F.sort_array(F.collect_set(file_month())).alias("months"),
            )
            index_df = new_files_df.join(stats_df, "part", "left").withColumn(
                "source", F.lit(self._key)
            )
            self._table.append(
                index_df.select(*self._table.schema.names), Step.unique("files")
            )
        return files_df.join(self._known(), "part")

    def read(self, months: Sequence[str]) -> DataFrame:
        """Read all deliveries from the files that have rows in the given months."""
        # A file indexed with no rows may have changed during the scan, so never prune it.
        is_candidate = F.isnull("months") | F.arrays_overlap(
            "months", F.lit(list(months))
        )
        return self._read(_collect_paths(self.files().filter(is_candidate)))

    def _known(self) -> DataFrame:
        # Deduplicate, as concurrent loads may have indexed the same file.
        return self._table.read([self._key]).drop("source").dropDuplicates(["part"])

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_lookup_df(self.spark, [], DELIVERY_SCHEMA)
        return self.spark.read.schema(DELIVERY_SCHEMA).parquet(*paths)


def read_months(
    spark: SparkSession, source: str, target: str, months: Sequence[str]
) -> DataFrame:
    """Read a source, pruning files with no rows in ``months``. Rows of other months may remain.

    Catalog tables and sources partitioned by month handle their own pruning, so they bypass the
    index.
    """
    deliveries_df = read_source(spark, source)
    has_native_pruning = (
        source.startswith(CATALOG_PREFIX) or "file_month" in deliveries_df.columns
    )
    if has_native_pruning or Folder(spark, source).is_file():
        return deliveries_df
    return FileDateIndex(spark, source, target).read(months)


def _collect_paths(files_df: DataFrame) -> list[str]:
    """Collect sorted, glob-escaped paths. The driver needs them anyway to plan the scan."""
    return sorted(escape_glob(path) for (path,) in files_df.select("path").collect())
