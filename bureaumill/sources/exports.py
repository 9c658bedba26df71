"""Ingest deliveries that were exported as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from bureaumill.errors import RequestError
from bureaumill.functions.months import NO_MONTH, file_month
from bureaumill.operators.frames import rebalance_for_write
from bureaumill.sources.files import escape_glob
from bureaumill.sources.inputs import DELIVERY_COLUMNS, DELIVERY_SCHEMA
from bureaumill.sources.scratch import scratch_space
from bureaumill.sources.stored_table import Step, StoredTable

LOADED = "loaded"
MALFORMED = "malformed"
UNDATED = "undated"

QUARANTINE_SCHEMA = (
    StructType().add("source_file", StringType()).add("line", StringType())
)
_FILES_SCHEMA = StructType().add("path", StringType()).add("length", LongType())

_CORRUPT_RECORD_COLUMN = "unparsed"
_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "dateFormat": "yyyy-MM-dd",
}


def read_export(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Return each line's ``status``, with the parsed delivery if loaded or the raw line otherwise.

    Invalid JSON is marked malformed. Valid JSON without a parseable ``file_date`` is marked undated.
    """
    schema = StructType(
        [*DELIVERY_SCHEMA, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("line"),
        F.from_json("value", schema, _JSON_OPTIONS).alias("row"),
    )
    matches_schema = F.isnotnull("row") & F.isnull(f"row.{_CORRUPT_RECORD_COLUMN}")
    # Spark's parsers stop after the first value, and would drop a second record on the same line.
    is_single_value = F.json_array_length(
        F.concat(F.lit("["), "line", F.lit(",0]"))
    ).eqNullSafe(2)
    status = (
        F.when(
            ~is_single_value | (~matches_schema & F.try_parse_json("line").isNull()),
            MALFORMED,
        )
        .when(F.isnull("row.file_date"), UNDATED)
        .otherwise(LOADED)
    )
    is_loaded = F.col("status") == LOADED
    return lines.withColumn("status", status).select(
        "status",
        *(
            F.when(is_loaded, F.col("row")[name]).alias(name)
            for name in DELIVERY_COLUMNS
        ),
        *(
            F.when(~is_loaded, F.col(name)).alias(name)
            for name in QUARANTINE_SCHEMA.names
        ),
    )


class ExportIngestor:
    """Ingests exports into ``<target>/deliveries``, partitioned by month; quarantines bad lines."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.deliveries = StoredTable(spark, f"{target}/deliveries", DELIVERY_SCHEMA)
        self.quarantine = StoredTable(
            spark,
            f"{target}/quarantined_lines",
            QUARANTINE_SCHEMA,
            partition_by="status",
        )
        self.files = StoredTable(
            spark, f"{target}/ingested_files", _FILES_SCHEMA, "step"
        )

    def ingest(self, folder: str) -> None:
        """Incrementally ingest the new files in an export folder.

        Files are tracked by fully qualified path, however the folder is specified. They are first
        assigned to a step, so a retry after an interruption resumes with exactly the same files.
        """
        listed_df = (
            self.spark.read.format("binaryFile").load(folder).select("path", "length")
        )
        tracked_df = self.files.read().select(
            "path", F.col("length").alias("taken_length")
        )
        joined_df = listed_df.join(tracked_df, "path", "left")
        if changed_file := joined_df.filter(
            F.col("length") != F.col("taken_length")
        ).first():
            raise RequestError(f"{changed_file.path} has changed since it was taken in")
        new_df = joined_df.filter(F.isnull("taken_length"))
        if not new_df.isEmpty():
            step = Step.unique("export")
            self.files.append(
                new_df.select("path", "length", F.lit(step.run_id).alias("step")), step
            )
        for step in map(Step, self.files.partitions()):
            if not self.deliveries.is_finished(step):
                self._store_lines(step)

    def summary(self) -> DataFrame:
        """Count lines per status and month, plus null texts and characters for loaded lines."""
        loaded = self.deliveries.read().groupBy(
            F.lit(LOADED).alias("status"), "file_month"
        )
        rejected = self.quarantine.read().groupBy(
            "status", F.lit(NO_MONTH).alias("file_month")
        )
        return (
            loaded.agg(
                F.count("*").alias("n_rows"),
                F.count_if(F.isnull("file_raw_content")).alias("n_null_text"),
                F.sum(F.length("file_raw_content")).alias("n_chars"),
            )
            .unionByName(
                rejected.agg(F.count("*").alias("n_rows")), allowMissingColumns=True
            )
            .fillna(0)
        )

    def _store_lines(self, step: Step) -> None:
        step_files = self.files.read([step.run_id]).select("path").collect()
        paths = [escape_glob(path) for (path,) in step_files]
        with scratch_space(self.spark) as scratch:
            parsed_df = read_export(self.spark, paths).select("*", file_month())
            lines = scratch.stage(
                rebalance_for_write(parsed_df, "file_month"), "status"
            )
            is_loaded = F.col("status") == LOADED
            for table, condition in (
                (self.quarantine, ~is_loaded),
                (self.deliveries, is_loaded),
            ):
                if not table.is_finished(step):
                    table.append(
                        lines.filter(condition).select(*table.schema.names), step
                    )
