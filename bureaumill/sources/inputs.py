"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from bureaumill.sources.files import Folder
from bureaumill.sources.stored_table import MANIFEST, StoredTable

CATALOG_PREFIX = "table:"

# One row per report delivery, with the five columns the parser reads.
DELIVERY_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("file_name", StringType()),
        StructField("file_date", DateType()),
        StructField("business_partner_id", StringType()),
        StructField("file_raw_content", StringType()),
    ]
)
DELIVERY_COLUMNS = tuple(DELIVERY_SCHEMA.names)
# The delivery schema plus the ingestion timestamp.
LANDED_SCHEMA = StructType(
    [*DELIVERY_SCHEMA, StructField("loaded_at", TimestampNTZType())]
)

INPUT_SCHEMAS = {
    "raw_reports": LANDED_SCHEMA,
    "report_corrections": (
        "change_id bigint, change_type string, id string, file_name string, file_date date, "
        "business_partner_id string, file_raw_content string, received_at timestamp_ntz"
    ),
    "loan_applications": (
        "application_id bigint, business_partner_id string, applied_on date, "
        "product_type string, requested_amount bigint, defaulted boolean"
    ),
    "hit_reviews": (
        "review_id bigint, id string, segment_code string, order_in_segment bigint, "
        "is_genuine boolean"
    ),
    "load_runs": (
        "run_id bigint, profile_name string, begin_year int, begin_month int, end_year int, "
        "end_month int, need_pushed array<string>, already_pushed array<string>, "
        "debug_mode boolean, started_at timestamp_ntz"
    ),
    "bureau_members": (
        "member_number string, name_member string, industry_code string, province string, "
        "parent_member_number string"
    ),
}


def input_path(data_dir: str, table_name: str = "raw_reports") -> str:
    """Return the path of an input table in a data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at ``path`` with the named input table's declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from a data directory."""
    return read_table(spark, input_path(data_dir, table_name), table_name)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw report deliveries from a data directory."""
    return read_input(spark, data_dir, "raw_reports")


def read_source(
    spark: SparkSession, source: str, schema: StructType = DELIVERY_SCHEMA
) -> DataFrame:
    """Read deliveries from Parquet files, a ``StoredTable`` or a catalog table (``table:<name>``).

    Columns missing from the source are null. A ``file_month`` partition column is preserved so
    that month filters can prune partitions.
    """
    if source.startswith(CATALOG_PREFIX):
        table_name = source.removeprefix(CATALOG_PREFIX)
        spark.catalog.refreshTable(table_name)
        table_df = spark.read.table(table_name)
        month_fields = [
            column for column in table_df.schema if column.name == "file_month"
        ]
        return table_df.to(StructType([*schema, *month_fields]))
    if stored_table := get_stored_source(spark, source, schema):
        return stored_table.read()
    return spark.read.schema(schema).parquet(source)


def get_stored_source(
    spark: SparkSession, source: str, schema: StructType = DELIVERY_SCHEMA
) -> StoredTable | None:
    """Return the source as a ``StoredTable``, or None if it is not one."""
    if source.startswith(CATALOG_PREFIX) or not Folder(spark, source).is_folder(
        MANIFEST
    ):
        return None
    return StoredTable(spark, source, schema)


def qualify_source_name(spark: SparkSession, source: str) -> str:
    """Qualify a source name so that it does not depend on the working directory."""
    return source if source.startswith(CATALOG_PREFIX) else Folder(spark, source).uri()
