"""Tables of the typed profile: year-first months, numbers and dates, under stricter rules."""

from pyspark.sql import DataFrame, SparkSession

from bureaumill.layouts.profiles import HEADER, get_profile
from bureaumill.operators.parsing import parse_table
from bureaumill.sources.inputs import read_deliveries


def typed_table(
    spark: SparkSession, data_dir: str, name: str, *options: str
) -> DataFrame:
    """Any table of the typed profile, with any of the profile's options."""
    return parse_table(
        read_deliveries(spark, data_dir), get_profile("typed", *options), name
    )


def typed_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per report with its body and header fields, parsing date columns."""
    return typed_table(spark, data_dir, HEADER)


def typed_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract current and former addresses."""
    return typed_table(spark, data_dir, "address")


def typed_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract aliases and former names."""
    return typed_table(spark, data_dir, "name")


def typed_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract death notices."""
    return typed_table(spark, data_dir, "death")


def typed_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract current and former employment records."""
    return typed_table(spark, data_dir, "employment")


def typed_other_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract other sources of income."""
    return typed_table(spark, data_dir, "other_income")


def typed_bankruptcy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bankruptcies."""
    return typed_table(spark, data_dir, "bankruptcy")


def typed_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract debts in collection."""
    return typed_table(spark, data_dir, "collection")


def typed_secured_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract secured loans."""
    return typed_table(spark, data_dir, "secured_loan")


def typed_legal_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract judgments and other legal items."""
    return typed_table(spark, data_dir, "legal_item")


def typed_marital_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract marital court items."""
    return typed_table(spark, data_dir, "marital_item")


def typed_garnishment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract garnishments."""
    return typed_table(spark, data_dir, "garnishment")


def typed_trade_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract trade lines (credit accounts reported by members)."""
    return typed_table(spark, data_dir, "trade_check")


def typed_chequing_saving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract chequing and savings accounts."""
    return typed_table(spark, data_dir, "chequing_saving")


def typed_foreign_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract foreign bureau inquiries."""
    return typed_table(spark, data_dir, "foreign_bureau")


def typed_inquries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract credit inquiries."""
    return typed_table(spark, data_dir, "inquries")


def typed_local_special_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract local or special service entries; by default only undated ones pass validation."""
    return typed_table(spark, data_dir, "local_special_service")


def typed_consumer_declaration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract statements that consumers added to their own credit file."""
    return typed_table(spark, data_dir, "consumer_declaration")


def typed_bureau_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bureau scores with their reason codes."""
    return typed_table(spark, data_dir, "bureau_score")
