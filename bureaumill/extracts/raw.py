"""Raw profile extracts: unconverted field values, with a match flag on each segment row."""

from pyspark.sql import DataFrame, SparkSession

from bureaumill.layouts.profiles import HEADER, get_profile
from bureaumill.operators.parsing import parse_table
from bureaumill.sources.inputs import read_deliveries


def raw_table(
    spark: SparkSession, data_dir: str, name: str, *options: str
) -> DataFrame:
    """Extract the named table using the raw profile and the given profile options."""
    return parse_table(
        read_deliveries(spark, data_dir), get_profile("raw", *options), name
    )


def raw_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per report: text, header fields, and each family's hit count and flag list."""
    return raw_table(spark, data_dir, HEADER)


def raw_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract current and former addresses."""
    return raw_table(spark, data_dir, "address")


def raw_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract aliases and former names."""
    return raw_table(spark, data_dir, "name")


def raw_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract death notices."""
    return raw_table(spark, data_dir, "death")


def raw_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract current and former employment records."""
    return raw_table(spark, data_dir, "employment")


def raw_other_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract other sources of income."""
    return raw_table(spark, data_dir, "other_income")


def raw_bankruptcy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bankruptcies."""
    return raw_table(spark, data_dir, "bankruptcy")


def raw_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract debts in collection."""
    return raw_table(spark, data_dir, "collection")


def raw_secured_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract secured loans."""
    return raw_table(spark, data_dir, "secured_loan")


def raw_legal_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract judgments and other legal items."""
    return raw_table(spark, data_dir, "legal_item")


def raw_foreclosure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract foreclosures."""
    return raw_table(spark, data_dir, "foreclosure")


def raw_non_responsibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract non-responsibility notices."""
    return raw_table(spark, data_dir, "non_responsibility")


def raw_marital_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract marital court items."""
    return raw_table(spark, data_dir, "marital_item")


def raw_tax_lien(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tax liens."""
    return raw_table(spark, data_dir, "tax_lien")


def raw_financial_counselor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract credit counselling records."""
    return raw_table(spark, data_dir, "financial_counselor")


def raw_garnishment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract garnishments."""
    return raw_table(spark, data_dir, "garnishment")


def raw_trade_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract trade lines (credit accounts) reported by members."""
    return raw_table(spark, data_dir, "trade_check")


def raw_nonmember_trade_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract trade lines reported by non-members."""
    return raw_table(spark, data_dir, "nonmember_trade_check")


def raw_chequing_saving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract chequing and savings accounts."""
    return raw_table(spark, data_dir, "chequing_saving")


def raw_foreign_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract files and inquiries at foreign bureaus."""
    return raw_table(spark, data_dir, "foreign_bureau")


def raw_inquries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract credit inquiries."""
    return raw_table(spark, data_dir, "inquries")


def raw_local_special_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract local or special service entries."""
    return raw_table(spark, data_dir, "local_special_service")


def raw_consumer_declaration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract statements that consumers added to their own file."""
    return raw_table(spark, data_dir, "consumer_declaration")


def raw_bureau_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bureau scores with their reason codes."""
    return raw_table(spark, data_dir, "bureau_score")
