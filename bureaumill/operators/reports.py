"""Identify valid reports among the source rows and define their sort order.

A *delivery* is any source row. A *report* is a delivery with a date and a body; its *body* runs
from the first ``FULL`` to the end of the text. Duplicate rows count as separate reports.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bureaumill.layouts.header import BODY_START, HEADER_FIELDS

TEXT = "file_raw_content"
PARTNER = "business_partner_id"

# Report order is ascending with nulls first. Rows that tie on all columns are exact duplicates.
DELIVERY_KEY = (PARTNER, "file_date", "id", "file_name")
REPORT_ORDER = (*DELIVERY_KEY, TEXT)


def has_body() -> Column:
    """Return whether a delivery's text contains a report body, or null if the text is null."""
    return F.col(TEXT).contains(BODY_START)


def body() -> Column:
    """Extract the report body from the raw text."""
    return F.substr(TEXT, F.instr(TEXT, BODY_START))


def body_slice(start: int, end: int) -> Column:
    """Extract ``[start:end]`` from the report body without copying the rest of it."""
    return F.substr(TEXT, F.instr(TEXT, BODY_START) + start, F.lit(end - start))


def header_value(field_name: str) -> Column:
    """Parse one header field as it appears in the typed header table."""
    field = {field.name: field for field in HEADER_FIELDS}[field_name]
    return field.kind.read(body_slice(field.start, field.end))


def text_digest() -> Column:
    """Return the SHA-256 digest of a delivery's text, used instead of it in equality checks."""
    return F.unhex(F.sha2(TEXT, 256)).alias("text_digest")


def filter_valid_reports(deliveries: DataFrame) -> DataFrame:
    """Drop deliveries with a missing date, text or body."""
    return deliveries.filter(F.col("file_date").isNotNull() & has_body())


def filter_with_partner(deliveries: DataFrame) -> DataFrame:
    """Keep rows with a non-null partner id."""
    return deliveries.filter(F.col(PARTNER).isNotNull())


def take_first_deliveries(deliveries: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows in report order, independent of the source's layout."""
    # Each task returns its own top N rows, so find the cutoff key before reading any text.
    key = F.struct(*DELIVERY_KEY)
    cutoff_df = (
        deliveries.select(*DELIVERY_KEY)
        .orderBy(*DELIVERY_KEY)
        .limit(limit)
        .agg(F.max(key))
    )
    return (
        deliveries.filter(key <= cutoff_df.scalar()).orderBy(*REPORT_ORDER).limit(limit)
    )
