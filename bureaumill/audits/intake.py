"""Data quality metrics for delivered rows before parsing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bureaumill.functions.months import file_month
from bureaumill.layouts.header import HEADER_WIDTH
from bureaumill.operators.reports import (
    DELIVERY_KEY,
    TEXT,
    body_slice,
    has_body,
    text_digest,
)


def compute_intake_funnel(deliveries: DataFrame) -> DataFrame:
    """Count rows, ids, and null, bodiless, usable, truncated, duplicate and late rows per month.

    Duplicates are detected by a hash of the text to avoid shuffling the text itself.
    """
    conditions = {
        "n_null_text": F.isnull(TEXT),
        "n_no_body": ~has_body(),
        "n_with_body": has_body(),
        "n_short_header": has_body()
        & (body_slice(HEADER_WIDTH - 1, HEADER_WIDTH) == ""),
        "n_late": F.col("loaded_at").cast("date") > F.last_day("file_date"),
    }
    distinct_rows = deliveries.groupBy(*DELIVERY_KEY, text_digest()).agg(
        F.count("*").alias("n_rows"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    totals = {name: F.sum(name).alias(name) for name in ("n_rows", *conditions)}
    return distinct_rows.groupBy(file_month()).agg(
        totals["n_rows"],
        F.count_distinct("id").alias("n_ids"),
        totals["n_null_text"],
        totals["n_no_body"],
        totals["n_with_body"],
        totals["n_short_header"],
        F.sum(F.col("n_rows") - 1).alias("n_repeats"),
        totals["n_late"],
    )
