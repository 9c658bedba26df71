"""Per-report credit features, computed within each row to avoid a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bureaumill.functions.arrays import array_sum
from bureaumill.functions.convert import to_digit
from bureaumill.operators.segments import typed_array

FEATURE_CODES = ("TC", "IQ", "CO", "BP", "BS")
REVOLVING = "R"
RECENT_INQUIRY_DAYS = 90


def get_first_score() -> Column:
    """Return the score from the first accepted score segment in a report's ``hits``."""
    return F.get(typed_array("BS", "product_score"), 0)["product_score"].alias("score")


def build_credit_features(reports: DataFrame, *keep: str) -> DataFrame:
    """Return the ``keep`` columns and the credit features of each report.

    ``reports`` must have a ``hits`` column covering :data:`FEATURE_CODES`.
    """
    trade_fields = (
        "type_code",
        "rate_code",
        "high_credit",
        "terms",
        "balance",
        "past_due",
    )
    segments = reports.withColumns(
        {
            "trades": typed_array("TC", *trade_fields),
            "collections": typed_array("CO", "balance"),
        }
    )
    revolving = F.filter("trades", _has_revolving_limit)
    utilization = F.try_divide(
        array_sum(revolving["balance"]), array_sum(revolving["high_credit"])
    )
    return segments.select(
        *keep,
        _count("trades").alias("n_trades"),
        array_sum(F.col("trades.balance")).alias("total_balance"),
        array_sum(F.col("trades.past_due")).alias("total_past_due"),
        array_sum(F.col("trades.terms")).alias("monthly_payments"),
        utilization.alias("revolving_utilization"),
        F.array_max(F.transform("trades.rate_code", to_digit)).alias("worst_rate"),
        _count(F.filter(typed_array("IQ", "date_inquiry"), _is_recent)).alias(
            "n_inquiries_90d"
        ),
        _count("collections").alias("n_collections"),
        array_sum(F.col("collections.balance")).alias("collection_balance"),
        _count(typed_array("BP", "date_filed")).alias("n_bankruptcies"),
        get_first_score(),
    )


def _count(segments: Column | str) -> Column:
    return F.size(segments).cast("bigint")


def _has_revolving_limit(trade: Column) -> Column:
    is_revolving = trade["type_code"] == REVOLVING
    return is_revolving & trade["balance"].isNotNull() & (trade["high_credit"] > 0)


def _is_recent(inquiry: Column) -> Column:
    return F.datediff("file_date", inquiry["date_inquiry"]).between(
        0, RECENT_INQUIRY_DAYS
    )
