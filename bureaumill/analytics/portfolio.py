"""Balances, arrears and payment behaviour across all reported credit accounts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bureaumill.functions.convert import to_digit
from bureaumill.functions.months import file_month
from bureaumill.functions.text import strip
from bureaumill.operators.hits import with_hits
from bureaumill.operators.reports import (
    PARTNER,
    filter_with_partner,
    filter_valid_reports,
)
from bureaumill.operators.segments import typed_array, extract_typed_fields
from bureaumill.operators.ties import RANKED_ORDER, transform_reports, with_tie_rank

# Revolving, instalment, open and mortgage accounts.
ACCOUNT_TYPES = ("R", "I", "O", "M")
TOTAL_LABEL = "all"

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def summarize_delinquency(deliveries: DataFrame) -> DataFrame:
    """Aggregate trade counts, balances and arrears by month and account type.

    The result includes subtotals and a grand total.
    """
    aggregated = (
        _extract_trades(deliveries, ["balance", "past_due"])
        .groupBy(file_month(), "account_type")
        .agg(
            F.count("*").alias("n_trades"),
            F.count_if(F.col("past_due") > 0).alias("n_past_due"),
            _sum_or_zero("balance").alias("total_balance"),
            _sum_or_zero("past_due").alias("total_past_due"),
        )
    )
    # Cube the few pre-aggregated rows; cubing the trades would expand each one into four rows.
    dimensions = aggregated.columns[:2]
    measures = aggregated.columns[2:]
    totals = aggregated.cube(*dimensions).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    balance = F.col("total_balance")
    return totals.fillna(TOTAL_LABEL, dimensions).withColumn(
        "past_due_share", F.when(balance > 0, F.col("total_past_due") / balance)
    )


def estimate_balance_quantiles(deliveries: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of balances by year and account type."""
    quantiles = F.percentile_approx(
        "balance", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _extract_trades(deliveries, ["balance"])
        .groupBy(F.year("file_date").alias("file_year"), "account_type")
        .agg(
            F.count("balance").alias("n_trades"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
        .filter(F.col("n_trades") > 0)
    )


def compute_roll_rates(deliveries: DataFrame) -> DataFrame:
    """Compute payment rating transition rates between successive monthly account observations."""
    account_key = (PARTNER, "member_number", "account_number")
    trades = typed_array(
        "TC", "member_number", "account_number", "rate_code", "balance"
    )
    with_trade_hits = partial(with_hits, codes=["TC"])
    trades = (
        with_tie_rank(
            transform_reports(
                filter_with_partner(deliveries), with_trade_hits, trades.alias("trades")
            )
        )
        .select(*RANKED_ORDER, F.posexplode("trades").alias("index", "trade"))
        .select(
            *RANKED_ORDER,
            "index",
            strip("trade.member_number").alias("member_number"),
            strip("trade.account_number").alias("account_number"),
            to_digit(F.col("trade.rate_code")).alias("from_rate"),
            "trade.balance",
        )
    )
    has_account_key = (F.col("member_number") != "") & (F.col("account_number") != "")
    latest_state = F.max_by(
        F.struct("from_rate", "balance"), F.struct(*RANKED_ORDER[1:], "index")
    )
    # Aggregate to one row per account and month to bound the window partition size.
    observations = (
        trades.filter(has_account_key & F.isnotnull("from_rate"))
        .groupBy(*account_key, F.trunc("file_date", "month").alias("month"))
        .agg(latest_state.alias("last"))
        .select(*account_key, "month", "last.*")
    )
    next_rate = F.lead("from_rate").over(
        Window.partitionBy(*account_key).orderBy("month")
    )
    transitions = (
        observations.withColumn("to_rate", next_rate)
        .filter(F.isnotnull("to_rate"))
        .groupBy("from_rate", "to_rate")
        .agg(
            F.count("*").alias("n_transitions"),
            _sum_or_zero("balance").alias("from_balance"),
        )
    )
    from_rate_total = F.sum("n_transitions").over(Window.partitionBy("from_rate"))
    return transitions.withColumn(
        "roll_share", F.col("n_transitions") / from_rate_total
    )


def _extract_trades(deliveries: DataFrame, fields: Sequence[str]) -> DataFrame:
    trades = extract_typed_fields(
        filter_valid_reports(deliveries),
        "trade_check",
        ["type_code", *fields],
        keep=["file_date"],
    )
    type_code = F.col("type_code")
    account_type = F.when(type_code.isin(*ACCOUNT_TYPES), type_code).otherwise("other")
    return trades.withColumn("account_type", account_type)


def _sum_or_zero(column_name: str) -> Column:
    return F.coalesce(F.sum(column_name), F.lit(0))
