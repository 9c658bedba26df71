"""Vintage analysis: cumulative bad rates of accounts by origination year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bureaumill.functions.convert import to_digit
from bureaumill.functions.text import matches, strip
from bureaumill.operators.reports import (
    PARTNER,
    filter_with_partner,
    filter_valid_reports,
)
from bureaumill.operators.segments import extract_typed_fields

_ACCOUNT_KEY = ("member_number", "account_number")


def compute_vintage_curves(deliveries: DataFrame, min_bad_rating: int = 3) -> DataFrame:
    """Compute the Kaplan-Meier cumulative bad rate per origination year and exit age in months.

    Account histories are left-truncated and right-censored. An account is at risk from its earliest
    observed age until it is first rated ``min_bad_rating`` or worse, or otherwise until its last
    observation. Accounts that enter and exit at the same age have no time at risk and are excluded.
    """
    age = F.col("age_months")
    first_bad_age = F.min(F.when(F.col("rate") >= min_bad_rating, age))
    risk_intervals = (
        _extract_observations(deliveries)
        .groupBy(PARTNER, *_ACCOUNT_KEY, "opened")
        .agg(
            F.min(age).alias("entry"),
            F.coalesce(first_bad_age, F.max(age)).alias("exit"),
            F.when(first_bad_age.isNull(), "good").otherwise("bad").alias("outcome"),
        )
        .filter(F.col("entry") < F.col("exit"))
    )
    events = F.explode(F.create_map("entry", F.lit("entered"), "exit", "outcome"))
    event_types = ("entered", "bad", "good")
    # Aggregate to one row per vintage and age to bound the window partition size.
    event_counts = (
        risk_intervals.select(
            (F.col("opened") / 12).cast("int").alias("vintage"), events
        )
        .groupBy("vintage", F.col("key").alias("age_months"))
        .agg(
            *(
                F.count_if(F.col("value") == event).alias(f"n_{event}")
                for event in event_types
            )
        )
    )
    vintage_window = Window.partitionBy("vintage").orderBy(age)
    n_exits = F.col("n_bad") + F.col("n_good")
    preceding_window = vintage_window.rowsBetween(Window.unboundedPreceding, -1)
    survival = F.product(1 - F.col("n_bad") / F.col("n_at_risk")).over(vintage_window)
    return (
        event_counts.withColumn(
            "n_at_risk", F.sum(F.col("n_entered") - n_exits).over(preceding_window)
        )
        .filter(n_exits > 0)
        .select("vintage", age, "n_at_risk", "n_bad", "n_good")
        .withColumn("cumulative_bad_rate", 1 - survival)
    )


def _extract_observations(deliveries: DataFrame) -> DataFrame:
    fields = [*_ACCOUNT_KEY, "rate_code", "date_opened", "date_reported"]
    trades = extract_typed_fields(
        filter_valid_reports(filter_with_partner(deliveries)),
        "trade_check",
        fields,
        [PARTNER],
    )
    opened_month = _month_number(F.col("date_opened"))
    return trades.select(
        PARTNER,
        *(strip(name).alias(name) for name in _ACCOUNT_KEY),
        opened_month.alias("opened"),
        (_month_number(F.col("date_reported")) - opened_month).alias("age_months"),
        to_digit(F.col("rate_code")).alias("rate"),
    ).filter(
        "member_number <> '' AND account_number <> '' AND rate IS NOT NULL AND age_months >= 0"
    )


def _month_number(year_month: Column) -> Column:
    """Convert a ``yyyyMM`` string to months since year 0, or to null if it is invalid."""
    year = year_month.substr(1, 4).try_cast("int")
    month = year_month.substr(5, 2).try_cast("int")
    return F.when(matches(year_month, "[0-9]{4}(0[1-9]|1[0-2])"), year * 12 + month - 1)
