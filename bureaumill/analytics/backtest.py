"""Backtest how well the bureau score separates good loans from defaults."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bureaumill.analytics.customers import join_applications_to_reports

ALL_YEARS = "all"


def backtest_score_cutoffs(applications: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute approval and bad rates at or above each score cutoff, per year and overall.

    Only applications with a known outcome and a score as of the application date are included.
    ``ks`` and ``auc`` measure the score's discriminatory power in each period, and are null if the
    period has no good or no bad loans. Applications are aggregated by score first, so each window
    partition holds at most one row per five-digit score.
    """
    labeled = applications.filter(F.isnotnull("defaulted"))
    joined = join_applications_to_reports(
        labeled, deliveries, "applied_on", "defaulted"
    )
    year = F.lpad(F.year("applied_on").cast("string"), 4, "0")
    score_counts = (
        joined.filter(F.isnotnull("score"))
        .withColumn("period", F.explode(F.array(year, F.lit(ALL_YEARS))))
        .groupBy("period", F.col("score").alias("cutoff"))
        .agg(
            F.count_if("defaulted").alias("bad"),
            F.count_if(~F.col("defaulted")).alias("good"),
        )
    )
    period_window = Window.partitionBy("period")
    cutoff_window = period_window.orderBy(F.desc("cutoff"))
    cumulative_counts = score_counts.select(
        "*",
        *(
            F.sum(name).over(cutoff_window).alias(f"{name}_approved")
            for name in ("good", "bad")
        ),
        *(
            F.sum(name).over(period_window).alias(f"all_{name}")
            for name in ("good", "bad")
        ),
    )

    n_approved = F.col("good_approved") + F.col("bad_approved")
    cdf_diff = F.try_divide("good_approved", "all_good") - F.try_divide(
        "bad_approved", "all_bad"
    )
    # For AUC, each bad loan is outranked by the good loans with a higher score; ties count as half.
    concordance = F.try_divide(F.col("good_approved") - F.col("good") / 2, "all_good")
    return cumulative_counts.select(
        "period",
        "cutoff",
        n_approved.alias("n_approved"),
        F.col("bad_approved").alias("n_bad_approved"),
        (n_approved / (F.col("all_good") + F.col("all_bad"))).alias("approval_rate"),
        (F.col("bad_approved") / n_approved).alias("bad_rate"),
        F.max(F.abs(cdf_diff)).over(period_window).alias("ks"),
        F.sum(concordance * F.try_divide("bad", "all_bad"))
        .over(period_window)
        .alias("auc"),
    )
