"""Probability-of-default model for loan applications."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bureaumill.analytics.features import FEATURE_CODES, build_credit_features
from bureaumill.models.classifier import train_and_evaluate
from bureaumill.operators.hits import report_hits
from bureaumill.operators.reports import PARTNER, filter_with_partner
from bureaumill.operators.ties import (
    COMPACT_ORDER,
    transform_reports,
    get_latest_per_group,
)
from bureaumill.operators.timeline import join_as_of
from bureaumill.sources.scratch import checkpoint

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Product types are encoded by feature hashing, so a new type needs no code change.
_PRODUCT_INDICATORS = 16
# Imputed when a report has no score.
_TYPICAL_SCORE = 680
# Scores outside the bureau's range are data errors and must not dominate the fit.
_SCORE_RANGE = (300, 900)


def predict_default_probabilities(
    applications: DataFrame, deliveries: DataFrame, test_from: date, model_folder: str
) -> DataFrame:
    """Train on applications before ``test_from`` and predict ``p_default`` for all applications.

    The model is saved to ``model_folder`` along with its metrics on the later applications.
    """
    split = (
        F.when(F.isnull("defaulted") | F.isnull("applied_on"), UNLABELLED)
        .when(F.col("applied_on") < test_from, TRAIN)
        .otherwise(TEST)
    )
    features_df = add_application_features(
        applications.withColumn("split", split), deliveries
    )
    features = list(_build_features())
    dataset = checkpoint(
        features_df.select(
            "application_id", "split", F.col("defaulted").alias("label"), *features
        )
    )
    examples = dataset.withColumn("count", F.lit(1))
    train_df, test_df = (
        examples.filter(F.col("split") == name) for name in (TRAIN, TEST)
    )
    model = train_and_evaluate(train_df, test_df, features, model_folder)
    return dataset.select(
        "application_id", "split", model.probability().alias("p_default")
    )


def add_application_features(
    applications: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Add model features from the partner's latest report on or before the application date."""
    features_df = transform_reports(
        filter_with_partner(deliveries), _extract_report_features
    )
    daily_df = get_latest_per_group(
        features_df, PARTNER, "file_date", n_reports=F.count("*")
    )
    joined_df = join_as_of(applications, daily_df, PARTNER, "applied_on")
    return joined_df.withColumns(
        {
            name: F.coalesce(value.cast("double"), F.lit(0.0))
            for name, value in _build_features().items()
        }
    )


def _extract_report_features(reports: DataFrame) -> DataFrame:
    return build_credit_features(
        reports.select("*", report_hits(FEATURE_CODES)), *COMPACT_ORDER
    )


def _build_features() -> dict[str, Column]:
    """Return the feature expressions by name. The caller fills nulls with 0."""
    report = F.col("latest")
    age_years = F.datediff("applied_on", report["file_date"]) / 365
    imputed_score = F.coalesce(report["score"], F.lit(_TYPICAL_SCORE))
    score = (_clamp(imputed_score, *_SCORE_RANGE) - _TYPICAL_SCORE) / 100
    product_bucket = F.pmod(F.xxhash64("product_type"), _PRODUCT_INDICATORS)
    return {
        "no_report": report.isNull(),
        "no_score": report["score"].isNull(),
        "score": score,
        "report_age": age_years,
        "stale_score": score * age_years,
        # A partner id with many reports is more likely to be shared by several people.
        "shared_score": score * _log_scale(F.col("n_candidates")),
        "earlier_reports": _log_scale(F.col("n_candidates")),
        "utilization": _clamp(report["revolving_utilization"], 0, 2),
        "worst_rate": report["worst_rate"],
        "trades": _log_scale(report["n_trades"]),
        "balance": _log_scale(report["total_balance"]),
        "past_due": _log_scale(report["total_past_due"]),
        "recent_inquiries": _log_scale(report["n_inquiries_90d"]),
        "collections": _log_scale(report["n_collections"]),
        "bankrupt": report["n_bankruptcies"] > 0,
        "no_amount": F.coalesce("requested_amount", F.lit(0)) <= 0,
        "amount": _log_scale(F.col("requested_amount")),
        **{
            f"product_{index}": product_bucket == index
            for index in range(_PRODUCT_INDICATORS)
        },
    }


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _log_scale(value: Column) -> Column:
    return F.log1p(F.greatest(value, F.lit(0)))
