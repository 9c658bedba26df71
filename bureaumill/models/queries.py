"""Queries that fit models on a data directory's tables and save them in the checkpoint folder."""

from pyspark.sql import DataFrame, SparkSession

from bureaumill.models.borrowers import cluster_credit_profiles
from bureaumill.models.default_risk import predict_default_probabilities
from bureaumill.models.false_hits import predict_genuine_probabilities
from bureaumill.periods import MODEL_TEST_FROM
from bureaumill.sources.inputs import read_deliveries, read_input
from bureaumill.sources.scratch import new_scratch_path


def default_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan application with its predicted probability of default."""
    return predict_default_probabilities(
        read_input(spark, data_dir, "loan_applications"),
        read_deliveries(spark, data_dir),
        MODEL_TEST_FROM,
        new_scratch_path(spark, "default-risk"),
    )


def false_hit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each marker hit with its predicted probability of being a genuine segment."""
    return predict_genuine_probabilities(
        read_deliveries(spark, data_dir),
        read_input(spark, data_dir, "hit_reviews"),
        MODEL_TEST_FROM,
        new_scratch_path(spark, "false-hits"),
    )


def borrower_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored partner with its credit profile cluster, numbered by ascending score."""
    return cluster_credit_profiles(
        read_deliveries(spark, data_dir), new_scratch_path(spark, "borrowers")
    )
