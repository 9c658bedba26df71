"""Tests for model quality on held-out data and for data leakage."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bureaumill.models import queries
from bureaumill.models.borrowers import cluster_credit_profiles
from bureaumill.models.classifier import QUALITY_FILE, Classifier
from bureaumill.models.default_risk import (
    add_application_features,
    predict_default_probabilities,
)
from bureaumill.models.false_hits import HIT_KEY, predict_genuine_probabilities
from bureaumill.operators.frames import create_lookup_df
from bureaumill.periods import MODEL_TEST_FROM
from bureaumill.sources.inputs import read_deliveries, read_input
from bureaumill.sql_statements import expand_sql
from tests.builders import make_deliveries_df, delivery, header, score
from tests.compare import assert_tables_equal, row_multiset, run_sql


def area_under_roc(labels: pd.Series, probabilities: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (probabilities.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def read_quality_metrics(model_dir: str) -> dict:
    return json.loads(Path(model_dir, QUALITY_FILE).read_text())


def test_default_risk_quality_on_out_of_time_holdout(spark, large_dir, target):
    applications_df = read_input(spark, large_dir, "loan_applications")
    deliveries_df = read_deliveries(spark, large_dir)
    scored_df = predict_default_probabilities(
        applications_df, deliveries_df, MODEL_TEST_FROM, target
    )
    test_pdf = (
        scored_df.join(applications_df, "application_id")
        .where("split = 'test'")
        .toPandas()
    )
    auc = area_under_roc(test_pdf.defaulted, test_pdf.p_default)
    assert auc >= 0.72
    assert test_pdf.p_default.mean() == pytest.approx(
        test_pdf.defaulted.mean(), abs=0.05
    )
    assert read_quality_metrics(target)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )

    probability_col = Classifier.load(spark, target).probability()
    rescored_df = add_application_features(applications_df, deliveries_df).select(
        "application_id", probability_col
    )
    assert row_multiset(rescored_df) == row_multiset(scored_df.drop("split"))


def test_default_risk_has_no_leakage_from_test_labels_or_future_reports(
    spark, small_dir, target
):
    applications_df = read_input(spark, small_dir, "loan_applications")
    applications_df = applications_df.where("applied_on < '2024-07-01'")
    deliveries_df = read_deliveries(spark, small_dir)
    flipped_labels_df = applications_df.withColumn(
        "defaulted", F.col("defaulted") != (F.col("applied_on") >= MODEL_TEST_FROM)
    )
    past_deliveries_df = deliveries_df.where("file_date < '2024-07-01'")
    expected_df = predict_default_probabilities(
        applications_df, deliveries_df, MODEL_TEST_FROM, f"{target}/1"
    )
    actual_df = predict_default_probabilities(
        flipped_labels_df, past_deliveries_df, MODEL_TEST_FROM, f"{target}/2"
    )
    assert row_multiset(expected_df) == row_multiset(actual_df)


def test_every_application_gets_a_probability(spark, damaged_dir):
    scored_df = queries.default_risk_model(spark, damaged_dir)
    expected_splits = run_sql(
        damaged_dir,
        "SELECT application_id, CASE "
        "WHEN defaulted IS NULL OR applied_on IS NULL THEN 'unlabelled' "
        "WHEN applied_on < '2024-01-01' THEN 'train' ELSE 'test' END AS split "
        "FROM loan_applications",
    )
    assert_tables_equal(
        scored_df.where("p_default BETWEEN 0 AND 1").drop("p_default"), expected_splits
    )


def test_single_class_model_predicts_smoothed_base_rate(spark):
    rows = [(1.0, False, 1), (2.0, False, 1)]
    train_df = create_lookup_df(spark, rows, "x double, label boolean, count int")
    model = Classifier.fit(train_df, ["x"])
    assert [row[0] for row in train_df.select(model.probability()).collect()] == [
        0.25,
        0.25,
    ]
    assert model.evaluate(train_df).area_under_roc is None


def test_false_hit_classifier_quality_on_out_of_time_holdout(spark, large_dir, target):
    labels_df = read_input(spark, large_dir, "hit_reviews").dropna()
    deliveries_df = read_deliveries(spark, large_dir)
    scored_df = predict_genuine_probabilities(
        deliveries_df, labels_df, MODEL_TEST_FROM, target
    )
    holdout_df = scored_df.where(F.col("file_date") >= MODEL_TEST_FROM)
    test_pdf = holdout_df.join(labels_df, list(HIT_KEY)).toPandas()
    assert area_under_roc(test_pdf.is_genuine, test_pdf.p_genuine) >= 0.94
    assert read_quality_metrics(target)["n_examples"] == len(test_pdf)


def test_every_distinct_hit_gets_a_probability(spark, damaged_dir):
    scored_df = queries.false_hit_classifier(spark, damaged_dir).where(
        "p_genuine BETWEEN 0 AND 1"
    )
    hits_sql = expand_sql(
        "SELECT id, segment_code, order_in_segment, arg_max(file_date, report_no) AS file_date "
        "FROM hits GROUP BY ALL"
    )
    assert_tables_equal(scored_df.drop("p_genuine"), run_sql(damaged_dir, hits_sql))


def test_identical_borrowers_share_one_cluster(spark, target):
    rows = [delivery(f"{n}", header() + score(700), partner=f"P{n}") for n in range(3)]
    clustered_df = cluster_credit_profiles(make_deliveries_df(spark, rows), target)
    assert [row.cluster for row in clustered_df.collect()] == [0, 0, 0]
