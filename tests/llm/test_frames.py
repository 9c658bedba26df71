"""Tests for joins whose key count exceeds the broadcast limit."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from bureaumill.llm.frames import (
    select_keyed_texts,
    prefilter_by_key,
    split_by_key_filter,
    join_sparse_findings,
    without,
)
from bureaumill.llm.memory import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    limit_arrow_batch_size,
)
from bureaumill.operators.bitmaps import MAX_BITMAP_SETTING
from tests.llm.corpus import (
    make_documents_df,
    get_physical_plan,
    with_conflicting_columns,
)


@pytest.fixture
def no_room_for_keys(monkeypatch):
    monkeypatch.setattr("bureaumill.llm.frames.MAX_BROADCAST_ROWS", 1)


def test_prefilter_keeps_all_matches_and_few_false_positives_without_shuffle(
    spark, no_room_for_keys
):
    df = spark.range(100_000).toDF("doc_id")
    is_match = F.col("doc_id") % 10 == 0
    prefiltered_df = prefilter_by_key(df, df.filter(is_match))
    assert prefiltered_df.filter(is_match).count() == 10_000
    assert prefiltered_df.filter(~is_match).count() < 3_500
    assert "hashpartitioning" not in get_physical_plan(prefiltered_df)


@pytest.mark.parametrize("max_bytes", [0, 4096])
def test_disabled_or_saturated_bitmap_drops_no_rows(spark, max_bytes):
    session = spark.newSession()
    session.conf.set(MAX_BITMAP_SETTING, max_bytes)
    df = session.range(100_000).toDF("doc_id")
    candidates_df, unmatched_df = split_by_key_filter(df, df.filter("doc_id < 50000"))
    assert unmatched_df.filter("doc_id < 50000").isEmpty()
    assert candidates_df.count() + unmatched_df.count() == 100_000


def test_anti_join_is_exact_with_nulls_and_duplicates(spark, no_room_for_keys):
    excluded_rows = [(None, "a"), (1, None), (2, "b"), (2, "b")]
    expected_rows = [(None, "b"), (2, "c"), (3, "a"), (3, "a"), (4, None)]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, excluded_rows + expected_rows)
    )
    documents_df = documents_df.withColumns(
        {name: F.lit(0) for name in ("key_hash", "block", "marks")}
    )
    result_df = without(
        documents_df, select_keyed_texts(make_documents_df(spark, excluded_rows))
    )
    assert result_df.dtypes == documents_df.dtypes
    assert Counter(row[:2] for row in result_df.collect()) == Counter(expected_rows)


def test_texts_without_findings_bypass_join(spark):
    documents_df = make_documents_df(spark, [(n, f"text {n}") for n in range(1000)])
    findings_df = (
        select_keyed_texts(documents_df)
        .filter("doc_id < 10")
        .withColumnRenamed("text", "found")
    )
    result_df = join_sparse_findings(documents_df, findings_df, "found")
    assert sorted(row.doc_id for row in result_df.collect() if row.found) == list(
        range(10)
    )
    branches = result_df._jdf.queryExecution().optimizedPlan().children()
    assert ["version" in branches.apply(n).toString() for n in range(2)] == [
        True,
        False,
    ]
    assert (
        result_df.count() == 1000
        and split_by_key_filter(documents_df, findings_df)[0].count() < 15
    )


@pytest.mark.parametrize("own, expected", [(None, str(BATCH_BYTES)), ("1g", "1g")])
def test_limits_arrow_batch_size_unless_already_configured(spark, own, expected):
    session = spark.newSession()
    if own:
        session.conf.set(BATCH_BYTES_SETTING, own)
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == expected
