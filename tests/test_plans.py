"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from bureaumill.catalog import get_builtin_queries
from bureaumill.operators.joins import join_summary

QUERIES = get_builtin_queries()
PER_REPORT_QUERIES = [
    "typed_trade_check",
    "typed_address",
    "report_credit_features",
    "marker_counts",
    "overlap_free_segments",
]
AGGREGATE_QUERIES = [
    "delinquency_by_month",
    "score_stability",
    "approx_member_reach",
    "profile_yield_comparison",
    "segment_counter_reconciliation",
]
ORDERED_QUERIES = [
    "raw_trade_check",
    "trade_roll_rates",
    "public_record_timeline",
    "partner_latest_profile",
    "address_history",
    "score_migration",
    "application_report_asof",
    "header_address_join",
]


@pytest.fixture
def plan_of(spark, tiny_dir, capsys, monkeypatch):
    """Return a function that captures a query's checkpoint and write plans, then its final plan."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def print_plan(df: DataFrame) -> DataFrame:
        df.explain("formatted")
        return df

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(print_plan(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(print_plan(df)))
    )

    def capture_plans(name: str) -> str:
        print_plan(QUERIES[name](spark, tiny_dir))
        return capsys.readouterr().out

    return capture_plans


def count_shuffles(plan: str, column: str = "") -> int:
    """Count the Exchange nodes whose input includes `column`, or all of them by default."""
    return sum(
        column in inputs for inputs in re.findall(r"\) Exchange\nInput .*", plan)
    )


@pytest.mark.parametrize("name", PER_REPORT_QUERIES)
def test_per_report_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize("name", PER_REPORT_QUERIES + AGGREGATE_QUERIES)
def test_report_text_is_scanned_and_searched_once(plan_of, name):
    plan = plan_of(name)
    assert plan.count("ReadSchema") == 1
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "name",
    [*AGGREGATE_QUERIES, *ORDERED_QUERIES, "report_intake_funnel", "flag_link_audit"],
)
def test_report_text_is_not_shuffled_except_as_tiebreaker(plan_of, name):
    plan = plan_of(name)
    assert count_shuffles(plan) and not count_shuffles(plan, "file_raw_content")


@pytest.mark.parametrize(
    "name", ["raw_header", "raw_monthly_load", "raw_selected_header"]
)
def test_raw_headers_and_loads_search_and_shuffle_report_text_once(plan_of, name):
    plan = plan_of(name)
    assert (
        plan.count("regexp_extract_all")
        == count_shuffles(plan, "file_raw_content")
        == 1
    )


@pytest.mark.parametrize(
    "name", ["raw_address", "flag_link_audit", "header_address_join"]
)
def test_hits_are_searched_and_numbered_once(plan_of, name):
    plan = plan_of(name)
    assert plan.count("regexp_extract_all") == count_shuffles(plan, "order_range") == 1
    assert plan.count("partial_bitmap_construct_agg") == 1


def test_typed_monthly_load_does_not_shuffle_reports_or_hits(plan_of):
    plan = plan_of("typed_monthly_load")
    assert "mfile" in plan and "segment_text" in plan
    assert not any(
        count_shuffles(plan, column)
        for column in ("file_raw_content", "mfile", "segment_text")
    )


@pytest.mark.parametrize("name", ["trade_roll_rates", "public_record_timeline"])
def test_selecting_latest_rows_avoids_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "order_range" not in plan and not count_shuffles(plan, "hits#")


@pytest.mark.parametrize(
    "name",
    [*AGGREGATE_QUERIES, *ORDERED_QUERIES, "run_request_check", "load_coverage_audit"],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(plan_of, name):
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan_of(name))


def test_month_filter_is_pushed_down_to_scan(plan_of):
    assert "GreaterThanOrEqual(file_date,2024-02-01)" in plan_of("scan_month")


def test_typed_table_scan_is_pruned_to_three_columns(plan_of):
    expected_read_schema = (
        "ReadSchema: struct<id:string,file_date:date,file_raw_content:string>"
    )
    assert expected_read_schema in plan_of("typed_trade_check")


def test_range_boundaries_are_not_copied_into_rows(plan_of):
    assert "cut_points" not in plan_of("raw_address")


def test_join_summary_uses_adaptive_skew_join(spark, capsys):
    session = spark.newSession()
    # Lower the thresholds so that a few megabytes of data trigger skew join handling.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    skewed_df = session.range(400_000, numPartitions=8).selectExpr(
        "id", "if(id % 4 = 0, id, 0) AS key"
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 400_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "typed_header",
        "typed_trade_check",
        "raw_header",
        "trade_roll_rates",
        *AGGREGATE_QUERIES,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, tiny_dir, capsys, name):
    session = spark.newSession()
    # Disable AQE because adaptive plans only generate code at execution time.
    session.conf.set("spark.sql.adaptive.enabled", False)
    QUERIES[name](session, tiny_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )
