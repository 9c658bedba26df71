"""Exposure and reach metrics for members, the creditors that report to the bureau."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bureaumill.functions.text import is_blank, strip
from bureaumill.operators.frames import broadcast_if_small
from bureaumill.operators.graph import find_root_ancestors
from bureaumill.operators.reports import (
    PARTNER,
    filter_with_partner,
    filter_valid_reports,
)
from bureaumill.operators.segments import extract_typed_fields, extract_typed_hit_fields
from bureaumill.operators.ties import get_latest_hits

# Relative standard error of the approximate distinct partner counts.
REACH_RELATIVE_ERROR = 0.02


def compute_group_exposure(members: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Roll up member counts and trades by ultimate parent, using each partner's latest report."""
    hierarchy = members.select(
        F.col("member_number").alias("node"),
        F.col("parent_member_number").alias("parent"),
    )
    member_groups = find_root_ancestors(hierarchy).toDF(
        "member_number", "group_member_number"
    )
    latest_hits = get_latest_hits(deliveries, ["TC"])
    trades = extract_typed_hit_fields(
        latest_hits, "trade_check", ["member_number", "balance"], keep=[PARTNER]
    )
    exposure = (
        trades.withColumn("member_number", strip("member_number"))
        .join(broadcast_if_small(member_groups), "member_number")
        .groupBy("group_member_number")
        .agg(
            F.count("*").alias("n_trades"),
            F.count_distinct(PARTNER).alias("n_partners"),
            F.sum("balance").alias("total_balance"),
        )
    )
    group_sizes = member_groups.groupBy("group_member_number").agg(
        F.count("*").alias("n_members")
    )
    return group_sizes.join(exposure, "group_member_number", "left").fillna(0)


def estimate_member_reach(deliveries: DataFrame) -> DataFrame:
    """Count inquiries and approximate distinct partners per member, by year and overall.

    The estimate depends only on the set of partners, not on duplicates or row order.
    """
    inquiries = extract_typed_fields(
        filter_valid_reports(filter_with_partner(deliveries)),
        "inquries",
        ["member_number"],
        keep=[PARTNER, "file_date"],
    )
    periods = F.array(F.col("file_date").cast("string").substr(1, 4), F.lit("all"))
    return (
        inquiries.filter(~is_blank(F.col("member_number")))
        .withColumn("member_number", strip("member_number"))
        .withColumn("period", F.explode(periods))
        .groupBy("member_number", "period")
        .agg(
            F.count("*").alias("n_hits"),
            F.approx_count_distinct(PARTNER, REACH_RELATIVE_ERROR).alias(
                "approx_partners"
            ),
        )
    )
