"""Compare marker hits with the segments accepted by each profile and declared in the headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bureaumill.functions.months import file_month
from bureaumill.functions.text import matches
from bureaumill.layouts.header import COUNT_WIDTH, COUNTER_SLOTS
from bureaumill.layouts.profiles import RAW, TYPED, Profile
from bureaumill.layouts.segments import SEGMENTS
from bureaumill.operators.frames import create_lookup_df
from bureaumill.operators.hits import (
    code_array,
    extract_segment_code,
    declared_count,
    explode_hits,
    hit_counts,
)
from bureaumill.operators.markers import hidden_texts
from bureaumill.operators.reports import body, header_value, filter_valid_reports
from bureaumill.operators.verdicts import kept_by


def compare_profile_yields(
    deliveries: DataFrame, raw: Profile = RAW, typed: Profile = TYPED
) -> DataFrame:
    """Count hits per code, and how many are accepted by both profiles, only one, or neither."""
    in_raw = F.col("in_raw")
    in_typed = F.col("in_typed")
    counts = (
        explode_hits(filter_valid_reports(deliveries), keep=())
        .select(
            "segment_code",
            kept_by(raw).alias("in_raw"),
            kept_by(typed).alias("in_typed"),
        )
        .groupBy("segment_code")
        .agg(
            F.count("*").alias("n_hits"),
            F.count_if(in_raw & in_typed).alias("n_both"),
            F.count_if(in_raw & ~in_typed).alias("n_raw_only"),
            F.count_if(~in_raw & in_typed).alias("n_typed_only"),
            F.count_if(~in_raw & ~in_typed).alias("n_neither"),
        )
    )
    family_rows = ((code, segment.family) for code, segment in SEGMENTS.items())
    family_lookup = create_lookup_df(
        deliveries.sparkSession, family_rows, "segment_code string, family string"
    )
    return family_lookup.join(counts, "segment_code", "left").fillna(0)


def reconcile_segment_counts(deliveries: DataFrame) -> DataFrame:
    """Compare declared counts with hits per month and code, for reports with a parseable counter.

    More hits than declared suggest false positives; fewer suggest truncated or missing segments.
    """
    counter = header_value("segment_counter")
    has_valid_counter = matches(counter, f"[0-9]{{{COUNT_WIDTH * len(COUNTER_SLOTS)}}}")
    reports = filter_valid_reports(deliveries).filter(has_valid_counter)
    counts_by_code = reports.select(
        file_month(), counter.alias("counter"), hit_counts()
    ).select(
        "file_month",
        "counter",
        F.posexplode_outer("hit_counts").alias("index", "found"),
    )
    n_declared = F.col("declared")
    n_found = F.col("found")
    return (
        counts_by_code.withColumn("segment_code", code_array()[F.col("index")])
        .withColumn(
            "declared",
            declared_count(F.col("counter"), F.col("segment_code")).cast("int"),
        )
        .groupBy("file_month", "segment_code")
        .agg(
            F.count("*").alias("n_reports"),
            F.sum(n_declared).alias("n_declared"),
            F.sum(n_found).alias("n_hits"),
            F.count_if(n_found > n_declared).alias("n_reports_over"),
            F.count_if(n_found < n_declared).alias("n_reports_under"),
        )
    )


def count_hidden_segments(deliveries: DataFrame) -> DataFrame:
    """Count undetected segments per month and code, and how many each profile would accept.

    Most markers start with a space, so a segment is missed when the previous one ends in a line
    feed. These segments produce no hits, so they appear in neither the tables nor the rejects.
    """
    hidden_segments = filter_valid_reports(deliveries).select(
        file_month(), F.explode(hidden_texts(body())).alias("segment_text")
    )
    classified = hidden_segments.withColumns(
        {"in_raw": kept_by(RAW), "in_typed": kept_by(TYPED)}
    )
    return classified.groupBy(
        "file_month", extract_segment_code(F.col("segment_text")).alias("segment_code")
    ).agg(
        F.count("*").alias("n_hidden"),
        F.count_if("in_raw").alias("n_lost_raw"),
        F.count_if("in_typed").alias("n_lost_typed"),
    )
