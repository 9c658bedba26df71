"""Split a report into non-overlapping segments.

A greedy left-to-right scan selects each hit that starts after the header and after the end of the
previously selected hit. This removes false-positive marker matches by position alone, without
field validation. The scan runs within each report's array, so it needs no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bureaumill.layouts.header import HEADER_WIDTH
from bureaumill.operators.hits import (
    extract_segment_code,
    segment_property,
    with_located_hits,
)


def hit_end(hit: Column) -> Column:
    """Return the end offset of a located hit's last field."""
    return hit["hit_offset"] + segment_property(
        extract_segment_code(hit["segment_text"]), "width"
    )


def select_non_overlapping_hits(
    reports: DataFrame, keep: Sequence[str] = ("id", "file_date")
) -> DataFrame:
    """Return one row per selected hit, with the number of false positives that start inside it."""
    hits = F.col("hits")
    selected_indexes = F.col("taken")

    def build_hit_struct(hit_index: Column, position: Column) -> Column:
        hit = F.get(hits, hit_index)
        next_index = F.coalesce(F.get(selected_indexes, position + 1), F.size(hits))
        return F.struct(
            (position + 1).cast("bigint").alias("order_in_report"),
            extract_segment_code(hit["segment_text"]).alias("segment_code"),
            hit["hit_offset"].cast("bigint").alias("hit_offset"),
            (next_index - hit_index - 1).cast("bigint").alias("n_swallowed"),
        )

    scanned_df = with_located_hits(reports).withColumn(
        "taken", _non_overlapping_indexes(hits)
    )
    return scanned_df.select(
        *keep, F.inline(F.transform(selected_indexes, build_hit_struct))
    )


def _non_overlapping_indexes(hits: Column) -> Column:
    """Return the array indexes of the located hits selected by the greedy scan.

    Indexes are accumulated in a string because an array would be copied element by element at
    every step.
    """

    def make_state(min_offset: Column, selected_indexes: Column) -> Column:
        return F.struct(min_offset.alias("free_from"), selected_indexes.alias("taken"))

    def update_state(state: Column, index: Column) -> Column:
        hit = F.get(hits, index)
        next_state = make_state(
            hit_end(hit), F.concat_ws(" ", state["taken"], index.cast("string"))
        )
        return F.when(hit["hit_offset"] >= state["free_from"], next_state).otherwise(
            state
        )

    indexes = F.transform(hits, lambda _, index: index)
    initial_state = make_state(F.lit(HEADER_WIDTH), F.lit(None).cast("string"))
    return F.split(
        F.aggregate(indexes, initial_state, update_state)["taken"], " "
    ).cast("array<int>")
