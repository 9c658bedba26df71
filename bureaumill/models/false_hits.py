"""Estimate the probability that a marker hit is a genuine segment rather than a false positive.

The field rules validate only a hit's own text. This model adds context: whether the hit starts a
line, whether it lies inside another segment, and whether the header declares it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bureaumill.functions.convert import to_integer
from bureaumill.layouts.header import HEADER_WIDTH
from bureaumill.layouts.profiles import get_profile
from bureaumill.layouts.segments import ALL_CODES, LINE_WIDTH
from bureaumill.layouts.tables import SegmentTable
from bureaumill.models.classifier import train_and_evaluate
from bureaumill.operators.hits import (
    extract_segment_code,
    declared_count,
    explode_located_hits,
    with_located_hits,
)
from bureaumill.operators.overlap import hit_end
from bureaumill.operators.reports import header_value
from bureaumill.operators.ties import RANKED_ORDER, transform_reports, with_tie_rank
from bureaumill.operators.verdicts import dispatch_by_table
from bureaumill.sources.scratch import checkpoint

HIT_KEY = ("id", "segment_code", "order_in_segment")

# Boolean features of a hit, in bitmask order. Nulls are treated as false.
TRAITS = (
    "starts_line",
    "in_header",
    "in_line_with_earlier",
    "in_line_with_later",
    "inside_previous",
    "covers_next",
    "is_last",
    "passes_rules",
    "is_declared",
    "none_declared",
)

# With both options, the typed rules cover all codes except FB and accept dated entries.
_ALL_TYPED_RULES = get_profile("typed", "dormant", "year_first")


def predict_genuine_probabilities(
    deliveries: DataFrame, reviews: DataFrame, test_from: date, model_folder: str
) -> DataFrame:
    """Train on hit reviews for reports before ``test_from`` and predict ``p_genuine`` for all hits.

    Each review is one example. The model is saved to ``model_folder`` along with its metrics on
    the reviews for later reports.
    """
    hits = checkpoint(extract_hit_traits(deliveries))
    features = _build_features()
    labels = (
        reviews.groupBy(*HIT_KEY, F.col("is_genuine").alias("label")).count().dropna()
    )
    # Trait combinations are bounded, so the aggregated training set doesn't grow with the reviews.
    examples = checkpoint(
        hits.join(labels, list(HIT_KEY))
        .groupBy(
            (F.col("file_date") < test_from).alias("early"),
            "segment_code",
            "traits",
            "label",
        )
        .agg(F.sum("count").alias("count"))
    ).withColumns(features)
    train_df = examples.filter("early")
    test_df = examples.filter(~F.col("early"))
    model = train_and_evaluate(train_df, test_df, list(features), model_folder)
    scored_df = hits.withColumns(features).withColumn("p_genuine", model.probability())
    return scored_df.select(*HIT_KEY, "file_date", "p_genuine")


def extract_hit_traits(deliveries: DataFrame) -> DataFrame:
    """Return each distinct hit with its ``traits`` bitmask from the latest report containing it."""
    # Reduce hits to their traits first, so that ranking the reports doesn't shuffle the text.
    traits = F.transform("hits", _with_context_traits).alias("hits")
    counter = header_value("segment_counter").alias("counter")
    ranked_df = with_tie_rank(
        transform_reports(deliveries, with_located_hits, traits, counter)
    )
    keyed_df = ranked_df.withColumn("position", F.struct(*RANKED_ORDER))
    hits = explode_located_hits(
        keyed_df, keep=["id", "file_date", "position", "counter"]
    )
    n_declared = to_integer(declared_count(F.col("counter"), F.col("segment_code")))
    is_declared = F.col("order_in_segment") <= n_declared
    header_bits = _bits(is_declared=is_declared, none_declared=n_declared == 0)
    return (
        hits.withColumn("traits", F.col("traits") + header_bits)
        .groupBy(*HIT_KEY)
        .agg(
            *(
                F.max_by(name, "position").alias(name)
                for name in ("file_date", "traits")
            )
        )
    )


def _with_context_traits(hit: Column, index: Column) -> Column:
    """Reduce a located hit to its code and a bitmask of traits from its text and neighbours."""
    text = hit["segment_text"]
    offset = hit["hit_offset"]

    def get_neighbour(distance: int) -> Column:
        return F.get("hits", index + distance)

    def is_aligned_with(*distances: int) -> Column:
        gaps = (
            (get_neighbour(distance)["hit_offset"] - offset) for distance in distances
        )
        return F.least(*(F.pmod(gap, LINE_WIDTH) for gap in gaps)) == 0

    traits = _bits(
        starts_line=offset % LINE_WIDTH == 0,
        in_header=offset < HEADER_WIDTH,
        in_line_with_earlier=is_aligned_with(-1, -2),
        in_line_with_later=is_aligned_with(1, 2),
        inside_previous=hit_end(get_neighbour(-1)) > offset,
        covers_next=hit_end(hit) > get_neighbour(1)["hit_offset"],
        is_last=get_neighbour(1).isNull(),
        passes_rules=dispatch_by_table(
            _ALL_TYPED_RULES.tables.values(), SegmentTable.keeps, text
        ),
    )
    return F.struct(
        extract_segment_code(text).alias("segment_text"), traits.alias("traits")
    )


def _bits(**traits: Column) -> Column:
    return sum(
        F.when(flag, 1 << TRAITS.index(name)).otherwise(0)
        for name, flag in traits.items()
    )


def _build_features() -> dict[str, Column]:
    """Return the feature expressions by name, over the output of :func:`extract_hit_traits`."""
    return {
        **{
            name: F.getbit("traits", F.lit(bit)).cast("int")
            for bit, name in enumerate(TRAITS)
        },
        **{
            f"is_{code}": (F.col("segment_code") == code).cast("int")
            for code in ALL_CODES
        },
    }
