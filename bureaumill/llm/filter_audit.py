"""Audit how many documents each quality filter removes under every filter order.

Whether a document fails a filter doesn't depend on the order, so each document is evaluated once.
Documents are then grouped by the set of filters they fail, giving at most 32 counts per corpus
subset (``part``). The results for every order are derived from those counts.

The filters apply to the full text:

- A: too few words, based on the row sums of the document-term matrix;
- B: distinct-word ratio too low, based on the matrix's nonzero counts;
- C: ratio of uppercase A-Z to all code points too high;
- D: contains a disallowed symbol;
- E: exact duplicate of a document with a smaller id, anywhere in the table.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import permutations
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bureaumill.llm.term_matrix import SHARD_BYTES, TermMatrix
from bureaumill.sources.scratch import checkpoint, scratch_space

FILTERS = "ABCDE"


@dataclass(frozen=True)
class FilterThresholds:
    """Thresholds a text must meet to pass filters A to D."""

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 3
    unwanted_symbols: str = "#$%&*|"


def evaluate_filters(
    documents: DataFrame,
    group_col: str = "lang",
    thresholds: FilterThresholds = FilterThresholds(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``part``, ``n_words``, ``n_distinct`` and ``fails`` for each row.

    ``fails`` holds the letters of the failed filters. A null text is treated as empty, so it fails
    A and is a duplicate of other empty texts. A null ``group_col`` value becomes an empty ``part``.
    Texts are never truncated and are compared by SHA-256 digest. Duplicate rows count as separate
    documents, but rows with the same id are not duplicates of each other for filter E. Rows with a
    null id are excluded from duplicate detection. Other columns are ignored, and empty input
    produces no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    num_uppercase = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    metadata = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(group_col).cast("string"), F.lit("")).alias("part"),
        (
            100 * num_uppercase
            > thresholds.max_capital_percent * F.length(text).cast("long")
        ).alias("loud"),
        reduce(
            or_, map(text.contains, thresholds.unwanted_symbols), F.lit(False)
        ).alias("unwanted"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    failure_conditions = (
        F.col("n_words") < thresholds.min_words,
        100 * F.col("n_distinct") < thresholds.min_distinct_percent * F.col("n_words"),
        F.col("loud"),
        F.col("unwanted"),
        F.col("doc_id") > F.col("first_id"),
    )
    failed_filters = F.concat_ws("", *map(F.when, failure_conditions, FILTERS)).alias(
        "fails"
    )
    with scratch_space(documents.sparkSession) as scratch:
        totals = TermMatrix(documents, metadata, scratch, shard_bytes).row_totals()
        doc_stats = scratch.stage(totals.select("label.*", "n_words", "n_distinct"))
        # Materialize both sides so AQE can split a skewed group of duplicates in the join.
        duplicate_groups = scratch.stage(
            doc_stats.groupBy("digest")
            .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
            .filter(F.col("first_id") < F.col("last_id"))
        )
        joined_stats = doc_stats.join(duplicate_groups, "digest", "left")
        return checkpoint(
            joined_stats.select(
                "doc_id", "part", "n_words", "n_distinct", failed_filters
            )
        )


def audit_filter_orders(
    filter_results: DataFrame, labels: DataFrame, filters: str = FILTERS
) -> DataFrame:
    """Count evaluated documents per ``part``, ``filter_order`` and 1-based ``step``.

    - ``kept``, ``removed``: remaining after the step, and removed by it;
    - ``redundant``: fail the step's filter but were removed earlier;
    - ``unique_fails``: fail only that filter;
    - ``good_lost``, ``toxic_lost``: removed at this step, with a ``quality`` or ``toxic`` label of 1;
    - ``shapley``: the filter's removals summed over all orders. Divide by the number of orders to
      get its Shapley value.

    ``filters`` may be any subset of the filter letters. Each part gets a row for every order and
    step, even if the counts are zero. A document with a missing or null label is neither good nor
    toxic; if it has multiple label rows, a 1 in any of them counts.
    """
    orders = F.split(F.lit(" ".join(map("".join, permutations(filters)))), " ")
    steps = (
        _count_by_failures(filter_results, labels, filters)
        .withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
        .withColumn("filter", F.substring("filter_order", F.col("step"), 1))
    )
    previous_filters = F.split(F.left("filter_order", F.col("step") - 1), "")
    already_removed = F.exists(
        previous_filters, lambda letter: (letter != "") & F.contains("fails", letter)
    )
    fails_current = F.contains("fails", "filter")
    removed_at_step = fails_current & ~already_removed

    def sum_if(count_col: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    audit = steps.groupBy("part", "filter_order", "step", "filter").agg(
        sum_if("n", ~fails_current & ~already_removed).alias("kept"),
        sum_if("n", removed_at_step).alias("removed"),
        sum_if("n", fails_current & already_removed).alias("redundant"),
        sum_if("n", F.col("fails") == F.col("filter")).alias("unique_fails"),
        sum_if("n_good", removed_at_step).alias("good_lost"),
        sum_if("n_toxic", removed_at_step).alias("toxic_lost"),
    )
    shapley = (
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley")
    )
    return audit.select(*audit.drop("filter").columns, shapley, "filter")


def _count_by_failures(
    filter_results: DataFrame, labels: DataFrame, filters: str
) -> DataFrame:
    label_flags = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bool_or(F.col("quality").cast("int") == 1).alias("good"),
        F.bool_or(F.col("toxic").cast("int") == 1).alias("toxic"),
    )
    failed_filters = F.regexp_replace("fails", f"[^{filters}]", "").alias("fails")
    # Pre-aggregate so that a heavily duplicated id doesn't skew the join.
    labeled_counts = (
        filter_results.groupBy("doc_id", "part", failed_filters)
        .count()
        .join(label_flags, "doc_id", "left")
    )
    return labeled_counts.groupBy("part", "fails").agg(
        F.sum("count").alias("n"),
        *(
            F.sum(F.when(F.col(flag), F.col("count")).otherwise(0)).alias(f"n_{flag}")
            for flag in ("good", "toxic")
        ),
    )
