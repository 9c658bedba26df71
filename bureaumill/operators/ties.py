"""Compare reports in report order without shuffling every report's text.

The text is the final tie-breaker in report order. It is a hundred times larger than the other sort
columns, but only matters for the few reports with a duplicate delivery key. A pass over the key
columns flags those keys in a bounded-size bitmap, and only flagged reports retain their text. As
the bitmap saturates, false positives cause more text to be shuffled but do not affect results.
For larger inputs, reports with row locations can be flagged exactly by location instead. Jobs that
explode a report into many rows also replace the tie-breaker text with its rank.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bureaumill.operators.bitmaps import BLOCK_BITS, max_bitmap_bits, with_bitmap_flag
from bureaumill.operators.frames import union_all
from bureaumill.operators.hits import report_hits
from bureaumill.operators.joins import join_summary
from bureaumill.operators.places import (
    ROW,
    flag_duplicates_in_batches,
    with_row_locations,
)
from bureaumill.operators.reports import (
    DELIVERY_KEY,
    PARTNER,
    TEXT,
    filter_with_partner,
    filter_valid_reports,
)
from bureaumill.sources.scratch import Materializer, checkpoint

TIE_TEXT = "tie_text"
# Sort columns equivalent to report order for the output of comparable_reports.
COMPACT_ORDER = (*DELIVERY_KEY, TIE_TEXT)
TIE_RANK = "tie_rank"
# Sort columns equivalent to report order for the output of with_tie_rank.
RANKED_ORDER = (*DELIVERY_KEY, TIE_RANK)

# Maximum number of texts per key to sort in a single task.
MAX_TIED_TEXTS = 50_000

_BITS_PER_ROW = 4
_NUM_PIVOTS = 32
_TIE_GROUP_KEY = ["tie_key", TIE_RANK]


def flag_possible_duplicates(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Add ``may_repeat``, which is true for all rows with duplicate keys and a few false positives.

    The bitmap is built once and sized from ``n_rows``, which defaults to ``df.count()``.
    """
    n_rows = df.count() if n_rows is None else n_rows
    hashed_df = df.withColumn("key_hash", F.xxhash64(*keys))
    duplicate_keys_df = hashed_df.groupBy("key_hash").count().filter(F.col("count") > 1)
    return with_bitmap_flag(
        hashed_df, duplicate_keys_df, n_rows * _BITS_PER_ROW, "may_repeat"
    )


def comparable_reports(deliveries: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Return reports with ``tie_text``: the text if it may be needed to break a tie, else null."""
    return _with_tie_text(flag_possible_duplicates(deliveries, DELIVERY_KEY, n_rows))


def with_row_locations_if_large(deliveries: DataFrame, n_rows: int) -> DataFrame:
    """Add row locations, where available, if the input is too large for a single key bitmap."""
    exceeds_capacity = (
        BLOCK_BITS <= max_bitmap_bits(deliveries.sparkSession) < n_rows * _BITS_PER_ROW
    )
    return with_row_locations(deliveries) if exceeds_capacity else deliveries


def transform_comparable_reports(
    deliveries: DataFrame,
    n_rows: int,
    transform: Callable[[DataFrame], DataFrame],
    materialize: Materializer,
) -> DataFrame:
    """``describe(comparable_reports(deliveries))``, where it takes each report on its own.

    Placed deliveries are described and stored wave by wave, so that each text is still read once.
    """
    if ROW not in deliveries.columns:
        return transform(comparable_reports(deliveries, n_rows))
    batches = flag_duplicates_in_batches(deliveries, DELIVERY_KEY, materialize)
    return union_all(materialize(transform(_with_tie_text(batch))) for batch in batches)


def transform_reports(
    deliveries: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    *columns: Column | str,
) -> DataFrame:
    """Apply ``transform`` to the reports and select the sort columns plus ``columns``.

    If ``columns`` is empty, all columns except the raw text are returned. ``transform`` must process
    each report independently. For Parquet input of any size, few reports other than tied ones retain
    their text.
    """

    def transform_and_project(reports: DataFrame) -> DataFrame:
        transformed_df = transform(reports)
        return (
            transformed_df.select(*COMPACT_ORDER, *columns)
            if columns
            else transformed_df.drop(TEXT)
        )

    n_rows = deliveries.count()
    return transform_comparable_reports(
        with_row_locations_if_large(deliveries, n_rows),
        n_rows,
        transform_and_project,
        checkpoint,
    )


def transform_reports_with_hits(
    deliveries: DataFrame, codes: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Like :func:`transform_reports`, for columns derived from a report and its ``hits`` of ``codes``."""
    hits = report_hits(codes)
    return transform_reports(
        deliveries, lambda reports: reports.select("*", hits), *columns
    )


def with_tie_rank(comparable_df: DataFrame) -> DataFrame:
    """Replace the ``tie_text`` of comparable reports with its rank. Only tied reports are shuffled.

    The input is checkpointed first, so pass only the required columns.
    """
    materialized_df = checkpoint(comparable_df)
    tied_df = rank_by_text(
        materialized_df.filter(F.isnotnull(TIE_TEXT)), TIE_TEXT, checkpoint
    )
    return (
        materialized_df.filter(F.isnull(TIE_TEXT))
        .unionByName(tied_df, True)
        .drop(TIE_TEXT)
    )


def rank_by_text(
    materialized_df: DataFrame, text: str, materialize: Materializer
) -> DataFrame:
    """Add ``tie_rank``, a short array that sorts the rows of each delivery key in text order.

    The distinct texts of a skewed key are partitioned around sampled pivots, as in quicksort, until
    each group fits in one task. Pivots are never collected to the driver.
    """
    if _find_skewed_keys(materialized_df, DELIVERY_KEY).isEmpty():
        rank = F.dense_rank().over(Window.partitionBy(*DELIVERY_KEY).orderBy(text))
        return materialized_df.withColumn(TIE_RANK, F.array(rank))

    keyed_df = materialized_df.withColumns(
        {"tie_key": F.struct(*DELIVERY_KEY), "digest": F.sha2(text, 256)}
    )
    empty_rank = F.array().cast("array<int>").alias(TIE_RANK)
    texts_df = materialize(
        keyed_df.select("tie_key", empty_rank, "digest", text).distinct()
    )
    while not (
        skewed_keys_df := materialize(_find_skewed_keys(texts_df, _TIE_GROUP_KEY))
    ).isEmpty():
        texts_df = _split_at_pivots(texts_df, text, skewed_keys_df, materialize)
    rank = F.array_append(
        TIE_RANK, F.row_number().over(Window.partitionBy(_TIE_GROUP_KEY).orderBy(text))
    )
    ranks_df = texts_df.select("tie_key", "digest", rank.alias(TIE_RANK))
    return join_summary(keyed_df, ranks_df, ["tie_key", "digest"]).select(
        *materialized_df.columns, TIE_RANK
    )


def latest_value(value: Column | str) -> Column:
    """Return an aggregate that takes ``value`` from a group's last comparable report in report order.

    Partial aggregation in each task prevents skew from partners with millions of reports.
    """
    return F.max_by(value, F.struct(*COMPACT_ORDER))


def get_latest_per_group(
    comparable_df: DataFrame, *group_cols: str, **aggregates: Column
) -> DataFrame:
    """Return the latest comparable report in each group, with ``aggregates`` over the whole group."""
    columns = [
        name
        for name in comparable_df.columns
        if name not in (*group_cols, TEXT, TIE_TEXT)
    ]
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    grouped_df = comparable_df.groupBy(*group_cols).agg(
        latest_value(F.struct(*columns)).alias("latest"), *agg_exprs
    )
    return grouped_df.select(*group_cols, "latest.*", *aggregates)


def get_latest_hits(deliveries: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Return the keys of each partner's latest report and its ``hits`` for the given codes."""
    return get_latest_per_group(
        transform_reports_with_hits(filter_with_partner(deliveries), codes, "hits"),
        PARTNER,
    )


def _with_tie_text(flagged_df: DataFrame) -> DataFrame:
    tie_text = F.when(F.col("may_repeat"), F.col(TEXT))
    return (
        filter_valid_reports(flagged_df)
        .withColumn(TIE_TEXT, tie_text)
        .drop("may_repeat")
    )


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).count().filter(F.col("count") > MAX_TIED_TEXTS)


def _split_at_pivots(
    texts_df: DataFrame, text: str, skewed_keys_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Split skewed groups by appending the number of smaller pivots to each text's rank."""
    pivots_df = materialize(
        join_summary(texts_df, skewed_keys_df, _TIE_GROUP_KEY)
        .filter(F.pmod(F.xxhash64("digest", TIE_RANK), "count") < _NUM_PIVOTS)
        .groupBy(_TIE_GROUP_KEY)
        .agg(F.collect_list(text).alias("pivots"))
    )
    bucket = F.size(
        F.filter(F.coalesce("pivots", F.array()), lambda pivot: pivot < F.col(text))
    )
    bucketed_df = texts_df.join(pivots_df, _TIE_GROUP_KEY, "left").withColumn(
        TIE_RANK, F.array_append(TIE_RANK, bucket)
    )
    return materialize(bucketed_df.drop("pivots"))
