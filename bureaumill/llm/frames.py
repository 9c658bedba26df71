"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bureaumill.operators.bitmaps import with_bitmap_flag
from bureaumill.operators.frames import MAX_BROADCAST_ROWS, broadcast_if_small
from bureaumill.sources.scratch import checkpoint

# Findings are keyed by id and text hash to distinguish different texts that share an id.
DOCUMENT_KEY = ["doc_id", "version"]

# monotonically_increasing_id stores the row index in this many low bits, and the partition id above.
_RANK_BITS = 33
# A bitmap of this size has a false positive rate of about 3%.
_BITS_PER_KEY = 32

Tool = TypeVar("Tool")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only (doc_id, version, text) to avoid name collisions with intermediate columns."""
    doc_id, version = _document_key(documents)
    return documents.select(
        doc_id.alias("doc_id"), version.alias("version"), F.col("text").cast("string")
    )


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a column, replacing any existing column with the same name."""
    struct_col = get_unique_column_name(df, "fields")
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def join_findings(documents: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Left join column ``name`` from findings with unique document keys; unmatched rows get null."""
    struct_col = get_unique_column_name(documents, "finding")
    finding_structs = findings.select(F.struct(*DOCUMENT_KEY, name).alias(struct_col))
    doc_id, version = _document_key(documents)
    join_condition = doc_id.eqNullSafe(F.col(struct_col)["doc_id"]) & (
        version == F.col(struct_col)["version"]
    )
    return (
        documents.join(finding_structs, join_condition, "left")
        .withColumn(name, F.col(struct_col)[name])
        .drop(struct_col)
    )


def join_sparse_findings(
    documents: DataFrame, findings: DataFrame, name: str
) -> DataFrame:
    """Join materialized findings like ``join_findings``; most unmatched documents skip the join."""
    candidates, unmatched = split_by_key_filter(documents, findings)
    typed_null = F.lit(None).cast(findings.schema[name].dataType)
    return join_findings(candidates, findings, name).union(
        unmatched.withColumn(name, typed_null)
    )


def without(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join documents against the materialized ``exclusions`` on the document key.

    Small key sets are broadcast. Otherwise, only documents that may match are shuffled.
    """
    key_aliases = [
        get_unique_column_name(documents, f"unwanted_{name}") for name in DOCUMENT_KEY
    ]

    def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
        doc_id, version = _document_key(df)
        join_condition = doc_id.eqNullSafe(F.col(key_aliases[0])) & (
            version == F.col(key_aliases[1])
        )
        return df.join(keys, join_condition, "left_anti")

    keys = exclusions.select(DOCUMENT_KEY).toDF(*key_aliases)
    if keys.count() <= MAX_BROADCAST_ROWS:
        return anti_join(documents, F.broadcast(keys))
    candidates, unmatched = split_by_key_filter(documents, exclusions)
    return anti_join(candidates, keys).union(unmatched)


def prefilter_by_key(
    df: DataFrame, lookup: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Drop unmatched rows to reduce the shuffle in a numeric-key join. False positives may remain."""
    keys = checkpoint(lookup.select(key).distinct())
    if keys.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(keys), key, "left_semi")
    return split_by_key_filter(df, keys, key)[0]


def split_by_key_filter(
    df: DataFrame, lookup: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against ``lookup`` on a numeric key.

    ``lookup`` must be materialized. Matching is null-safe, and ``df`` is never shuffled, regardless
    of the size of ``lookup``.
    """
    key_hash = F.xxhash64(F.col(key).cast("long")).alias("key_hash")
    hashed_rows = df.select(F.struct("*").alias("row"), key_hash)
    flagged_rows = with_bitmap_flag(
        hashed_rows, lookup.select(key_hash), lookup.count() * _BITS_PER_KEY, "suspect"
    )
    return flagged_rows.filter("suspect").select("row.*"), flagged_rows.filter(
        "NOT suspect"
    ).select("row.*")


def get_partition_id(row_id: str) -> Column:
    """Extract the partition id from a ``monotonically_increasing_id``."""
    return F.shiftright(row_id, _RANK_BITS)


def get_partition_row_index(row_id: str) -> Column:
    """Extract the 0-based row index within the partition from a ``monotonically_increasing_id``."""
    return F.col(row_id).bitwiseAND((1 << _RANK_BITS) - 1)


def compute_block_offsets(
    df: DataFrame, group_cols: list[str], block_cols: list[str]
) -> DataFrame:
    """Compute each block's ``rows_before``: the row count of preceding blocks in the same group.

    ``df`` must be materialized. Adding a row's index within its block numbers the rows of a group
    without moving them to a single task. Only one count per block is sorted.
    """
    running_total = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(*block_cols)
    )
    counts = df.groupBy(*group_cols, *block_cols).count()
    offsets = counts.select(
        *group_cols, *block_cols, (running_total - F.col("count")).alias("rows_before")
    )
    return broadcast_if_small(checkpoint(offsets))


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Wrap ``factory`` so that tasks in the same worker process share its cached result."""
    # A worker unpickles a broadcast once, and keeps it for as long as its tasks use it.
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Tool:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def _document_key(documents: DataFrame) -> tuple[Column, Column]:
    return documents["doc_id"].cast("long"), F.xxhash64(
        documents["text"].cast("string")
    )
