"""Flag exactly the rows with duplicate keys, at any input size.

A bitmap of key hashes saturates as the row count grows. A bitmap of row locations, with one bit per
row of each file, has no false positives, and each task needs only the part covering its own files.
Files are therefore read in batches. Each batch is a job that broadcasts a bounded part of the
bitmap and opens only the files in that batch.
"""

from collections.abc import Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bureaumill.operators.bitmaps import BLOCK_BITS, has_bit, max_bitmap_bits
from bureaumill.operators.joins import join_summary
from bureaumill.sources.scratch import Materializer

FILE, ROW = PLACE = ("source_file", "source_row")

# Number of hash buckets for files. Each batch covers a contiguous range of buckets.
_SLOTS = 1 << 16


def with_row_locations(df: DataFrame) -> DataFrame:
    """Add each row's file path hash and row index. Non-Parquet input is returned unchanged."""
    try:
        metadata = df.metadataColumn("_metadata")
        return df.withColumns(
            {FILE: F.xxhash64(metadata["file_path"]), ROW: metadata["row_index"]}
        )
    except AnalysisException:
        return df


def flag_duplicates_in_batches(
    df: DataFrame, keys: Sequence[str], materialize: Materializer
) -> Iterator[DataFrame]:
    """Yield all rows in batches of files, with a ``may_repeat`` flag.

    The input must have row locations. Only key hashes and row locations are shuffled.
    """
    block = F.bitmap_bucket_number(F.col(ROW) + 1).alias("block")
    bit_position = F.bitmap_bit_position(F.col(ROW) + 1)
    hashed_df = df.select(F.xxhash64(*keys).alias("key"), *PLACE)
    duplicate_keys_df = hashed_df.groupBy("key").count().filter(F.col("count") > 1)
    bitmaps = materialize(
        join_summary(hashed_df, duplicate_keys_df, ["key"])
        .select(*PLACE, block)
        .repartition(FILE, "block")
        .groupBy(FILE, "block")
        .agg(F.bitmap_construct_agg(bit_position).alias("marks"))
    )
    may_repeat = F.isnull(ROW) | has_bit(F.col("marks"), bit_position)
    max_blocks = max_bitmap_bits(df.sparkSession) // BLOCK_BITS
    for batch_filter, n_blocks in _plan_file_batches(bitmaps, max_blocks):
        batch_bitmaps = bitmaps.filter(batch_filter)
        batch_bitmaps = (
            F.broadcast(batch_bitmaps) if n_blocks <= max_blocks else batch_bitmaps
        )
        joined_df = (
            df.filter(batch_filter)
            .select("*", block)
            .join(batch_bitmaps, [FILE, "block"], "left")
        )
        yield joined_df.select(*df.drop(*PLACE).columns, may_repeat.alias("may_repeat"))


def _plan_file_batches(
    bitmaps: DataFrame, max_blocks: int
) -> Iterator[tuple[Column, int]]:
    """Yield each batch's file filter and bitmap block count. Every file is in exactly one batch."""
    bucket = F.pmod(FILE, F.lit(_SLOTS))
    first_bucket, n_blocks = 0, 0
    for bucket_id, bucket_blocks in sorted(bitmaps.groupBy(bucket).count().collect()):
        if n_blocks and n_blocks + bucket_blocks > max_blocks:
            yield bucket.between(first_bucket, bucket_id - 1), n_blocks
            first_bucket, n_blocks = bucket_id, 0
        n_blocks += bucket_blocks
    yield bucket >= first_bucket, n_blocks
