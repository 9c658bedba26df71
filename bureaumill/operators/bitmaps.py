"""Bloom-style filter that flags rows which may match a large key set, without shuffling them.

Key hashes are stored in a broadcast bitmap of bounded size. The false positive rate rises as the
bitmap fills up, but there are no false negatives.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaumill.sources.scratch import checkpoint

# Session config for the maximum broadcast bitmap size. The default is 537 million bits. A limit
# below one block disables the bitmap, and every row is flagged.
MAX_BITMAP_SETTING = "spark.bureaumill.maxBitmapBytes"
DEFAULT_MAX_BITMAP_BYTES = 64 << 20

# Spark builds bitmaps in blocks of this many bits.
BLOCK_BITS = 2**15


def max_bitmap_bits(spark: SparkSession) -> int:
    """Return the session's maximum bitmap size in bits."""
    return 8 * int(spark.conf.get(MAX_BITMAP_SETTING, str(DEFAULT_MAX_BITMAP_BYTES)))


def with_bitmap_flag(
    df: DataFrame, keys_df: DataFrame, n_bits: int, flag_col: str
) -> DataFrame:
    """Replace ``key_hash`` with ``flag_col``, which is true if the hash may be in ``keys_df``.

    False positives are possible. The bitmap is built once, with ``n_bits`` bits up to the
    configured maximum.
    """
    max_bits = max_bitmap_bits(df.sparkSession)
    if max_bits < BLOCK_BITS:
        return df.withColumn(flag_col, F.lit(True)).drop("key_hash")
    slot = F.pmod("key_hash", min(max(n_bits, BLOCK_BITS), max_bits)) + 1
    block = F.bitmap_bucket_number(slot).alias("block")
    position = F.bitmap_bit_position(slot)

    # Repartition the hashes first; partial aggregation would emit nearly one full block per hash.
    by_block = keys_df.select("key_hash", block).repartition("block").groupBy("block")
    bitmap_df = checkpoint(
        by_block.agg(F.bitmap_construct_agg(position).alias("marks"))
    )
    joined_df = df.select("*", block).join(F.broadcast(bitmap_df), "block", "left")
    flag = has_bit(F.col("marks"), position).alias(flag_col)
    return joined_df.select(*df.drop("key_hash").columns, flag)


def has_bit(bitmap: Column, position: Column) -> Column:
    """Return whether the bit at ``position`` is set, or false if the bitmap is null."""
    byte = F.substring(bitmap, F.shiftright(position, 3).cast("int") + 1, 1)
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.getbit(value, (position % 8).cast("int")).eqNullSafe(1)
