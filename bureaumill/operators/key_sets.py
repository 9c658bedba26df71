"""Semi and anti joins against a key set that avoid shuffling most non-matching rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bureaumill.operators.bitmaps import with_bitmap_flag
from bureaumill.operators.frames import MAX_BROADCAST_ROWS, rebalance_for_write

# A bitmap of this size has a false positive rate of about 3%.
_BITS_PER_KEY = 32


class KeySet:
    """Keys from a materialised single-column DataFrame, broadcast if the count is small enough."""

    def __init__(self, keys_df: DataFrame):
        keys_df = keys_df.toDF("_key")
        self.count = keys_df.count()
        self._are_few = self.count <= MAX_BROADCAST_ROWS
        self._keys = F.broadcast(keys_df) if self._are_few else keys_df

    def rows_in(self, df: DataFrame, key: Column) -> DataFrame:
        """Semi join ``df`` to the keys. For large key sets, a bitmap prefilters the rows."""
        candidates_df = df if self._are_few else self._sifted(df, key)[0]
        return candidates_df.join(self._keys, key == F.col("_key"), "semi")

    def without(self, df: DataFrame, key: Column) -> DataFrame:
        """Anti join ``df`` to the keys. For large sets, a bitmap lets most rows skip the join."""
        if self._are_few:
            return df.join(self._keys, key == F.col("_key"), "left_anti")
        candidates_df, non_candidates_df = self._sifted(df, key)
        unmatched_df = candidates_df.join(self._keys, key == F.col("_key"), "left_anti")
        if "file_month" in df.columns:
            # Restore the clustering by month that is lost in the join's shuffle.
            unmatched_df = rebalance_for_write(unmatched_df, "file_month")
        return non_candidates_df.union(unmatched_df)

    def _sifted(self, df: DataFrame, key: Column) -> list[DataFrame]:
        """Split ``df`` into possible matches and definite non-matches using a bitmap filter."""
        hashes_df = self._keys.select(F.xxhash64("_key").alias("key_hash"))
        keyed_df = df.select(
            F.struct("*").alias("row"), F.xxhash64(key).alias("key_hash")
        )
        flagged_df = with_bitmap_flag(
            keyed_df, hashes_df, self.count * _BITS_PER_KEY, "suspect"
        )
        return [
            flagged_df.filter(cond).select("row.*") for cond in ("suspect", "!suspect")
        ]
