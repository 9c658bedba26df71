"""Uniform random shuffle into exact-size shards, using a hypergeometric communication matrix.

In a uniformly random permutation, the number of rows sent from each partition to each shard follows
a multivariate hypergeometric distribution. Sampling those counts first lets every partition permute
its rows and assign them to shards independently; a second permutation within each shard completes
the shuffle (Gustedt, "Efficient sampling of random permutations", 2008).

Rows are processed with built-in functions only and shuffled over the network once. Sampling the
matrix needs only the row count of each partition.
"""

import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bureaumill.llm.frames import (
    compute_block_offsets,
    get_partition_id,
    get_partition_row_index,
)
from bureaumill.sources.scratch import ScratchSpace

# Size limit for the broadcast matrix. Input partitions are coalesced to stay within it.
MAX_MATRIX_CELLS = 1 << 20

_BLOCKS_PER_TASK = 8
# Beyond this many standard deviations, the tail probability is negligible at double precision.
_TAIL_WIDTH = 12


def shuffle_into_shards(
    df: DataFrame, shards: int = 8, seed: int = 0, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Randomly assign each row a ``shard`` and a ``slot`` in it, numbered consecutively from 0.

    Shard sizes differ by at most one, with the larger shards first. Assignment ignores row content,
    so nulls, duplicates and long texts need no special handling and key skew cannot occur. Empty
    input gives empty output. The order is deterministic for the same seed and input partitions.

    The first permutation is written to ``scratch``, so a retried task makes the same assignments.
    """
    if not 1 <= shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_MATRIX_CELLS}")
    spark = df.sparkSession
    permuted = (scratch or ScratchSpace(spark)).stage(
        df.select(F.struct("*").alias("row"))
        .coalesce(MAX_MATRIX_CELLS // shards)
        .withColumn("draw", F.xxhash64(F.lit(seed), F.monotonically_increasing_id()))
        .sortWithinPartitions("draw")
        .select("row", F.monotonically_increasing_id().alias("row_id"))
    )
    permuted = permuted.withColumn("partition", get_partition_id("row_id"))
    partition_sizes = dict(sorted(permuted.groupBy("partition").count().collect()))
    matrix = sample_communication_matrix(
        list(partition_sizes.values()), shards, np.random.default_rng(seed)
    )

    sharded = permuted.join(
        F.broadcast(_compute_shard_boundaries(spark, list(partition_sizes), matrix)),
        "partition",
    ).select(
        "row",
        "row_id",
        F.size(
            F.filter("ends", lambda end: end <= get_partition_row_index("row_id"))
        ).alias("shard"),
    )
    num_tasks = max(
        len(partition_sizes), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return _permute_shards(
        sharded, math.ceil(num_tasks * _BLOCKS_PER_TASK / shards), seed
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(
    partition_sizes: list[int], shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample how many rows each partition sends to each shard in a uniformly random permutation."""
    base_size, remainder = divmod(sum(partition_sizes), shards)
    free_slots = [base_size + (shard < remainder) for shard in range(shards)]
    matrix = np.zeros((len(partition_sizes), shards), np.int64)
    for partition, num_unassigned in enumerate(partition_sizes):
        remaining_slots = sum(free_slots)
        for shard in range(shards):
            remaining_slots -= free_slots[shard]
            num_assigned = sample_hypergeometric(
                free_slots[shard], remaining_slots, num_unassigned, rng
            )
            matrix[partition, shard] = num_assigned
            free_slots[shard] -= num_assigned
            num_unassigned -= num_assigned
    return matrix


def sample_hypergeometric(
    num_good: int, num_bad: int, draws: int, rng: np.random.Generator
) -> int:
    """Sample the number of good items drawn without replacement, by inverse transform sampling.

    NumPy's own sampler is limited to a billion items, which a large corpus exceeds.
    """
    lower = max(0, draws - num_bad)
    upper = min(draws, num_good)
    if lower == upper:
        return lower
    mean = draws * num_good // (num_good + num_bad)
    half_width = _TAIL_WIDTH * (math.isqrt(mean) + 4)
    lower = max(lower, mean - half_width)
    upper = min(upper, mean + half_width)
    k = np.arange(lower, upper, dtype=np.float64)
    pmf_ratios = (num_good - k) * (draws - k) / ((k + 1) * (num_bad - draws + k + 1))
    log_weights = np.concatenate([[0.0], np.cumsum(np.log(pmf_ratios))])
    cum_weights = np.cumsum(np.exp(log_weights - log_weights.max()))
    return lower + int(np.searchsorted(cum_weights, rng.random() * cum_weights[-1]))


def _compute_shard_boundaries(
    spark: SparkSession, partitions: list[int], matrix: np.ndarray
) -> DataFrame:
    """Return, per partition, the exclusive end index of the rows assigned to each shard."""
    ends = matrix.cumsum(axis=1).tolist()
    records = [
        {"partition": partition, "ends": row}
        for partition, row in zip(partitions, ends)
    ]
    schema = "array<struct<partition: long, ends: array<long>>>"
    return spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(records)), schema))
    )


def _permute_shards(sharded: DataFrame, min_blocks: int, seed: int) -> DataFrame:
    """Order each shard by a second random key, sorting its key ranges in parallel across tasks."""
    sharded = sharded.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(F.lit(~seed), "row_id"), 1)
    )
    sharded = sharded.withColumn(
        "block", F.shiftright("draw", 63 - min_blocks.bit_length())
    )
    rank = F.row_number().over(
        Window.partitionBy("shard", "block").orderBy("draw", "row_id")
    )
    input_cols = [
        F.col("row")[name].alias(name)
        for name in sharded.schema["row"].dataType.names
        if name.lower() not in ("shard", "slot")
    ]
    return sharded.join(
        compute_block_offsets(sharded, ["shard"], ["block"]), ["shard", "block"]
    ).select(*input_cols, "shard", (F.col("rows_before") + rank - 1).alias("slot"))
