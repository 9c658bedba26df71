"""Range-partition reports so they can be processed in report order across multiple tasks.

Range boundaries are sampled from the keys and fixed before the job starts, so a row's range depends
only on its values and is deterministic across task retries. Unlike ``repartitionByRange`` on the
reports, the sampling never reads or collects the report text.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from bureaumill.functions.wide import apply_with_single_eval
from bureaumill.operators.frames import create_lookup_df
from bureaumill.operators.reports import DELIVERY_KEY, TEXT, filter_valid_reports
from bureaumill.operators.ties import TIE_RANK, rank_by_text
from bureaumill.sources.scratch import ScratchSpace

ORDER_RANGE = "order_range"
# Each range corresponds to one task and one boundary key.
ROWS_PER_RANGE = 200_000
# Smaller ranges improve parallelism, but each range writes one file per table.
MIN_ROWS_PER_RANGE = 4_000
# At this sample size, range sizes vary by about 10%.
_SAMPLES_PER_RANGE = 100


def range_count(deliveries: DataFrame, n_rows: int) -> int:
    """Return the number of ranges: at least one per shuffle partition, except for small inputs."""
    n_partitions = int(deliveries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_ranges = min(n_partitions, n_rows // MIN_ROWS_PER_RANGE + 1)
    # Use at least two ranges so the query plan is the same for every input size.
    return max(2, min_ranges, math.ceil(n_rows / ROWS_PER_RANGE))


def assign_order_ranges(
    deliveries: DataFrame, n_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Add an ``order_range`` index that is non-decreasing in report order."""
    boundaries = _sample_range_boundaries(deliveries, DELIVERY_KEY, n_rows)
    skewed_keys = [key for key, count in Counter(boundaries).items() if count > 1]
    if not skewed_keys:
        return _with_range_index(deliveries, DELIVERY_KEY, boundaries)

    # Split skewed keys that fill a whole range by text rank, and exact duplicates by an arbitrary
    # row id. The id is materialized to keep it stable.
    key = F.struct(*DELIVERY_KEY)
    schema = deliveries.select(key.alias("crowded")).schema
    skewed_keys_df = F.broadcast(
        create_lookup_df(deliveries.sparkSession, zip(skewed_keys), schema)
    )
    skewed_df = deliveries.join(skewed_keys_df, key == F.col("crowded"), "semi")
    non_skewed_df = deliveries.join(skewed_keys_df, key == F.col("crowded"), "anti")
    skewed_df = scratch.stage(
        rank_by_text(
            scratch.stage(filter_valid_reports(skewed_df)), TEXT, scratch.stage
        ).withColumn("copy", F.monotonically_increasing_id())
    )
    combined_df = non_skewed_df.unionByName(skewed_df, allowMissingColumns=True)
    range_keys = (*DELIVERY_KEY, TIE_RANK, "copy")
    return _with_range_index(
        combined_df,
        range_keys,
        _sample_range_boundaries(combined_df, range_keys, n_rows),
    ).drop(TIE_RANK, "copy")


def _sample_range_boundaries(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> list[Row]:
    """Return evenly spaced keys in ascending order. Sorting and downsampling run in Spark."""
    n_ranges = range_count(df, n_rows)
    sample_df = df.select(*keys).sample(
        min(n_ranges * _SAMPLES_PER_RANGE / max(n_rows, 1), 1.0), 0
    )
    is_boundary = (F.monotonically_increasing_id() + 1) % _SAMPLES_PER_RANGE == 0
    return sample_df.orderBy(*keys).filter(is_boundary).collect()[: n_ranges - 1]


def _with_range_index(
    df: DataFrame, keys: Sequence[str], boundaries: list[Row]
) -> DataFrame:
    """Add each row's range index, using binary search to count boundaries at or below its key."""
    schema = StructType().add("points", ArrayType(df.select(*keys).schema))
    boundaries_df = create_lookup_df(df.sparkSession, [(boundaries,)], schema)
    steps = F.lit(
        [1 << bit for bit in reversed(range(max(len(boundaries).bit_length(), 1)))]
    )

    def find_range_index(key: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            can_advance = F.try_element_at("cut_points", index + step) <= key
            return F.when(can_advance, index + step).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    # A scalar subquery sends the boundaries to each task once and keeps them out of the plan string.
    # A lambda can't reference a subquery directly, but the optimizer inlines it for the column.
    return (
        df.withColumn("cut_points", boundaries_df.scalar())
        .withColumn(
            ORDER_RANGE, apply_with_single_eval(find_range_index, F.struct(*keys))
        )
        .drop("cut_points")
    )
