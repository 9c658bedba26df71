"""Materialize intermediate results on shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bureaumill.sources.files import TempFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Computes a DataFrame once and reads it back from shared storage, as a checkpoint or staged table.
Materializer = Callable[[DataFrame], DataFrame]

# Staged tables are read once or twice by CPU-heavy jobs. Small row groups let a file be split
# across many tasks, and the space saved by dictionary encoding isn't worth the time it takes.
_STAGE_OPTIONS = {
    "parquet.block.size": 2 * 1024 * 1024,
    "parquet.enable.dictionary": False,
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if unset.

    Falls back to a temporary directory only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="bureaumill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused directory path on shared storage."""
    return TempFolder(spark, get_checkpoint_dir(spark), f"{prefix}-").path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


class ScratchSpace:
    """Storage for a job's intermediate tables. ``compression`` defaults to the session's codec."""

    def __init__(self, spark: SparkSession, compression: str | None = None):
        self.spark = spark
        self.compression = compression
        self.folder = TempFolder(spark, get_checkpoint_dir(spark), "scratch-")

    def stage(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Write the rows as Parquet and read them back.

        Unlike a checkpoint, the result supports column and partition pruning and has a known size.
        """
        path = TempFolder(self.spark, self.folder.path, "stage-").path
        writer = rows.write.options(**_STAGE_OPTIONS).partitionBy(*partition_by)
        writer.parquet(path, compression=self.compression)
        return self.spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(
    spark: SparkSession, compression: str | None = None
) -> Iterator[ScratchSpace]:
    """Yield a ``ScratchSpace`` that is deleted when the block exits."""
    scratch = ScratchSpace(spark, compression)
    try:
        yield scratch
    finally:
        scratch.folder.discard()
