"""Shared streaming infrastructure: landing reader, checkpointing and idempotent batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bureaumill.functions.months import file_month
from bureaumill.operators.frames import rebalance_for_write, broadcast_if_small
from bureaumill.plans.compaction import compact_table
from bureaumill.sources.inputs import DELIVERY_SCHEMA
from bureaumill.sources.scratch import ScratchSpace, scratch_space
from bureaumill.sources.stored_table import Step, StoredTable

COMPACT_AFTER = 100


def read_landing(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream deliveries from the Parquet files in a landing directory and its subdirectories."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA).option(
        "recursiveFileLookup", True
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class StreamJob(ABC):
    """Base class for streaming jobs that write their tables and checkpoints under ``target``."""

    name: str

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target

    def start(
        self, deliveries: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint; run every ``interval``, or process the backlog and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(deliveries)
            .writeStream.option(
                "checkpointLocation", f"{self.target}/streams/{self.name}"
            )
            .foreachBatch(
                lambda batch, batch_id: self.store(batch, self._step(batch_id))
            )
            .trigger(**trigger)
            .start()
        )

    def transform(self, deliveries: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return deliveries

    @abstractmethod
    def store(self, batch: DataFrame, step: Step) -> None:
        """Write a micro-batch. On restart, the last batch may be replayed with the same step."""

    def _step(self, batch_id: int) -> Step:
        # The query id is stable for the lifetime of a checkpoint, where batch ids are unique.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        return Step(f"{self.name}-{query_id}-{batch_id}")


class DeltaJob(StreamJob):
    """A streaming job with append-only batches, so write cost is proportional to batch size.

    Deltas are merged on read, and compacted once enough of them have accumulated.
    """

    schema: str

    def __init__(
        self, spark: SparkSession, target: str, compact_after: int = COMPACT_AFTER
    ):
        super().__init__(spark, target)
        self.compact_after = compact_after
        self.table = StoredTable(
            spark,
            f"{target}/{self.name}",
            StructType.fromDDL(self.schema),
            partition_by="layer",
        )

    @abstractmethod
    def delta(self, batch: DataFrame, step: Step, scratch: ScratchSpace) -> DataFrame:
        """Return the rows to append to the table for a batch."""

    @abstractmethod
    def combine(self, deltas: DataFrame) -> DataFrame:
        """Merge deltas into the fewest equivalent rows that remain mergeable with later deltas."""

    def store(self, batch: DataFrame, step: Step) -> None:
        if self.table.is_finished(step):
            return
        with scratch_space(self.spark) as scratch:
            self.table.append(
                self._in_layer(self.delta(batch, step, scratch), "delta"), step
            )
        if len(self.table.folders(["delta"])) >= self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Merge all deltas into the base layer."""
        folders = self.table.folders()
        merged = self.combine(self.table.read_folders(folders))
        self.table.replace(
            folders, self._in_layer(merged, "base"), Step.unique("compaction")
        )
        self.table.fold()

    def result(self) -> DataFrame:
        """Return the current result with all deltas merged."""
        return self.combine(self.table.read())

    def _in_layer(self, df: DataFrame, layer: str) -> DataFrame:
        return df.withColumn("layer", F.lit(layer)).select(*self.table.schema.names)


class DeduplicatingJob(DeltaJob):
    """A job that deduplicates on ``key`` across batches, however late a duplicate arrives.

    Each batch first persists its new keys under its own step, so a replay reads the same keys.
    """

    key: str

    def __init__(
        self, spark: SparkSession, target: str, compact_after: int = COMPACT_AFTER
    ):
        super().__init__(spark, target, compact_after)
        self.seen = StoredTable(
            spark, f"{target}/{self.name}_seen", StructType.fromDDL(self.key)
        )

    @abstractmethod
    def summarise(self, new_keys: DataFrame) -> DataFrame:
        """Convert a batch's previously unseen keys into input rows for :meth:`combine`."""

    def delta(self, batch: DataFrame, step: Step, scratch: ScratchSpace) -> DataFrame:
        if not self.seen.is_finished(step):
            keys = scratch.stage(batch.select("*", file_month()).distinct())
            months = [
                month for (month,) in keys.select("file_month").distinct().collect()
            ]
            key_col = F.struct(*keys.columns).alias("key")
            batch_keys = keys.select(key_col)
            seen_keys = self.seen.read(months).select(key_col)
            # Semi-join first to reduce the full key history to the keys in this batch.
            duplicate_keys = seen_keys.join(
                broadcast_if_small(batch_keys), "key", "semi"
            )
            new_keys = batch_keys.join(duplicate_keys, "key", "left_anti").select(
                "key.*"
            )
            self.seen.append(rebalance_for_write(new_keys, "file_month"), step)
        return self.combine(self.summarise(self.seen.read(run_id=step.run_id)))

    def compact(self) -> None:
        super().compact()
        compact_table(self.seen)
