"""Spark session settings tuned for report parsing.

The library itself runs in any session. It only sets the SparkContext's checkpoint directory, if
none is configured yet.
"""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # AQE splits partitions for skewed months and join keys.
    "spark.sql.adaptive.enabled": "true",
    # Report text compresses about 7x, so even a small input split makes a large task.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    # Tables have one partition per month; listing a few hundred does not need a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # A load runs two dozen different plans concurrently, and a stream runs them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams accept arbitrarily late data, so their state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a call site for each of several hundred columns doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session_builder(app_name: str = "bureaumill") -> SparkSession.Builder:
    """Return a builder with :data:`SETTINGS`; the caller or cluster sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
