"""Limit Python worker memory. Workers are reused, so memory retained by one job affects the next."""

import ctypes
import gc
from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

Item = TypeVar("Item")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default is 64 MB, and several copies of each batch are held off-heap and in the worker.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def with_memory_release(results: Iterable[Item]) -> Iterator[Item]:
    """Yield a task's results, releasing unused memory to the OS before and after iteration."""
    _release_memory()
    yield from results
    _release_memory()


def _release_memory() -> None:
    gc.collect()
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available, and only needed, on glibc.
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)
