"""Compact the small files produced by streaming writes and repeated loads."""

from collections import Counter

from bureaumill.concurrency import run_in_parallel
from bureaumill.operators.frames import rebalance_for_write
from bureaumill.sources.stored_table import Step, StoredTable, partition_of
from bureaumill.sources.warehouse import Warehouse


def compact_table(table: StoredTable, min_folders: int = 2) -> list[str]:
    """Compact and return partitions with at least ``min_folders`` folders; compact the manifest.

    Concurrent appends are unaffected. Rewritten rows are no longer associated with their run.
    """
    folders = table.folders()
    folder_counts = Counter(map(partition_of, folders))
    to_compact = [
        folder
        for folder in folders
        if folder_counts[partition_of(folder)] >= min_folders
    ]
    if to_compact:
        df = rebalance_for_write(table.read_folders(to_compact), table.partition_by)
        table.replace(to_compact, df, Step.unique("compaction"))
    table.fold()
    return sorted(set(map(partition_of, to_compact)))


def compact_warehouse(warehouse: Warehouse, min_folders: int = 2) -> None:
    """Compact every table of a profile."""
    tables = map(warehouse.table, warehouse.profile.table_names)
    run_in_parallel(
        warehouse.spark, lambda table: compact_table(table, min_folders), tables
    )
