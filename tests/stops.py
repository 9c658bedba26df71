"""Fault injection helpers that interrupt a job between writing and committing data."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from bureaumill.sources.stored_table import Entry, StoredTable


@contextmanager
def stop_before_recording(table_folder: str) -> Iterator[None]:
    """Inject a failure between the table's write and commit, and assert that the block raises it."""
    original_record = StoredTable.record

    def record_or_fail(table: StoredTable, entry: Entry) -> None:
        if table.path.endswith(f"/{table_folder}"):
            raise OSError("made-up outage")
        original_record(table, entry)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(StoredTable, "record", record_or_fail)
        yield


def list_files(folder: str) -> set[Path]:
    return {path for path in Path(folder).rglob("*") if path.is_file()}


@contextmanager
def interrupted_by(
    table_folder: str, other_job: Callable[[], object]
) -> Iterator[None]:
    """Run `other_job` once, immediately after the block's first write to the table."""
    original_write = StoredTable.write
    pending_jobs = [other_job]

    def write_then_run_other_job(table: StoredTable, rows: DataFrame) -> list[str]:
        folders = original_write(table, rows)
        if pending_jobs and table.path.endswith(f"/{table_folder}"):
            pending_jobs.pop()()
        return folders

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "write", write_then_run_other_job)
        yield
