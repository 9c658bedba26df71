"""Tests for StoredTable read visibility and on-disk state."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock, create_autospec

import pytest
from pyspark.sql.types import StructType

from bureaumill.errors import ConflictError
from bureaumill.operators.frames import create_lookup_df
from bureaumill.plans.compaction import compact_table
from bureaumill.sources.files import Folder
from bureaumill.sources.scratch import scratch_space, get_checkpoint_dir
from bureaumill.sources.stored_table import Entry, Step, StoredTable


@pytest.fixture
def open_table(spark, target):
    return lambda: StoredTable(spark, target, StructType.fromDDL("value bigint"))


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_lookup_df(
        spark, pairs, "value bigint, file_month string"
    )


def values(df) -> list[int]:
    return sorted(row.value for row in df.collect())


def test_empty_table_returns_empty_df_with_schema(open_table):
    assert open_table().read().dtypes == [("value", "bigint"), ("file_month", "string")]
    assert values(open_table().read()) == []


def test_rows_are_visible_only_after_commit(open_table, rows):
    open_table().write(rows((1, "2024-01")))
    open_table().append(rows((2, "2024-01")), Step("a"))
    assert values(open_table().read()) == [2]
    assert len(open_table().unused_folders()) == 1


def test_interrupted_write_is_listed_as_unused(open_table, target):
    Path(target, "data", "write_id=wkilled", "_temporary").mkdir(parents=True)
    assert open_table().unused_folders() == [f"{target}/data/write_id=wkilled"]


def test_step_is_committed_only_once(open_table, rows):
    open_table().append(rows((1, "2024-01")), Step("a"))
    with pytest.raises(FileExistsError):
        open_table().append(rows((1, "2024-01")), Step("a", attempt=2))
    assert values(open_table().read()) == [1]


def test_read_filters_by_partition_and_run_id(open_table, rows):
    table = open_table()
    table.append(rows((1, "2024-01"), (2, "2024-02")), Step("a"))
    table.append(rows((3, "2024-02")), Step("b"))
    assert values(table.read(["2024-02"])) == [2, 3]
    assert values(table.read(run_id="a")) == [1, 2]


def test_replace_can_empty_partition_without_deleting_files(open_table, rows, target):
    table = open_table()
    table.append(rows((1, "2024-01"), (2, "2024-02"), (3, "2024-03")), Step("a"))
    original_df = table.read()
    original_files = set(Path(target).rglob("*"))
    table.replace(
        table.folders(["2024-02", "2024-03"]), rows((4, "2024-02")), Step("b")
    )
    assert values(table.read()) == [1, 4]
    assert table.partitions() == ["2024-01", "2024-02"]
    assert values(original_df) == [1, 2, 3]
    assert original_files <= set(Path(target).rglob("*"))


@pytest.mark.parametrize(
    "stored", [[], [(1, "2024-01")]], ids=["empty month", "filled month"]
)
def test_concurrent_rewrite_of_same_partition_raises_conflict(open_table, rows, stored):
    open_table().append(rows(*stored), Step("a"))
    first_snapshot, second_snapshot = (
        open_table().snapshot(["2024-01"]) for _ in range(2)
    )
    other_month_snapshot = open_table().snapshot(["2024-02"])
    open_table().rewrite(first_snapshot, rows((2, "2024-01")), Step("b"))
    with pytest.raises(ConflictError, match="2024-01"):
        open_table().rewrite(second_snapshot, rows((3, "2024-01")), Step("c"))
    open_table().rewrite(other_month_snapshot, rows((4, "2024-02")), Step("d"))
    assert values(open_table().read()) == [2, 4]


def test_concurrent_commits_accept_all_appends_but_only_one_replace(open_table):
    def try_commit(entry: Entry) -> bool:
        try:
            open_table().record(entry)
        except ConflictError:
            return False
        return True

    old = ["write_id=old/file_month=2024-01"]
    open_table().record(Entry(Step("old"), old, []))
    entries = [
        Entry(Step(f"{n}"), [f"write_id=w{n}/file_month=2024-01"], old * (n % 2))
        for n in range(24)
    ]
    with ThreadPoolExecutor(12) as pool:
        committed = list(pool.map(try_commit, entries))
    assert all(committed[::2]) and sum(committed[1::2]) == 1
    assert len(open_table().folders()) == 13


def test_stale_version_is_rejected_after_manifest_compaction(open_table):
    open_table().record(Entry(Step("a"), [], [], version=2))
    open_table().record(Entry(Step("b"), [], []))
    open_table().fold()
    with pytest.raises(ConflictError, match="newer corrections"):
        open_table().record(Entry(Step("c"), [], [], version=1))


def test_reads_all_entries_of_large_manifest(open_table):
    entries = [Entry(Step(f"batch-{batch_id:02}"), [], []) for batch_id in range(60)]
    for entry in entries:
        open_table().record(entry)
    assert (
        sorted(open_table().entries(), key=lambda entry: entry.step.run_id) == entries
    )


def test_compaction_merges_folders_and_keeps_all_rows(open_table, rows):
    table = open_table()
    table.append(rows((1, "2024-01"), (2, "2024-02")), Step("a"))
    table.append(rows((2, "2024-02")), Step("b"))
    assert compact_table(table) == ["2024-02"]
    assert (values(table.read()), len(table.folders())) == ([1, 2, 2], 2)
    assert compact_table(table) == []


def test_compacted_table_opens_without_reading_history(open_table, rows, monkeypatch):
    table = open_table()
    table.append(
        rows((1, "2024-01"), (2, "2024-02")), Step("a", ["2024-01", "2024-02"])
    )
    table.replace(table.folders(["2024-02"]), rows((3, "2024-02")), Step("b"))
    for batch_id in range(30):
        table.record(Entry(Step(f"batch-{batch_id}"), [], []))
    compact_table(table)
    table.replace(table.folders(["2024-01"]), rows((4, "2024-01")), Step("c"))

    read_text_spy = create_autospec(Folder.read_text, side_effect=Folder.read_text)
    monkeypatch.setattr(Folder, "read_text", read_text_spy)
    assert values(open_table().read()) == [3, 4]
    assert read_text_spy.call_count == 2
    assert open_table().is_finished(Step("batch-7"))


def test_write_rejects_schema_mismatch(open_table, rows):
    with pytest.raises(TypeError):
        open_table().write(
            rows((1, "2024-01")).selectExpr("string(value)", "file_month")
        )


def test_scratch_space_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    with scratch_space(spark) as scratch:
        assert scratch.stage(spark.range(3)).count() == 3
        assert scratch.folder.path.startswith(get_checkpoint_dir(spark))
    assert not scratch.folder.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
