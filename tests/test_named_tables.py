"""Tests for reading warehouse tables by name through the catalog."""

import re
import uuid
from pathlib import Path

import pytest

from bureaumill.errors import RequestError
from bureaumill.layouts.profiles import HEADER, TYPED
from bureaumill.operators.joins import join_header
from bureaumill.plans.compaction import compact_warehouse
from bureaumill.plans.load import restart_load, run_load
from bureaumill.sources.named_tables import NamedTable
from bureaumill.sources.warehouse import Warehouse
from tests.builders import address, delivery, header, write_rows
from tests.compare import row_multiset


@pytest.fixture
def database(spark, tmp_path) -> str:
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/catalog'")
    return name


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "the lender's target")


@pytest.fixture
def load(spark, tmp_path, target):
    rows = [
        delivery(f"{n}", header() + address() * (n % 3), f"2024-0{n % 2 + 1}-10")
        for n in range(20)
    ]
    source = write_rows(tmp_path / "source.parquet", "raw_reports", [*rows, rows[1]])

    def load_month(month: int, into: str = target, **options) -> Warehouse:
        return run_load(
            spark, source, into, 2024, month, tables=["address"], **options
        ).warehouse

    return load_month


def test_named_table_has_declared_schema_and_reads_only_current_files(
    spark, load, database
):
    load(1, database=database)
    load(2)
    table = load(1, mode="replace").table(HEADER)
    # Simulate a truncated file left by an interrupted write.
    truncated_file = Path(
        table.path, "data", "write_id=wtorn", "file_month=2024-01", "part-0.parquet"
    )
    truncated_file.parent.mkdir(parents=True)
    truncated_file.write_text("PAR1 and no more")

    reader_session = spark.newSession()
    catalog_df = reader_session.table(f"{database}.typed_header")
    assert catalog_df.schema == TYPED.schema(HEADER)
    assert catalog_df.count() == 21 and row_multiset(catalog_df) == row_multiset(
        table.read().drop("file_month")
    )
    assert sorted(catalog_df.inputFiles()) == sorted(table.read().inputFiles())
    partitions = reader_session.sql(
        f"SHOW PARTITIONS {database}.typed_header_parts"
    ).collect()
    assert sorted(row.partition for row in partitions) == table.folders()
    assert len(table.unused_folders()) == 2


def test_restart_publishes_data_committed_before_failure(spark, load, database, target):
    def fail_on_header_switch(named_table: NamedTable, folders: list[str]) -> None:
        if folders and named_table._view.endswith(HEADER):
            raise OSError("made-up outage")
        original_switch_to(named_table, folders)

    load(1, database=database)
    original_switch_to = NamedTable._switch_to
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(NamedTable, "_switch_to", fail_on_header_switch)
        load(1, mode="replace", run_id="stopped")
    assert spark.table(f"{database}.typed_header").count() == 10
    assert restart_load(spark, target, "stopped") == []
    current_files = Warehouse(spark, target, TYPED).table(HEADER).read().inputFiles()
    assert spark.table(f"{database}.typed_header_parts").inputFiles() == current_files


def test_named_table_rejects_other_target_and_load_tolerates_dropped_database(
    spark, load, database, tmp_path
):
    load(1, database=database)
    with pytest.raises(RequestError, match="is not the table of"):
        load(1, into=str(tmp_path / "other"), database=database)
    spark.sql(f"DROP DATABASE {database} CASCADE")
    assert load(2).read(HEADER).count() == 21


def test_bucketed_tables_join_without_shuffle(spark, load, database, target, capsys):
    load(1, database=database, buckets=3)
    load(2)
    compact_warehouse(load(2))
    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    warehouse = Warehouse(reader_session, target, TYPED)
    joined_df = join_header(warehouse.read(HEADER), warehouse.read("address"))
    joined_df.explain()
    assert re.findall(r"Exchange (\w+)", capsys.readouterr().out) == [
        "rangepartitioning"
    ]
    path_based_dfs = (warehouse.table(name).read() for name in (HEADER, "address"))
    assert row_multiset(joined_df) == row_multiset(join_header(*path_based_dfs))


def test_bucket_count_is_fixed_before_first_write(spark, load, target, tmp_path):
    load(1)
    with pytest.raises(RequestError, match="before any row"):
        load(2, buckets=3)
    Warehouse(spark, str(tmp_path / "other"), TYPED, buckets=3)
    with pytest.raises(RequestError, match="have 3 buckets"):
        Warehouse(spark, str(tmp_path / "other"), TYPED, buckets=4)
