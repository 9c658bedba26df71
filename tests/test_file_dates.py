"""Tests for pruning source files by month."""

import os
from datetime import date
from pathlib import Path

from bureaumill.layouts.profiles import HEADER
from bureaumill.plans.load import run_load
from bureaumill.sources.file_dates import FileDateIndex
from tests.builders import delivery, header, write_rows


def write_source_file(source_dir: Path, name: str, *days: str | None) -> Path:
    rows = [delivery(f"{name} {day}", header(), day) for day in days]
    return Path(write_rows(source_dir / f"{name}.parquet", "raw_reports", rows))


def make_unreadable(path: Path) -> None:
    """Corrupt a file but preserve its size and mtime, so only reading it reveals the change."""
    original_stat = path.stat()
    path.write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_load_skips_unchanged_files_without_requested_month(spark, tmp_path, target):
    def load_report_ids(month: int) -> list[str]:
        load = run_load(spark, str(source_dir), target, 2024, month, tables=[])
        return sorted(row.id for row in load.table(HEADER).collect())

    source_dir = tmp_path / "source"
    adjacent_months_file = write_source_file(
        source_dir, "around", "2024-01-31", "2024-03-01", None
    )
    write_source_file(source_dir, "own", "2024-02-01")
    write_source_file(source_dir, "changed", "2023-01-01")
    write_source_file(source_dir, "empty")
    assert load_report_ids(1) == ["around 2024-01-31"]

    make_unreadable(adjacent_months_file)
    write_source_file(source_dir, "new", "2024-02-29")
    write_source_file(source_dir, "changed", "2023-01-01", "2024-02-02")
    assert load_report_ids(2) == [
        "changed 2024-02-02",
        "new 2024-02-29",
        "own 2024-02-01",
    ]


def test_index_records_date_statistics_per_file(spark, tmp_path, target):
    write_source_file(tmp_path / "source", "a", "2024-01-31", "2024-03-01", None)
    date_index = FileDateIndex(spark, str(tmp_path / "source"), target)
    assert date_index.files().drop("path", "part").collect() == [
        (3, date(2024, 1, 31), date(2024, 3, 1), ["2024-01", "2024-03", "none"])
    ]
    assert date_index.read(["2024-02"]).inputFiles() == []
