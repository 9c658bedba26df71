"""Tests for JSON Lines ingestion. The malformed lines are synthetic."""

import json
from pathlib import Path

import pytest

from bureaumill.errors import RequestError
from bureaumill.plans.load import run_load
from bureaumill.sources.exports import ExportIngestor, read_export
from tests.builders import header, trade
from tests.stops import stop_before_recording


def line(report_id: str, text: str | None = "", day: str | None = "2024-02-10") -> str:
    row = {"id": report_id, "file_date": day, "file_raw_content": text}
    return json.dumps(row, ensure_ascii=False)


@pytest.fixture
def export(tmp_path):
    def write_export(*lines: str) -> str:
        export_dir = tmp_path / "export"
        export_dir.mkdir()
        (export_dir / "rows.json").write_text("\n".join(lines) + "\n", encoding="utf-8")
        return str(export_dir)

    return write_export


def test_ingest_preserves_raw_content(spark, export, target):
    texts = [
        None,
        "",
        "  padded  ",
        "a\r\nb c\x85",
        "\"quoted\" 'too' \\",
        "\t\xa0É\U00020bb7\x00",
    ]
    ingestor = ExportIngestor(spark, target)
    ingestor.ingest(
        export(*(line(str(index), text) for index, text in enumerate(texts)))
    )
    stored_rows = ingestor.deliveries.read().orderBy("id").collect()
    assert [row.file_raw_content for row in stored_rows] == texts


def test_invalid_lines_are_flagged_with_rejection_reason(spark, export):
    expected_reasons = {
        line("cut")[:-1]: "malformed",
        line("glued") + line("together"): "malformed",
        line("tail") + " junk": "malformed",
        line("quotes").replace('"', "'"): "malformed",
        "not json": "malformed",
        "": "malformed",
        line("no date", day=None): "undated",
        line("no such day", day="2024-02-30"): "undated",
        "{}": "undated",
    }
    rows = read_export(spark, export(line("fine"), *expected_reasons)).collect()
    assert {row.line: row.status for row in rows} == {
        None: "loaded",
        **expected_reasons,
    }


def test_ingest_is_idempotent_and_output_can_be_loaded(spark, export, target):
    export_dir = export(
        line("1", header() + trade()), line("2", header(), "2024-03-01"), "{"
    )
    for _ in range(2):
        ExportIngestor(spark, target).ingest(export_dir)
    ingestor = ExportIngestor(spark, target)
    assert ingestor.deliveries.partitions() == ["2024-02", "2024-03"]
    assert ingestor.quarantine.read().count() == 1
    load = run_load(
        spark, ingestor.deliveries.path, target, 2024, 2, tables=["trade_check"]
    )
    assert [row.balance for row in load.table("trade_check").collect()] == [100]


def test_incremental_ingest_processes_each_file_once_across_equivalent_paths(
    spark, export, target
):
    export_dir = export(line("a"), "{")
    with stop_before_recording("deliveries"):
        ExportIngestor(spark, target).ingest(export_dir)
    Path(export_dir, "more [1] 100%.json").write_text(line("b"))
    ingestor = ExportIngestor(spark, target)
    for path_variant in (
        f"{export_dir}/",
        f"file://{export_dir}/../export",
        f"{export_dir}/*.json",
    ):
        ingestor.ingest(path_variant)
    assert sorted(row.id for row in ingestor.deliveries.read().collect()) == ["a", "b"]
    assert ingestor.quarantine.read().count() == 1

    Path(export_dir, "rows.json").write_text(line("changed"))
    with pytest.raises(RequestError, match="has changed"):
        ingestor.ingest(export_dir)
