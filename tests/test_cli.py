"""Tests for the CLI, run against the shared test Spark session."""

import json

import pytest

from bureaumill.cli import main
from bureaumill.sources.inputs import input_path
from bureaumill.streaming.request_sessions import RequestSessionStream
from tests.builders import delivery, header, trade, write_rows
from tests.stops import stop_before_recording


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args: str) -> str:
        main(args)
        return capsys.readouterr().out

    return run_cli


def test_load_status_and_restart(run, tiny_dir, target):
    options = (
        "2023-01 --through 2023-12 --tables address name --run-id all-2023".split()
    )
    assert "all-2023" not in run("status", target)
    with stop_before_recording("typed_name"):
        run("load", input_path(tiny_dir), target, *options)
    assert "[header, name]" in run("status", target)
    assert run("restart", target, "all-2023") == "built name, header\n"
    assert run("restart", target, "all-2023") == "nothing was left\n"
    assert "typed_name/data/write_id=" in run("compact", target)


def test_debug_load_shows_row_counts(run, tiny_dir, target):
    output = run(
        "load", input_path(tiny_dir), target, "2024-02", "--profile", "raw", "--debug"
    )
    assert "tax_lien" in output


def test_query_writes_result(spark, run, tiny_dir, target):
    run("query", "profile_yield_comparison", tiny_dir, "--output", target)
    assert spark.read.parquet(target).count() == 29


def test_invalid_request_exits_with_error_message(run, tiny_dir, target, capsys):
    with pytest.raises(SystemExit):
        run("load", input_path(tiny_dir), target, "2024-13")
    assert "there is no month 13" in capsys.readouterr().err


def test_ingest_backfill_refresh_and_publish_end_to_end(spark, run, tmp_path, target):
    row = {
        "id": "1",
        "file_date": "2024-02-10",
        "file_raw_content": header() + trade("$1"),
    }
    (tmp_path / "export.json").write_text(json.dumps(row))
    change = (1, "upsert", *delivery("1", header() + trade("$2")))
    corrections_path = write_rows(
        tmp_path / "changes.parquet", "report_corrections", [change]
    )
    spark.sql(f"CREATE DATABASE from_export LOCATION '{target}/catalog'")

    run("ingest", str(tmp_path / "export.json"), target)
    run("backfill", f"{target}/deliveries", target, "2024-01", "2024-02")
    run("refresh", corrections_path, target)
    run("publish", target, "from_export")
    assert spark.sql("SELECT balance FROM from_export.typed_trade_check").collect() == [
        (2,)
    ]


def test_merge_and_resume(run, tiny_dir, tmp_path, target):
    log_entry = (1, "raw", 2024, 2, None, None, ["death"], [], False, None)
    run_log_path = write_rows(tmp_path / "log.parquet", "load_runs", [log_entry])
    run(
        "merge",
        input_path(tiny_dir),
        input_path(tiny_dir, "report_corrections"),
        target,
    )
    run("resume", run_log_path, f"{target}/reports", target)
    assert "logged-1" in run("status", target)


def test_stream_processes_available_files_and_terminates(spark, run, tmp_path, target):
    write_rows(tmp_path / "landing" / "a.parquet", "raw_reports", [delivery("1", None)])
    run("stream", "request_sessions", str(tmp_path / "landing"), target)
    assert RequestSessionStream(spark, target).result().count() == 1
