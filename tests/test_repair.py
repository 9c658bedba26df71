"""Tests for repairing stored tables and splitting concatenated reports before loading."""

from itertools import product

from bureaumill.cli import main
from bureaumill.operators.frames import flat_row_digest, create_lookup_df
from bureaumill.operators.pieces import split_into_pieces
from bureaumill.plans.load import run_load
from bureaumill.plans.repair import repair_tables
from bureaumill.plans.splitting import ReportSplitter
from tests.builders import (
    make_deliveries_df,
    delivery,
    header,
    record,
    trade,
    write_rows,
)
from tests.stops import list_files


def test_repair_rewrites_only_partitions_with_different_content(
    spark, tmp_path, target
):
    def write_source(name: str, *balances: int) -> str:
        texts = (header() + trade(f"${balance}") for balance in balances)
        rows = [
            delivery("1", text, f"2024-0{month}-01")
            for month, text in enumerate(texts, 1)
        ]
        return write_rows(tmp_path / name, "raw_reports", rows)

    run_load(
        spark,
        write_source("old", 1, 2, 99),
        target,
        2024,
        1,
        2024,
        3,
        tables=["trade_check"],
    )
    current_source = write_source("current", 1, 2, 3, 4)
    trades_table = run_load(
        spark, current_source, target, 2024, 2, tables=[]
    ).warehouse.table("trade_check")
    valid_partitions = trades_table.folders(["2024-01", "2024-02"])

    diff_df = repair_tables(spark, current_source, target, "2024-01", "2024-05")
    assert diff_df.count() == 19 * 5
    assert sorted(diff_df.filter("n_missing + n_surplus > 0").collect()) == [
        ("header", "2024-02", 2, 0, 1),
        ("header", "2024-03", 1, 1, 1),
        ("header", "2024-04", 0, 1, 0),
        ("trade_check", "2024-03", 1, 1, 1),
        ("trade_check", "2024-04", 0, 1, 0),
    ]
    assert sorted(row.balance for row in trades_table.read().collect()) == [1, 2, 3, 4]
    assert trades_table.folders(["2024-01", "2024-02"]) == valid_partitions

    files_before_rerun = list_files(target)
    main(["repair", current_source, target, "2024-01", "2024-05"])
    assert list_files(target) == files_before_rerun


def test_row_digests_match_only_for_identical_rows(spark):
    # Include values that mimic the digest's delimiters and null sentinel to provoke collisions.
    texts = [
        None,
        "",
        "a",
        "aa",
        "1",
        "-",
        "\0-",
        "\0,",
        "a\0,",
        "\0,a",
        '{"a":"\\u0000-"}',
    ]
    rows = list(product(texts, texts, [None, 1]))
    df = create_lookup_df(spark, rows * 2, "a string, b string, n bigint")
    digests = [bytes(digest) for (digest,) in df.select(flat_row_digest(df)).collect()]
    assert len(set(digests)) == len(rows)
    assert digests[: len(rows)] == digests[len(rows) :]


def request(reference: str, balance: int) -> str:
    return record("FULL", {5: reference, 160: "SS", 190: "SO"}, 4) + trade(
        f"${balance}"
    )


def test_splits_only_at_valid_headers(spark):
    concatenated = (
        "noise FULL \U00020bb7" + request("A", 1) + request("B", 2) + request(" A", 3)
    )
    rows = [
        delivery("glued", concatenated),
        delivery("bare", "xFULL stop"),
        delivery("none", ""),
    ]
    pieces = (
        split_into_pieces(make_deliveries_df(spark, rows))
        .orderBy("id", "piece_no")
        .collect()
    )
    assert [piece[-4:] for piece in pieces] == [
        (1, 0, "stop", "no_header"),
        (1, 6, "A", "own"),
        (2, 566, "B", "foreign"),
        (3, 1126, "A", "own"),
    ]
    assert (
        "".join(piece.file_raw_content for piece in pieces)
        == "FULL stop" + concatenated[12:]
    )


def test_split_quarantines_foreign_pieces_and_rerun_adds_no_duplicates(
    spark, tmp_path, target
):
    rows = [
        delivery("1", request("A", 1) + request("B", 2)),
        delivery("2", request("C", 3)),
    ]
    for source_rows in (rows[:1], rows):
        source = write_rows(
            tmp_path / f"{len(source_rows)}.parquet", "raw_reports", source_rows
        )
        main(["split", source, target, "2024-02"])
    splitter = ReportSplitter(spark, target)
    load = run_load(
        spark, splitter.reports.path, target, 2024, 2, tables=["trade_check"]
    )
    assert sorted(row.balance for row in load.table("trade_check").collect()) == [1, 3]
    assert [piece.status for piece in splitter.quarantine.read().collect()] == [
        "foreign"
    ]
