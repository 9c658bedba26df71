"""Tests that splitting and corrections avoid unnecessary work on unaffected reports."""

from bureaumill.layouts.profiles import TYPED
from bureaumill.operators.pieces import (
    is_own_piece,
    split_into_pieces,
    find_unmatched_pieces,
)
from bureaumill.plans.corrections import SegmentRefresh
from bureaumill.sources.inputs import read_table
from bureaumill.sources.warehouse import Warehouse
from tests.builders import (
    make_deliveries_df,
    delivery,
    full_header,
    header,
    trade,
    write_rows,
)
from tests.compare import row_multiset
from tests.work import counted_work, without_auto_broadcast


def test_single_report_skips_header_search(spark, monkeypatch):
    # Use an invalid regex so the test fails if the pattern is ever evaluated.
    monkeypatch.setattr("bureaumill.operators.pieces._HEADER_START", "(")
    text = full_header("É") + trade()
    reports_df = make_deliveries_df(spark, [delivery("1", f"\U00020bb7 {text}")])
    (piece,) = split_into_pieces(reports_df).collect()
    assert (piece.file_raw_content, *piece[-4:]) == (text, 1, 0, "É", "own")


def test_unmatched_pieces_are_complement_of_own_pieces(spark):
    header_a = full_header("A")
    header_b = full_header("B")
    texts = [
        header_a,
        header_a[:191],
        header(),
        header_a + header_b,
        header_a * 2,
        f"FULL{header_a}",
        None,
    ]
    reports_df = make_deliveries_df(
        spark, [delivery(f"{n}", text) for n, text in enumerate(texts)]
    )
    unmatched_pieces = row_multiset(find_unmatched_pieces(reports_df))
    assert unmatched_pieces == row_multiset(
        split_into_pieces(reports_df).filter(~is_own_piece())
    )
    assert sorted(piece[0] for piece in unmatched_pieces) == ["1", "2", "3"]


def test_join_with_small_change_log_avoids_shuffle(spark, tmp_path, target):
    session = without_auto_broadcast(spark)
    change = (5, "upsert", *delivery("7", header()))
    path = write_rows(tmp_path / "changes.parquet", "report_corrections", [change])
    refresh = SegmentRefresh(Warehouse(session, target, TYPED))
    refresh.apply(read_table(session, path, "report_corrections"))
    report_ids_df = session.range(1_000).selectExpr("string(id) AS report_id")
    with counted_work(session) as metrics:
        change_ids = dict(refresh.with_change_id(report_ids_df).collect())
    assert change_ids == dict.fromkeys(map(str, range(1_000))) | {"7": 5}
    assert metrics["shuffled"] < 10
