"""Tests for counting matched flags in the flag lists of stored raw headers."""

from pathlib import Path

import pyarrow.parquet as pq

from bureaumill.audits.flags import count_matched_flags
from bureaumill.plans.load import run_load
from tests.builders import address, delivery, header, write_rows
from tests.compare import row_multiset
from tests.work import counted_work, without_auto_broadcast


def test_counts_lists_of_any_length_without_shuffling_every_flag(
    spark, tmp_path, target
):
    session = without_auto_broadcast(spark)
    invalid_address = address(city="LONGTOWN")
    rows = [
        delivery(f"{n % 150}", header() + address() * 49 + invalid_address)
        for n in range(400)
    ]
    rows += [
        delivery(
            "long, very",
            header() + invalid_address + address() * 1_100 + address(code="FA"),
        ),
        delivery("mixed", header() + address() + address(code="FA")),
        delivery("none", header()),
        delivery("rejected", header() + invalid_address),
    ]
    source = write_rows(tmp_path / "source.parquet", "raw_reports", rows)
    for _ in range(2):
        load = run_load(
            session, source, target, 2024, 2, profile="raw", tables=["address"]
        )
    with counted_work(session) as metrics:
        flag_counts = row_multiset(
            count_matched_flags(load.warehouse).select("n_records", "n_found")
        )
    assert flag_counts == {
        (50, 49): 800,
        (1_102, 1_101): 2,
        (2, 2): 2,
        (0, 0): 2,
        (1, 0): 2,
    }
    assert metrics["shuffled"] < 10_000

    files = Path(target, "raw_header").rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
