"""Tests for numbering hits in report order and detecting duplicate keys that need a text tiebreaker."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from bureaumill.layouts.profiles import HEADER, RAW
from bureaumill.operators.bitmaps import MAX_BITMAP_SETTING
from bureaumill.operators.ordering import assign_order_ranges
from bureaumill.operators.parsing import parse_table
from bureaumill.operators.places import flag_duplicates_in_batches, with_row_locations
from bureaumill.operators.ties import flag_possible_duplicates
from bureaumill.sources.inputs import read_source
from bureaumill.sources.scratch import checkpoint, scratch_space, get_checkpoint_dir
from tests.builders import (
    address,
    make_deliveries_df,
    delivery,
    header,
    inquiry,
    write_rows,
)
from tests.compare import row_multiset


def test_flags_are_numbered_by_report_code_and_position_including_rejected_hits(spark):
    rows = [
        delivery("A", header() + address("5"), partner="P2"),
        delivery(
            "B",
            header()
            + address("4", code="FA")
            + address(city="LONGTOWN")
            + address("3"),
        ),
        delivery("C", header("ZED") + address("1"), day="2024-03-01", partner=None),
        delivery("C", header("ABE") + address("0"), day="2024-03-01", partner=None),
    ]
    reports_df = make_deliveries_df(spark, rows)
    addresses = (
        parse_table(reports_df, RAW, "address").orderBy("street_number").collect()
    )
    assert [row.match_flag for row in addresses] == [
        "CAC202403010000000000",
        "CAC202403010000000001",
        "CAB202402100000000003",
        "FAB202402100000000004",
        "CAA202402100000000005",
    ]
    header_row = parse_table(reports_df, RAW, HEADER).filter("id = 'B'").first()
    assert (
        header_row.address_nrecords,
        header_row.death_nrecords,
        header_row.death_flag,
    ) == (3, 0, "")
    assert header_row.address_flag == (
        "CAB202402100000000002, CAB202402100000000003, FAB202402100000000004"
    )


@pytest.mark.parametrize("table", ["inquries", HEADER])
def test_flags_are_independent_of_row_order_partitioning_and_range_size(
    spark, monkeypatch, table
):
    rows = [
        delivery(f"{n % 97}", header() + inquiry() * (n % 4), partner=f"P{n % 11}")
        for n in range(600)
    ]
    baseline_df = parse_table(make_deliveries_df(spark, rows), RAW, table)
    monkeypatch.setattr("bureaumill.operators.ordering.ROWS_PER_RANGE", 100)
    reordered_df = parse_table(
        make_deliveries_df(spark, rows[::-1]).repartition(13), RAW, table
    )
    assert row_multiset(baseline_df) == row_multiset(reordered_df)


def range_sizes(deliveries_df) -> Counter:
    with scratch_space(deliveries_df.sparkSession) as scratch:
        ranges_df = assign_order_ranges(
            deliveries_df, deliveries_df.count(), scratch
        ).select("order_range")
        return Counter(ranges_df.collect())


def test_ranges_are_balanced_and_range_count_scales_with_input(spark, monkeypatch):
    monkeypatch.setattr("bureaumill.operators.ordering.ROWS_PER_RANGE", 500)
    rows = [delivery(f"{n}", "FULL", partner=f"P{n % 3}") for n in range(10_000)]
    sizes = range_sizes(make_deliveries_df(spark, rows))
    assert len(sizes) >= 19 and max(sizes.values()) < 1_000


def test_skewed_key_is_split_without_collecting_text_or_leaking_scratch_dirs(
    spark, monkeypatch
):
    def make_report(n: int) -> str:
        return header() + inquiry(member=f"{n:05}")

    skewed_rows = [
        delivery("crowd", make_report(max(n, 1_000)), partner="P1")
        for n in range(2_000)
    ]
    unique_rows = [
        delivery(f"{n}", make_report(n), partner="P2") for n in range(2_000, 4_000)
    ]
    reports_df = make_deliveries_df(spark, skewed_rows[::-1] + unique_rows)
    original_collect = type(reports_df).collect

    def collect_and_assert_no_text(df):
        assert "FULL" not in str(collected := original_collect(df))
        return collected

    monkeypatch.setattr(type(reports_df), "collect", collect_and_assert_no_text)
    monkeypatch.setattr("bureaumill.operators.ordering.ROWS_PER_RANGE", 500)
    assert max(range_sizes(reports_df).values()) < 900

    monkeypatch.setattr("bureaumill.operators.ties.MAX_TIED_TEXTS", 60)
    scratch_before = set(
        Path(urlsplit(get_checkpoint_dir(spark)).path).glob("scratch-*")
    )
    flags = (
        parse_table(reports_df, RAW, "inquries")
        .select("match_flag", "member_number")
        .collect()
    )
    assert (
        set(Path(urlsplit(get_checkpoint_dir(spark)).path).glob("scratch-*"))
        == scratch_before
    )
    assert sorted((int(flag[-10:]), int(member)) for flag, member in flags) == [
        (n, max(n, 1_000)) for n in range(4_000)
    ]


def test_flags_all_rows_when_bitmap_limit_is_zero(spark):
    session = spark.newSession()
    session.conf.set(MAX_BITMAP_SETTING, 0)
    assert (
        flag_possible_duplicates(session.range(5), ["id"]).filter("may_repeat").count()
        == 5
    )


@pytest.mark.parametrize(
    ("assumed_rows", "needless_marks"), [(1, 20_000), (None, 1_000), (10**12, 0)]
)
def test_flags_all_duplicate_keys_at_any_bitmap_size(
    spark, assumed_rows, needless_marks
):
    df = spark.range(200_000).selectExpr("id", "if(id < 6000, id div 2, id) AS key")
    flagged_df = flag_possible_duplicates(df, ["key"], assumed_rows).filter(
        "may_repeat"
    )
    assert flagged_df.filter("id < 6000").count() == 6_000
    assert flagged_df.count() <= 6_000 + needless_marks


@pytest.fixture
def with_small_bitmaps(spark):
    session = spark.newSession()
    session.conf.set(MAX_BITMAP_SETTING, 4096)
    return session


def write_files(directory: Path, num_skewed_rows: int = 0) -> str:
    """Write three files, each with 3000 reports plus `num_skewed_rows` copies of one report.

    IDs 0-49 appear in every file, with their report text in descending order across files.
    """
    for file_index in range(3):
        duplicate_key_rows = [
            delivery(f"{n}", header(f"N{9 - file_index}") + address(f"{file_index}"))
            for n in range(50)
        ]
        unique_rows = [
            delivery(f"{file_index}-{n}", "FULL " + address()) for n in range(2950)
        ]
        rows = (
            unique_rows + duplicate_key_rows + duplicate_key_rows[:1] * num_skewed_rows
        )
        write_rows(directory / f"file {file_index}%.parquet", "raw_reports", rows)
    return str(directory)


def test_batches_flag_only_duplicate_keys_and_scan_only_their_own_files(
    with_small_bitmaps, tmp_path
):
    df = with_row_locations(read_source(with_small_bitmaps, write_files(tmp_path)))
    batches = [
        batch_df.select("id", "may_repeat")
        for batch_df in flag_duplicates_in_batches(df, ["id"], checkpoint)
    ]
    with_small_bitmaps.conf.set("spark.sql.adaptive.enabled", False)
    assert len(batches) == 3
    for batch_df in batches:
        flags = dict(batch_df.collect())
        assert (len(flags), {key for key in flags if flags[key]}) == (
            3000,
            {*map(str, range(50))},
        )
        scan = batch_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numFiles").value() == 1


@pytest.mark.parametrize("crowd", [0, 6000])
def test_batched_read_produces_same_match_flags(
    spark, with_small_bitmaps, tmp_path, monkeypatch, crowd
):
    source = write_files(tmp_path, crowd)
    unbatched_rows = row_multiset(
        parse_table(read_source(spark, source), RAW, "address")
    )
    monkeypatch.delattr("bureaumill.operators.ties.comparable_reports")
    assert (
        row_multiset(
            parse_table(read_source(with_small_bitmaps, source), RAW, "address")
        )
        == unbatched_rows
    )
