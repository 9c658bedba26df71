"""Audit tests on hand-built input: layout discovery, hidden segments, flag links and coverage."""

from bureaumill.audits.discovery import propose_layouts
from bureaumill.audits.flags import audit_stored_flag_links
from bureaumill.audits.runs import audit_load_coverage
from bureaumill.audits.yields import count_hidden_segments
from bureaumill.operators.window import MonthWindow
from bureaumill.plans.load import run_load
from bureaumill.plans.progress import build_run_log
from tests.builders import (
    address,
    make_deliveries_df,
    delivery,
    header,
    record,
    score,
    trade,
    write_rows,
)
from tests.compare import row_multiset

NAMES = ["ALDER BANK", "BIRCHWOOD TRUST", "ELM CREDIT UNION", "HAWTHORN FUND"]


def test_discovers_layouts_of_injected_segments(spark):
    def make_report(n: int) -> str:
        rent = record(
            "XR", {3: f"0{n % 9 + 1}/2023", 11: NAMES[n % 4], 42: f"${n * 50}"}
        )
        permit = record(
            "X2", {3: "01/31/2024", 14: "AB"[n % 2], 90: f"{n + 100}"}, lines=2
        )
        # Simulated corruption: the line feed hides an address whose second line starts like a segment.
        corrupted = trade()[:-1] + "\n" + address(city="ST G")
        return (
            header()
            + address()
            + rent
            + permit
            + corrupted
            + record("QQ") * (n == 0)
            + score(700)
        )

    reports_df = make_deliveries_df(
        spark, [delivery(f"{n}", make_report(n)) for n in range(30)]
    )
    rare_segment, *proposed_fields = (
        propose_layouts(reports_df).orderBy("segment_code", "field_number").collect()
    )
    assert (
        rare_segment.segment_code,
        rare_segment.n_reports,
        rare_segment.is_credible,
    ) == ("QQ", 1, False)
    assert all(field.is_credible for field in proposed_fields)
    assert [
        (f.segment_code, f.start_offset, f.end_offset, f.field_type)
        for f in proposed_fields
    ] == [
        ("X2", 3, 13, "date"),
        ("X2", 14, 89, "code"),
        ("X2", 90, 93, "integer"),
        ("XR", 3, 10, "month"),
        ("XR", 11, 41, "text"),
        ("XR", 42, 47, "amount"),
    ]
    assert {(field.n_reports, field.type_share) for field in proposed_fields} == {
        (30, 1.0)
    }


def test_spurious_segment_code_from_occasional_corruption_is_not_credible(spark):
    intact = header() + address(city="ST G") + score(700)
    # Simulated corruption: the first line of the address is blank.
    corrupted = intact[:320] + " " * 80 + intact[400:]
    rows = [delivery(f"{n}", corrupted if n < 5 else intact) for n in range(100)]
    proposed_fields = propose_layouts(make_deliveries_df(spark, rows)).collect()
    assert {
        (f.segment_code, f.unclaimed_share, f.is_credible) for f in proposed_fields
    } == {("ST", 0.05, False)}


def test_discovers_unpadded_segment_and_its_fields(spark):
    rows = [
        delivery(f"{n}", header() + f"XU 01/2023 ${n + 100} " + score(700))
        for n in range(20)
    ]
    proposed_fields = (
        propose_layouts(make_deliveries_df(spark, rows))
        .orderBy("field_number")
        .collect()
    )
    assert [
        (f.segment_code, f.start_offset, f.end_offset, f.field_type)
        for f in proposed_fields
    ] == [
        ("XU", 3, 10, "month"),
        ("XU", 11, 15, "amount"),
    ]
    assert {(f.n_reports, f.framed_share, f.is_credible) for f in proposed_fields} == {
        (20, 0, True)
    }


def test_discovers_sparsely_populated_field(spark):
    def make_report(n: int) -> str:
        return (
            header()
            + record("XR", {3: "01/2023", 30: "$75" * (n == 0), 50: "A"})
            + score(700)
        )

    reports_df = make_deliveries_df(
        spark, [delivery(f"{n}", make_report(n)) for n in range(20)]
    )
    proposed_fields = propose_layouts(reports_df).orderBy("field_number").collect()
    assert [(f.start_offset, f.field_type, f.fill_share) for f in proposed_fields] == [
        (3, "month", 1),
        (30, "amount", 0.05),
        (50, "code", 1),
    ]


def test_flag_links_for_month_appended_twice(spark, target, tmp_path):
    rejected_address = address(city="LONGTOWN")
    rows = [
        delivery("a, b", header() + address() + rejected_address),
        delivery("c", header() + rejected_address),
    ]
    source = write_rows(tmp_path / "source.parquet", "raw_reports", rows)
    for _ in range(2):
        load = run_load(
            spark, source, target, 2024, 2, profile="raw", tables=["address"]
        )
    assert list(row_multiset(audit_stored_flag_links(load.warehouse))) == [
        ("address", "2024-02", 6, 2, 4, 4, 2)
    ]


def test_segments_after_a_line_feed_are_counted_as_hidden(spark):
    segments = [header(), address(), address(city="LONGTOWN"), trade()]
    text = "".join(segment[:-1] + "\n" for segment in segments)
    hidden_counts_df = count_hidden_segments(
        make_deliveries_df(spark, [delivery("1", text)])
    )
    assert hidden_counts_df.collect() == [("2024-02", "CA", 2, 1, 1)]


def test_load_coverage_shows_duplicate_loads_gaps_and_late_arriving_reports(
    spark, target, tmp_path
):
    on_time = delivery("1", header(), loaded_at="2000-01-01")
    source = write_rows(tmp_path / "source.parquet", "raw_reports", [on_time])
    for _ in range(2):
        run_load(spark, source, target, 2024, 2, tables=[])
    late = delivery("2", header(), loaded_at="2999-01-01")
    deliveries_df = make_deliveries_df(
        spark, [on_time, late, delivery("3", header(), "2024-03-01")]
    )
    coverage_df = audit_load_coverage(
        build_run_log(spark, target), deliveries_df, MonthWindow.of(2024, 2, 2024, 3)
    )
    header_coverage_df = coverage_df.filter(
        "profile_name = 'typed' AND table_name = 'header'"
    )
    assert sorted(row[2:] for row in header_coverage_df.collect()) == [
        ("2024-02", 2, 2, 1),
        ("2024-03", 0, 1, 1),
    ]
