"""Tests for user-supplied layouts: new segment types and effective-dated field changes."""

import json
from dataclasses import replace
from datetime import date

import pytest

from bureaumill.cli import main
from bureaumill.errors import ConflictError, RequestError
from bureaumill.layouts.dated import Layout, parse_layouts
from bureaumill.layouts.fields import AMOUNT, INTEGER, MONTH, Field
from bureaumill.layouts.profiles import RAW, TYPED
from bureaumill.operators.parsing import parse_table
from bureaumill.plans.compaction import compact_table
from bureaumill.plans.load import restart_load, run_load
from bureaumill.sources.stored_table import Step
from bureaumill.sources.warehouse import Warehouse
from bureaumill.streaming.typed_load import TypedLoadStream
from tests.builders import make_deliveries_df, delivery, header, record, write_rows
from tests.stops import list_files, stop_before_recording

LAYOUT_CHANGE_DATE = date(2024, 2, 15)
LAYOUT_V1 = Layout(
    "permit",
    1,
    (Field("issued", 3, 10, MONTH),),
    code="XP",
    rules=(("issued", "year_month"),),
)
LAYOUT_V2 = Layout(
    "permit", 2, (Field("fee", 90, 96, AMOUNT),), valid_from=LAYOUT_CHANGE_DATE
)
PERMITS = (
    header() + record("XP", {3: "unknown"}) + record("XP", {3: "01/2020", 90: "$2K"}, 2)
)


def test_schema_evolution_adds_column_without_rewriting_rows(spark, tmp_path, target):
    rows = [
        delivery(day, PERMITS, day)
        for day in ("2024-01-31", "2024-02-14", "2024-02-15")
    ]
    source = write_rows(tmp_path / "source.parquet", "raw_reports", rows)
    (tmp_path / "layouts.json").write_text(json.dumps([LAYOUT_V1.to_dict()]))
    spark.sql(f"CREATE DATABASE permits LOCATION '{tmp_path}/catalog'")
    options = ["--tables", "permit", "--database", "permits", "--layouts"]
    main(["load", source, target, "2024-01", *options, str(tmp_path / "layouts.json")])
    assert "fee" not in spark.table("permits.typed_permit").columns
    january_dirs = Warehouse(spark, target, TYPED).table("permit").folders()

    with stop_before_recording("typed_permit"):
        load_kwargs = {
            "layouts": [LAYOUT_V2],
            "tables": ["permit", "death"],
            "run_id": "feb",
        }
        run_load(spark, source, target, 2024, 2, **load_kwargs)
    restart_load(spark, target, "feb")

    table = Warehouse(spark, target, TYPED).table("permit")
    assert table.folders(["2024-01"]) == january_dirs
    for permits_df in (table.read(), spark.newSession().table("permits.typed_permit")):
        actual_df = permits_df.select(
            "bus_ptnr", "order_in_segment", "layout_version", "issued", "fee"
        )
        assert sorted(actual_df.collect()) == [
            ("2024-01-31", 2, 1, "202001", None),
            ("2024-02-14", 2, 1, "202001", None),
            ("2024-02-15", 2, 2, "202001", 2000),
        ]


def test_writer_with_stale_schema_cannot_drop_new_column(spark, tmp_path, target):
    rows = [delivery("1", PERMITS, "2024-02-15")]
    source = write_rows(tmp_path / "source.parquet", "raw_reports", rows)
    stale_warehouse = Warehouse(spark, target, TYPED.extended(layouts=[LAYOUT_V1]))
    for _ in range(2):
        run_load(
            spark,
            source,
            target,
            2024,
            2,
            layouts=[LAYOUT_V2],
            tables=["permit"],
            header=False,
        )

    with pytest.raises(ConflictError, match="layouts"):
        compact_table(stale_warehouse.table("permit"))
    table = stale_warehouse.reopened().table("permit")
    assert compact_table(table) == ["2024-02"]
    assert table.read().select("fee").collect() == [(2000,)] * 2


def test_running_stream_applies_new_layouts_in_next_batch(spark, target):
    stream = TypedLoadStream(spark, target)
    updated_warehouse = Warehouse(
        spark, target, TYPED.extended(layouts=[LAYOUT_V1, LAYOUT_V2])
    )
    stream.store(
        make_deliveries_df(spark, [delivery("1", PERMITS, "2024-02-15")]), Step("batch")
    )
    assert updated_warehouse.read("permit").select(
        "layout_version", "fee"
    ).collect() == [(2, 2000)]


def test_builtin_layout_supports_moving_and_adding_fields(spark):
    fields = (Field("product_score", 40, 45, INTEGER), Field("model", 85, 88))
    profile = TYPED.extended(
        layouts=[Layout("bureau_score", 2, fields, LAYOUT_CHANGE_DATE)]
    )
    old_report, new_report = (
        header() + record("BS", {start: "  700", 85: "NEW"}, 2) for start in (3, 40)
    )
    rows = [
        delivery(f"{name} {day}", text, f"2024-02-{day}")
        for name, text in (("old", old_report), ("new", new_report))
        for day in (14, 15)
    ]
    scores_df = parse_table(make_deliveries_df(spark, rows), profile, "bureau_score")
    actual_rows = scores_df.select(
        "bus_ptnr", "product_score", "model", "layout_version"
    ).collect()
    assert sorted(actual_rows) == [
        ("new 15", 700, "NEW", 2),
        ("old 14", 700, None, None),
    ]


def test_segment_type_is_ignored_before_effective_date(spark):
    profile = TYPED.extended(
        layouts=[replace(LAYOUT_V1, valid_from=LAYOUT_CHANGE_DATE)]
    )
    rows = [delivery(day, PERMITS, day) for day in ("2024-02-14", "2024-02-15")]
    permits_df = parse_table(make_deliveries_df(spark, rows), profile, "permit")
    assert [row.bus_ptnr for row in permits_df.collect()] == ["2024-02-15"]


@pytest.mark.parametrize(
    ("changes", "fault"),
    [
        ({"fields": (Field("issued", 3, 10, INTEGER),)}, "changes the type"),
        ({"fields": (Field("file_date", 3, 10),)}, "can't use"),
        ({"fields": (Field("fee", 9, 9),)}, "misplaces"),
        ({"version": 1}, "given twice"),
        ({"valid_from": None}, "out of order"),
        ({"code": "XQ"}, "another code"),
        ({"table": "other", "code": "TC"}, "needs a code"),
        ({"table": "other", "code": "XP"}, "needs a code"),
        ({"table": "header"}, "takes no layouts"),
        ({"rules": (("fee", "plausible"),)}, "has the check"),
        ({"rules": (("price", "year_month"),)}, "has no field"),
    ],
)
def test_incompatible_layout_is_rejected_without_modifying_target(
    spark, target, changes, fault
):
    Warehouse(spark, target, TYPED.extended(layouts=[LAYOUT_V1]))
    files_before = list_files(target)
    with pytest.raises(RequestError, match=fault):
        run_load(
            spark, "unread", target, 2024, 2, layouts=[replace(LAYOUT_V2, **changes)]
        )
    assert list_files(target) == files_before


def test_layouts_round_trip_through_json_and_require_typed_profile():
    assert parse_layouts(json.dumps([LAYOUT_V1.to_dict(), LAYOUT_V2.to_dict()])) == [
        LAYOUT_V1,
        LAYOUT_V2,
    ]
    with pytest.raises(RequestError, match="can't be read"):
        parse_layouts('[{"table": "permit"}]')
    with pytest.raises(RequestError, match="typed profile"):
        RAW.extended(layouts=[LAYOUT_V1])
