"""Tests for the single-pass marker search against a brute-force search for each segment code."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bureaumill.layouts.segments import ALL_CODES, SEGMENTS
from bureaumill.operators.hits import explode_hits, hit_counts
from bureaumill.operators.overlap import select_non_overlapping_hits
from bureaumill.plans.hit_tables import extract_all_hits
from tests.builders import address, make_deliveries_df, delivery, header, record, score
from tests.compare import row_multiset

FRAGMENTS = [*"  \nX\U00020bb7CA", " CA", " CA ", " FA ", "ES ", " ES", "TC ", " IQ"]
pieces = st.sampled_from(FRAGMENTS) | st.sampled_from(ALL_CODES)
marker_texts = st.lists(pieces, max_size=60).map("".join)


def brute_force_hits(body: str) -> list[tuple[str, int, int, str]]:
    hits = []
    for code, segment in SEGMENTS.items():
        marker = f" {code} " if segment.anchored else f"{code} "
        end = 0
        for order in range(1, body.count(marker) + 1):
            end = body.index(marker, end) + len(marker)
            hits.append((code, order, end - 3, body[end - 3 : end - 3 + segment.width]))
    return hits


def found(spark, text: str) -> list[tuple[str, int]]:
    hits_df = extract_all_hits(
        make_deliveries_df(spark, [delivery("1", text)])
    ).orderBy("hit_offset")
    return [(hit.segment_code, hit.hit_offset) for hit in hits_df.collect()]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("FULL CA CA ", [("CA", 5)]),
        ("FULL CA CA CA ", [("CA", 5), ("CA", 11)]),
        ("FULL CA  CA ", [("CA", 5), ("CA", 9)]),
        ("FULL CA FA ", [("CA", 5), ("FA", 8)]),
        ("FULLCA CA ", [("CA", 7)]),
        ("FULL ES ES ", [("ES", 5), ("ES", 8)]),
        ("FULL JAMES AFRICA ", [("ES", 8)]),
        ("FULL\nCA \nTC ", [("TC", 9)]),
        ("FULLI ", [("LI", 3)]),
        (" CA noise FULL IQ", []),
    ],
)
def test_finds_markers_at_expected_offsets(spark, text, expected):
    assert found(spark, text) == expected


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(marker_texts, min_size=30, max_size=30))
def test_all_search_methods_match_brute_force(spark, texts):
    bodies = {str(index): f"FULL{text}" for index, text in enumerate(texts)}
    reports_df = make_deliveries_df(
        spark, [delivery(key, body) for key, body in bodies.items()]
    )
    expected = [
        (key, *hit) for key, body in bodies.items() for hit in brute_force_hits(body)
    ]

    assert row_multiset(
        extract_all_hits(reports_df).drop("file_date", "family")
    ) == Counter(expected)
    for codes in (ALL_CODES, ["CA"], ["ES"], ["FA", "ES", "CA"]):
        expected_subset = [(*hit[:3], hit[4]) for hit in expected if hit[1] in codes]
        assert row_multiset(explode_hits(reports_df, codes, keep=["id"])) == Counter(
            expected_subset
        )
    counts = Counter(hit[:2] for hit in expected)
    for report in reports_df.select("id", hit_counts()).collect():
        assert report.hit_counts == [counts[report.id, code] for code in ALL_CODES]


def test_finds_all_hits_in_long_report(spark):
    text = header() + address() * 5_000 + score(700)
    hits = found(spark, text)
    assert len(hits) == 5_001
    assert hits[-1] == ("BS", len(text) - 80)


def test_non_overlapping_hits_skip_false_positives(spark):
    text = (
        header(first_name="JAMES")
        + address(street="JONES CO LANE")
        + record("DT", {10: "BP "})
    )
    segments = select_non_overlapping_hits(
        make_deliveries_df(spark, [delivery("1", text)]), keep=()
    ).collect()
    assert segments == [(1, "CA", 320, 2), (2, "DT", 480, 0), (3, "BP", 490, 0)]
