import re

import pytest

from bureaumill.llm import decontamination
from bureaumill.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from bureaumill.llm.queries import benchmark_overlap
from bureaumill.operators.frames import create_lookup_df
from tests.compare import assert_tables_equal, row_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    run_reference_sql,
    with_conflicting_columns,
    random_words,
)


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_lookup_df(spark, rows, "item_id long, text string")
    )


def split(text) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(text, items: list) -> tuple:
    doc_words = split(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(split, items)):
        size = min(len(item_words), 10)
        windows = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(doc_words) - size + 1):
            if size and tuple(doc_words[start : start + size]) in windows:
                hit_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(matched_item_ids),
        bool(hit_positions),
    )


@pytest.mark.parametrize("filter_blocks", [1, decontamination.MAX_FILTER_BLOCKS])
def test_matches_brute_force_regardless_of_filter_saturation(
    spark, monkeypatch, filter_blocks
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BLOCKS", filter_blocks)
    items = [
        " ".join(random_words(-size, size, vocabulary=3))
        for size in (3, 4, 5, 6, 9, 10, 11, 400)
    ]
    items += [items[-1], *EDGE_CASE_TEXTS, "IT s"]
    texts = [", ".join(random_words(n, n, vocabulary=3)).upper() for n in range(120)]
    texts += [
        *EDGE_CASE_TEXTS,
        "ünï cödé",
        " ".join(random_words(0, 50_000)) + "_" + items[6],
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    result_df = find_contamination(
        documents_df, make_benchmark_df(spark, enumerate(items))
    ).orderBy("doc_id")
    assert result_df.select(
        "n_words", "n_hit", "item_ids", "contaminated"
    ).collect() == [brute_force(text, items) for text in texts]


@pytest.mark.parametrize("min_percent, hits", [(100, []), (78, []), (77, [(1, 11)])])
def test_lower_containment_threshold_matches_edited_window(spark, min_percent, hits):
    # The changed word breaks two of the nine shingles.
    documents_df = make_documents_df(spark, [(1, "x a b c d CHANGED f g h i j y")])
    benchmark_df = make_benchmark_df(spark, [(7, "a b c d e f g h i j")])
    (row,) = find_contamination(
        documents_df, benchmark_df, OverlapConfig(10, 2, min_percent)
    ).collect()
    assert [tuple(hit) for hit in row.hits] == hits


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a leak"),
        (1, "a leak"),
        (1, "clean"),
        (None, "leak"),
        (None, None),
        (None, None),
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    clean_df = drop_contaminated(
        documents_df, make_benchmark_df(spark, [(None, "Leak!"), (None, "Leak!")])
    )
    assert clean_df.columns == documents_df.columns
    assert row_multiset(clean_df.select("doc_id", "text")) == {
        (1, "clean"): 1,
        (None, None): 2,
    }


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "a")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_tables_equal(
        benchmark_overlap(spark, small_dir),
        run_reference_sql(small_dir, "benchmark_overlap"),
    )
