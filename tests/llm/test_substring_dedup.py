import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bureaumill.llm.queries import repeated_passages
from bureaumill.llm.substring_dedup import remove_repeated_passages
from bureaumill.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    run_reference_sql,
    with_conflicting_columns,
    random_words,
)

LETTERS = st.text("abc", max_size=14)


def split(text) -> tuple:
    return tuple(re.findall(r"[^ \t-\r]+", text or ""))


def brute_force(rows, ngram_size: int) -> Counter:
    def get_ngrams(doc_id, text):
        words = split(text) if doc_id is not None else ()
        return [
            words[start : start + ngram_size]
            for start in range(len(words) - ngram_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(doc_id, text):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    results = Counter()
    for doc_id, text in rows:
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_ngrams(doc_id, text))
            if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(ngram_size)
        }
        retained_words = tuple(
            word for i, word in enumerate(split(text)) if i not in removed_positions
        )
        results[doc_id, len(split(text)), len(removed_positions), retained_words] += 1
    return results


def collect_results(deduplicated_df) -> Counter:
    rows = deduplicated_df.collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, split(row.kept_text)) for row in rows
    )


@settings(deadline=None, max_examples=400)
@given(st.lists(LETTERS, max_size=5), st.integers(0, 5), LETTERS)
def test_matching_statistics(passages, doc_id, text):
    def get_longest_match_length(end: int) -> int:
        suffix_matches = (
            any(text[start:end] in passage for passage in passages[:doc_id])
            for start in range(end)
        )
        return sum(suffix_matches)

    statistics = SuffixAutomaton.of(enumerate(passages)).matching_statistics(
        doc_id, text
    )
    assert list(statistics) == [
        get_longest_match_length(end) for end in range(1, len(text) + 1)
    ]


def test_removes_only_duplicate_passages_of_at_least_50_words(spark):
    passage = random_words(0, 50)
    rows = [
        (2, "Before\n\n" + "\t".join(passage) + " after  it"),
        (1, " ".join(passage * 2)),
        (3, " ".join(["other", *passage[1:]])),
    ]
    deduplicated_df = remove_repeated_passages(make_documents_df(spark, rows))
    first, second, third = deduplicated_df.orderBy("doc_id").collect()
    assert (first.kept_text, third.kept_text) == (first.text, third.text)
    assert second.kept_text == "Before\n\nafter  it"
    assert [tuple(span) for span in second.removed_spans] == [(1, 51)]


@pytest.mark.parametrize("broadcast, crowded", [(4096, 256), (0, 10**6), (5, 2)])
def test_every_execution_path_matches_brute_force(spark, broadcast, crowded):
    shared_passage = random_words("common", 30)
    texts = [" ".join(random_words(n, 60, vocabulary=2)) for n in range(40)]
    texts += [
        " ".join([*random_words(n % 25, 9), *shared_passage, *random_words(-n, 9, 2)])
        for n in range(60)
    ]
    texts += [*EDGE_CASE_TEXTS, "la " * 3000, "la " * 500, texts[0]]
    rows = [
        *enumerate(texts, -20),
        (None, texts[1]),
        (500, texts[2]),
        (500, texts[2]),
        (500, "b"),
    ]
    df = with_conflicting_columns(make_documents_df(spark, rows))
    assert collect_results(
        remove_repeated_passages(df, 12, broadcast, crowded)
    ) == brute_force(rows, 12)


def test_very_long_documents(spark):
    words = random_words(0, 150_000)
    rows = [(1, " ".join(words)), (2, " ".join(["new", *words[70_000:], "end"]))]
    deduplicated_rows = (
        remove_repeated_passages(make_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed for row in deduplicated_rows] == [0, 80_000]
    assert deduplicated_rows[1].kept_text == "new end"


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_query_matches_sql(spark, tiny_dir):
    assert_tables_equal(
        repeated_passages(spark, tiny_dir),
        run_reference_sql(tiny_dir, "repeated_passages"),
    )
