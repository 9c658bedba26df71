import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from bureaumill.llm.filter_audit import audit_filter_orders, evaluate_filters
from bureaumill.llm.queries import filter_interactions
from bureaumill.llm.term_matrix import TermMatrix
from bureaumill.operators.frames import create_lookup_df
from bureaumill.sources.scratch import scratch_space
from tests.compare import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    run_reference_sql,
    with_conflicting_columns,
    random_words,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CLEAN = " ".join(random_words(0, 200))


def make_corpus_df(spark, rows):
    df = create_lookup_df(
        spark, rows, "doc_id long, text string, lang string"
    ).coalesce(3)
    return with_conflicting_columns(df).withColumns(
        {"label": F.lit(1), "fails": F.lit("own")}
    )


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_lookup_df(spark, rows, "doc_id long, quality int, toxic int")
    )


def collect_failures(spark, rows) -> Counter:
    evaluated_df = evaluate_filters(
        make_corpus_df(spark, [(*row, "en") for row in rows])
    )
    return Counter((row.doc_id, row.fails) for row in evaluated_df.collect())


def apply_filters_in_every_order(rows, labels) -> list[tuple]:
    """Compute the expected audit rows by applying the filters sequentially in every order."""

    def get_failed_filters(doc_id, text) -> set[str]:
        words = WORD.findall(text)
        lower_id_texts = (
            other or ""
            for n, other, _ in rows
            if None not in (n, doc_id) and n < doc_id
        )
        failure_flags = (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            any(symbol in text for symbol in "#$%&*|"),
            text in lower_id_texts,
        )
        return {
            filter_id
            for filter_id, has_failed in zip("ABCDE", failure_flags)
            if has_failed
        }

    positive_ids = [
        {row[0] for row in labels if row[label_index] == 1} - {None}
        for label_index in (1, 2)
    ]
    evaluated = [
        (lang or "", doc_id, get_failed_filters(doc_id, text or ""))
        for doc_id, text, lang in rows
    ]
    steps, shapley = [], Counter()
    for lang in {lang for lang, _, _ in evaluated}:
        lang_docs = [
            (doc_id, failed)
            for doc_lang, doc_id, failed in evaluated
            if doc_lang == lang
        ]
        for order in permutations("ABCDE"):
            remaining = lang_docs
            for step, filter_id in enumerate(order, 1):
                removed = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if filter_id not in failed
                ]
                n_redundant = sum(filter_id in failed for _, failed in lang_docs) - len(
                    removed
                )
                n_unique = sum(failed == {filter_id} for _, failed in lang_docs)
                removed_per_label = [
                    sum(doc_id in ids for doc_id in removed) for ids in positive_ids
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    n_redundant,
                    n_unique,
                    *removed_per_label,
                )
                steps.append((lang, "".join(order), step, *counts, filter_id))
                shapley[lang, filter_id] += len(removed)
    return sorted((*step[:-1], shapley[step[0], step[-1]], step[-1]) for step in steps)


@pytest.mark.parametrize("shard_bytes", [2_000, 1 << 24])
def test_term_matrix_counts_all_words_with_shared_dictionary(spark, shard_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        "a A a",
        *(" ".join(random_words(n, 5 * n, 300)) for n in range(60)),
    ]
    documents_df = make_documents_df(spark, enumerate(texts))
    with scratch_space(spark) as scratch:
        matrix = TermMatrix(documents_df, F.col("doc_id"), scratch, shard_bytes)
        entries = matrix.dictionary().collect()
        rows = matrix.rows().orderBy("label").collect()
    terms = {entry.term_id: entry.term for entry in entries}
    assert len(terms) == len(set(terms.values())) == len(entries)
    term_counts = [
        sorted(zip(map(terms.get, row.term_ids), row.counts)) for row in rows
    ]
    assert term_counts == [
        sorted(Counter(WORD.findall(text or "")).items()) for text in texts
    ]


def test_filter_threshold_boundaries(spark):
    words = random_words(1, 100)
    failures_by_text = {
        CLEAN: "",
        " ".join(random_words(2, 199)): "A",
        " ".join(words * 2): "",
        " ".join([*words * 2, words[0]]): "B",
        (CLEAN + " " + "X" * 90).ljust(3000, "😀"): "",
        (CLEAN + " " + "X" * 91).ljust(3000, "😀"): "C",
        CLEAN + "É" * 500: "",
        CLEAN + "|": "D",
        "A A A #": "ACD",
    }
    assert collect_failures(spark, enumerate(failures_by_text)) == Counter(
        enumerate(failures_by_text.values())
    )


def test_duplicate_filter_requires_match_with_lower_id(spark):
    rows = [
        (5, CLEAN),
        (2, CLEAN),
        (2, CLEAN),
        (None, CLEAN),
        (7, None),
        (8, ""),
        (9, CLEAN + " "),
    ]
    expected = [(5, "E"), (2, ""), (2, ""), (None, ""), (7, "A"), (8, "AE"), (9, "")]
    assert collect_failures(spark, rows) == Counter(expected)


def test_text_larger_than_shard_is_fully_counted(spark):
    text = " ".join([*random_words(3, 400_000, 1000), "last"])
    (row,) = evaluate_filters(
        make_corpus_df(spark, [(1, text, None)]), shard_bytes=100_000
    ).collect()
    assert tuple(row) == (1, "", 400_001, 1001, "B")


def test_audit_matches_sequential_filtering_in_every_order(spark):
    rng = random.Random(0)

    def make_text(seed: int) -> str:
        text = " ".join(
            random_words(seed, rng.choice([20, 300]), rng.choice([5, 10**6]))
        )
        return rng.choice([text, text, text.upper()]) + rng.choice(["", "", " &"])

    texts = [*EDGE_CASE_TEXTS, *map(make_text, range(60))]
    languages = ["en", "en", "de", "", None]
    rows = [(n, rng.choice(texts), rng.choice(languages)) for n in range(120)]
    rows += [rows[3], rows[3], (None, CLEAN, "en"), (200, CLEAN, "clean only")]
    label_values = [0, 1, None]
    labels = [
        (n, *rng.choices(label_values, k=2))
        for n in [*range(90), *range(20), None, 999]
    ]
    evaluated_df = evaluate_filters(make_corpus_df(spark, rows), shard_bytes=10_000)
    audit_df = audit_filter_orders(evaluated_df, make_labels_df(spark, labels))
    assert sorted(map(tuple, audit_df.collect())) == apply_filters_in_every_order(
        rows, labels
    )


def test_audits_subset_of_filters(spark):
    evaluated_df = evaluate_filters(make_corpus_df(spark, [(1, "LOUD #", "en")]))
    audit_df = audit_filter_orders(
        evaluated_df, make_labels_df(spark, []), "BD"
    ).filter("filter = 'D'")
    assert sorted(
        map(tuple, audit_df.select("step", "unique_fails", "shapley").collect())
    ) == [
        (1, 1, 2),
        (2, 1, 2),
    ]


@pytest.mark.parametrize("rows, steps", [([], 0), ([(None, None, None)], 600)])
def test_handles_empty_and_all_null_input(spark, rows, steps):
    evaluated_df = evaluate_filters(make_corpus_df(spark, rows))
    assert (
        len(audit_filter_orders(evaluated_df, make_labels_df(spark, [])).collect())
        == steps
    )


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_reference_sql(small_dir, "filter_interactions")
    assert_tables_equal(filter_interactions(spark, small_dir), expected)
