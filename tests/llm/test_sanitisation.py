"""Tests for PII sanitisation. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bureaumill.llm.identifiers import find_identifiers
from bureaumill.llm.queries import personal_data
from bureaumill.llm.sanitisation import DisclosureConfig, sanitise
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    read_table_rows,
    with_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    "a@b.co",
    "x_y",
    "@",
    ".",
    "-",
    "+",
    " ",
    "_",
    "é😀",
    "1",
    "0255",
    "256",
    "10.0.0.1",
    "(",
    "\n",
    "4111 1111 1111 1111",
    "4111111111111112",
    "+1 (555) 010-2030",
    "378282246310005",
]
FILLER = "and so on " * 300


def is_valid(kind: str, value: str) -> bool:
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def brute_force(text) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_risky_words(texts, config: DisclosureConfig) -> list[set]:
    """Return each text's risky words by checking all word-email pairs; assumes whitespace-delimited tokens."""
    inverted_index = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for word in text.split():
            inverted_index[word].add(doc_id)

    def discloses(word: str, email: str) -> bool:
        shared_docs = inverted_index[word] & inverted_index[email]
        information_content = math.log(len(texts) / len(inverted_index[email]))
        pmi = information_content + math.log(
            len(shared_docs) / len(inverted_index[word])
        )
        return (
            len({texts[doc_id] for doc_id in shared_docs}) >= config.min_support
            and pmi * config.alpha >= information_content
            and len(shared_docs) * pmi >= math.log(len(texts))
        )

    def filter_risky_words(words: set) -> set:
        emails = {word for word in words if "@" in word}
        return {
            word
            for word in words - emails
            for email in emails
            if discloses(word, email)
        }

    all_risky_words = set().union(
        *(filter_risky_words(set(text.split())) for text in texts)
    )
    return [all_risky_words & set(text.split()) for text in texts]


def collect_sanitised_texts(spark, texts, **config_kwargs) -> list:
    df = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    sanitised_df = sanitise(df, DisclosureConfig(**config_kwargs))
    return [row.sanitised_text for row in sanitised_df.orderBy("doc_id").collect()]


def test_identifiers_match_brute_force(spark):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=n % 14)) for n in range(3000)
    ]
    spans_df = make_documents_df(spark, enumerate(texts)).select(
        "text", find_identifiers(F.col("text"))
    )
    for text, spans in spans_df.collect():
        assert [(span.kind, span.start, span.end) for span in spans] == brute_force(
            text
        ), text


def test_masks_identifiers_and_preserves_other_text(spark):
    cases = {
        "﻿😀 a@b.co﻿, 10.0.0.1 é": "﻿😀 [EMAIL]﻿, [IP] é",
        "4111-1111-1111-1111 or +1 (555) 010-2030": "[CARD] or [PHONE]",
        "root@10.0.0.1!": "[EMAIL]!",
        "+1 555 010 2030@b.co.": "[PHONE][EMAIL].",
        "1.2.3.256 and 4111111111111112": "1.2.3.256 and 4111111111111112",
    }
    assert collect_sanitised_texts(spark, [*cases, *EDGE_CASE_TEXTS]) == [
        *cases.values(),
        *EDGE_CASE_TEXTS,
    ]


def test_disclosing_terms_are_generalised_or_removed(spark):
    pii_texts = [f"note{n} the Rosalind Qwyx of rq@b.co, ROSALIND" for n in range(4)]
    background_texts = [f"note{n} the roses of b co" for n in range(60)]
    assert collect_sanitised_texts(spark, pii_texts + background_texts) == [
        *(f"note{n} the Ros* [REMOVED] of [EMAIL], ROS*" for n in range(4)),
        *background_texts,
    ]


@pytest.mark.parametrize("alpha, town", [(1.1, "Tarn"), (2, "[REMOVED]")])
def test_alpha_controls_disclosure_threshold(spark, alpha, town):
    # The email address has 4 bits of information, and the town discloses 3 of them.
    texts = [f"n{n} Tarn a@b.co" for n in range(4)] + ["Tarn"] * 4 + ["a b co"] * 56
    assert collect_sanitised_texts(spark, texts, alpha=alpha)[3:5] == [
        f"n3 {town} [EMAIL]",
        town,
    ]


def test_disclosing_term_is_also_removed_from_documents_without_its_entity(spark):
    texts = [f"n{n} Qwyx a@b.co" for n in range(9)] + ["ask Qwyx"] + ["ask a b co"] * 90
    assert collect_sanitised_texts(spark, texts)[8:] == [
        "n8 [REMOVED] [EMAIL]",
        "ask [REMOVED]",
        *texts[10:],
    ]


def test_cooccurrence_is_counted_regardless_of_distance(spark):
    gaps = [""] * 4 + [FILLER] * 6
    texts = [f"n{n} Qwyx {gap}a@b.co" for n, gap in enumerate(gaps)] + [
        "and so on a b co"
    ] * 90
    assert collect_sanitised_texts(spark, texts)[:10] == [
        f"n{n} [REMOVED] {gap}[EMAIL]" for n, gap in enumerate(gaps)
    ]


@pytest.mark.parametrize("alpha", [1, 1.7])
def test_disclosing_terms_match_brute_force(spark, alpha):
    rng = random.Random(0)

    def make_message() -> str:
        person_ids = rng.sample(range(40), rng.randrange(4))
        names = [
            f"{prefix}{n}" for n in person_ids for prefix in "xyz" if rng.random() < 0.6
        ]
        email_groups = [f"p{n}@b.co q{n // 2}@b.co r{n}@b.co" for n in person_ids]
        return " ".join(
            [*names, FILLER, *(group for group in email_groups if rng.random() < 0.8)]
        )

    texts = [make_message() for _ in range(200)]
    texts += texts[:30]
    sanitised_df = sanitise(
        make_documents_df(spark, enumerate(texts)), DisclosureConfig(alpha)
    ).orderBy("doc_id")
    detected_terms = [
        {row.text[span.start : span.end] for span in row.spans if span.kind == "term"}
        for row in sanitised_df.collect()
    ]
    assert any(detected_terms) and detected_terms == find_risky_words(
        texts, DisclosureConfig(alpha)
    )


def test_long_email_list_repeated_across_documents(spark):
    emails = " ".join(f"p{n}@b.co" for n in range(3000))
    texts = [f"n{n} Qwyx {emails}" for n in range(3)] + ["b co"] * 40
    assert collect_sanitised_texts(spark, texts)[:3] == [
        f"n{n} [REMOVED]" + " [EMAIL]" * 3000 for n in range(3)
    ]


def test_duplicate_texts_do_not_increase_support(spark):
    texts = ["rare words beside a@b.co"] * 10 + ["other"] * 50
    assert collect_sanitised_texts(spark, texts)[0] == "rare words beside [EMAIL]"


def test_duplicate_and_null_ids(spark):
    texts = [f"n{n} Qwyx a@b.co" for n in range(3)]
    rows = [
        (None, texts[0]),
        (1, texts[1]),
        (1, texts[1]),
        (1, texts[2]),
        *[(1, "a b co")] * 40,
    ]
    result = (
        sanitise(make_documents_df(spark, rows)).where(F.size("spans") > 0).collect()
    )
    assert sorted(row.sanitised_text for row in result) == [
        f"n{n} [REMOVED] [EMAIL]" for n in (0, 1, 1, 2)
    ]


def test_very_long_texts(spark):
    unchanged = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 150_000,
        "+1" + " " * 300_000,
    ]
    texts = [*unchanged, "a@b" + ".c" * 100_000, "é a@b.co " * 20_000]
    assert collect_sanitised_texts(spark, texts) == [
        *unchanged,
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_empty_input(spark):
    assert collect_sanitised_texts(spark, []) == []


def test_query_reports_all_identifiers_without_python_udfs(spark, small_dir):
    result_df = personal_data(spark, small_dir)
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    for row in result_df.collect():
        spans = brute_force(texts.pop(row.doc_id))
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert re.findall(r"\b(?!term)\w+:\d+:\d+", row.spans) == formatted_spans
        assert spans or not row.spans
        for kind in PATTERNS:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
    assert not texts
