import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from bureaumill.llm.inputs import read_tokenizer_file
from bureaumill.llm.queries import document_token_counts
from bureaumill.llm.token_counts import (
    count_tokens,
    read_pieces,
    aggregate_token_counts,
)
from bureaumill.llm.unigram import UnigramVocabulary
from tests.compare import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    read_table_rows,
    with_conflicting_columns,
)

TOKEN_LOG_PROBS = {
    "▁": -1.0,
    "a": -2.1,
    "b": -2.03,
    "ab": -3.007,
    "▁a": -2.5,
    "bab": -4.0001,
    "aaa": -7.0,
}


def segmentations(text: str):
    """Yield (log probability, token count) for every segmentation of the text."""
    if not text:
        yield 0.0, 0
    for piece, score in TOKEN_LOG_PROBS.items():
        if text.startswith(piece):
            for suffix_score, n_tokens in segmentations(text[len(piece) :]):
                yield score + suffix_score, n_tokens + 1


@pytest.fixture(scope="module")
def plain_count():
    """Return a function that counts tokens word by word using a reference unigram implementation."""
    byte_fallback_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    model = Unigram(
        [("<unk>", 0.0), *byte_fallback_pieces, *read_pieces().items()], 0, True
    )
    return lambda text: sum(
        len(model.tokenize(f"▁{word}"))
        for word in re.findall(r"[^ \t-\r]+", text or "")
    )


@settings(deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=9), max_size=12))
def test_trie_finds_highest_scoring_segmentation(words):
    for word, (n_tokens, score) in zip(
        words, UnigramVocabulary(TOKEN_LOG_PROBS).segment(words), strict=True
    ):
        assert (score, n_tokens) == pytest.approx(max(segmentations(f"▁{word}")))


def test_ties_are_broken_by_longest_final_piece():
    vocabulary = UnigramVocabulary({"▁": -1.0, "a": -1.0, "b": -2.0, "ab": -3.0})
    assert vocabulary.segment(["ab"]) == [(2, -4.0)]


def test_shared_prefix_is_scored_once():
    scored_characters = []

    class SpyVocabulary(UnigramVocabulary):
        def forward(self, lattice, characters):
            scored_characters.extend(characters)
            return super().forward(lattice, characters)

    SpyVocabulary(TOKEN_LOG_PROBS).segment(["ababa", "ababb", "ab", "ababa"])
    assert sorted(scored_characters) == sorted("▁abab" + "a" + "b")


def test_edge_case_and_very_long_texts(spark, plain_count):
    texts = [*EDGE_CASE_TEXTS, "the quick brown fox " * 50_000, "unbroken" * 20_000]
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, enumerate(texts))),
        read_pieces(),
    )
    rows = counts_df.orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows] == list(map(plain_count, texts))
    assert rows[0].fields == "own"


def test_totals_include_duplicate_rows_and_byte_fallback_tokens(spark):
    counts_df = count_tokens(
        make_documents_df(spark, [(1, "ab é"), (1, "ab é"), (None, None)]),
        TOKEN_LOG_PROBS,
    )
    assert row_multiset(aggregate_token_counts(counts_df, "doc_id")) == {
        (1, 2, 10): 1,
        (None, 1, 0): 1,
    }


def test_empty_input(spark):
    assert row_multiset(
        aggregate_token_counts(
            count_tokens(make_documents_df(spark, []), TOKEN_LOG_PROBS)
        )
    ) == {(0, 0): 1}


def test_query_matches_reference_and_approximates_bpe_count(
    spark, tiny_dir, plain_count
):
    result_df = document_token_counts(spark, tiny_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(tiny_dir, "documents")
    }
    counts = {row.doc_id: row.n_tokens for row in result_df.collect()}
    assert counts == {doc_id: plain_count(text) for doc_id, text in texts.items()}
    bpe = SentencePieceProcessor(model_proto=read_tokenizer_file("piece_bpe_32k.model"))
    n_bpe_tokens = sum(
        len(bpe.encode(" ".join(text.split()))) for text in texts.values()
    )
    assert sum(counts.values()) == pytest.approx(n_bpe_tokens, rel=0.1)
