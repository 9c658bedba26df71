import hashlib
import random
import sys
import unicodedata
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from bureaumill.errors import RequestError
from bureaumill.llm.backtracking import BacktrackingEncoder
from bureaumill.llm.bpe import decode_ids, encode_texts, read_ranks
from bureaumill.llm.byte_pairs import SPLIT_PATTERN
from bureaumill.llm.queries import byte_pair_round_trip
from bureaumill.operators.frames import create_lookup_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    read_table_rows,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def reference_bpe_merge(piece: str, ranks: dict[str, int]) -> list[str]:
    """Apply naive BPE: merge the lowest-ranked pair, leftmost first, until no merge applies."""
    parts = [piece] if piece in ranks else list(piece)
    while pairs := [
        (ranks[left + right], index)
        for index, (left, right) in enumerate(zip(parts, parts[1:]))
        if left + right in ranks
    ]:
        _, index = min(pairs)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


def assert_round_trip(spark, ranks, texts, pattern=SPLIT_PATTERN):
    documents_df = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    rows = (
        decode_ids(encode_texts(documents_df, ranks, pattern), ranks)
        .orderBy("doc_id")
        .collect()
    )
    encode = make_reference_encoder(ranks, pattern)
    assert [row.text for row in rows] == texts
    for row in rows:
        expected = encode(row.text or "")
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected
        assert (row.n_tokens, row.rank) == (len(expected), "own")
        assert row.decoded == (row.text or "").encode()


# Random vocabularies can rank a token before its parts, and many tokens are unreachable by merges.
@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=60),
    st.randoms(),
)
def test_backtracking_matches_reference_bpe_for_any_ranks(tokens, rng):
    ranks = {token: rank for rank, token in enumerate([*"abc", *tokens])}
    encoder = BacktrackingEncoder(ranks)
    for size in range(12):
        piece = "".join(rng.choices(list(ranks), k=size))
        assert encoder.split(piece) == reference_bpe_merge(piece, ranks)


def test_ties_merge_leftmost_first_and_rank_overrides_longest_match():
    encoder = BacktrackingEncoder({"a": 0, "b": 1, "c": 2, "bc": 3, "aa": 4, "ab": 5})
    assert encoder.split("aaaaa") == ["aa", "aa", "a"]
    assert encoder.split("abc") == ["a", "bc"]


def test_step_count_scales_linearly_with_piece_length(ranks):
    def count_steps(size: int) -> int:
        piece = "".join(
            random.Random(0).choices(["ther", "e", "....", "ing", "a"], k=size)
        )
        with patch.object(
            encoder, "may_follow", wraps=encoder.may_follow
        ) as may_follow_spy:
            encoder.split(piece)
        return may_follow_spy.call_count

    encoder = BacktrackingEncoder(
        {token.decode("latin-1"): rank for token, rank in ranks.items()}
    )
    assert count_steps(100_000) < 110 * count_steps(1_000)


@pytest.mark.parametrize(
    "name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
)
def test_round_trips_edge_case_and_duplicate_texts(spark, name):
    fragments = [
        *" \n\t\xa0\x1c\x85'.é字😀1٣",
        "  ",
        "'s",
        "'LL",
        "the",
        "Ünd",
        "язык",
        "́",
    ]
    mixed_texts = ["".join(parts) for parts in product(fragments, repeat=3)]
    assert_round_trip(
        spark, read_ranks(name), [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *mixed_texts]
    )


def test_round_trips_every_assigned_unicode_character(spark, ranks):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = [
        char
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    assert_round_trip(spark, ranks, ["".join(f"{char}'s {char}" for char in assigned)])


def test_round_trips_very_long_texts_and_pieces(spark, ranks):
    letters = "".join(random.Random(0).choices("etaoinshr", k=200_000))
    assert_round_trip(
        spark, ranks, ["some words " * 150_000, letters, "." * 50_000, " " * 50_000]
    )


def test_pattern_with_capture_groups_splits_on_full_matches(spark, ranks):
    assert_round_trip(spark, ranks, ["then there"], pattern=r"(th)e|(.)")


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        decode_ids(encode_texts(make_documents_df(spark, []), ranks), ranks).collect()
        == []
    )


def test_decoding_preserves_nulls_and_partial_utf8_sequences(spark):
    encoded_df = create_lookup_df(
        spark, [(None,), (b"",), (b"\xc3\0\0\0",)], "token_ids binary"
    )
    assert [row.decoded for row in decode_ids(encoded_df, BYTE_RANKS).collect()] == [
        None,
        b"",
        b"\xc3",
    ]


@pytest.mark.parametrize(
    "ids, error", [(b"\0\1\0\0", "no id 256"), (b"\1\0", "not a run")]
)
def test_rejects_invalid_token_ids(spark, ids, error):
    with pytest.raises(Exception, match=error):
        decode_ids(
            create_lookup_df(spark, [(ids,)], "token_ids binary"), BYTE_RANKS
        ).collect()


def test_rejects_vocabulary_missing_single_byte_tokens(spark):
    with pytest.raises(RequestError, match="single bytes"):
        encode_texts(make_documents_df(spark, []), {b"a": 0})


def test_query_matches_tiktoken_without_shuffle(spark, small_dir, ranks):
    result_df = byte_pair_round_trip(spark, small_dir)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("encode(") == 1
    )
    encode = make_reference_encoder(ranks)
    expected = []
    for row in read_table_rows(small_dir, "documents"):
        ids = np.array(encode(row["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
