import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bureaumill.llm.inputs import read_tokenizer_file
from bureaumill.llm.tokenizing import TextEncoder
from bureaumill.llm.words import WordCache, Words

TEXTS = st.lists(st.none() | st.text("aBs'1.Σé́ \t\n\x0b\x01\x1c\x85\xa0", max_size=12))


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.split(pa.array(["before", *texts], pa.string())[1:])
    expected = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.flat.to_pylist() == [
        word for text_words in expected for word in text_words
    ]


@settings(deadline=None)
@given(st.lists(st.sets(st.text("abc", max_size=3), max_size=6)))
def test_cache_returns_correct_results_after_overflow(batches):
    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer("".join(words).encode(), np.uint8), np.array(
            [*map(len, words)], int
        )

    cache = WordCache(encode_words, np.dtype(np.uint8), slots=8)
    for words in map(sorted, batches):
        assert all(
            map(
                np.array_equal, cache(pa.array(words, pa.string())), encode_words(words)
            )
        )


def test_per_word_encoding_matches_full_text_encoding():
    tokenizer_json = read_tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    encoder = TextEncoder(tokenizer_json, False)

    @settings(deadline=None)
    @given(TEXTS)
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        for text, token_ids in zip(texts, np.split(ids, offsets[1:])):
            assert (
                token_ids.tolist()
                == tokenizer.encode(text or "", add_special_tokens=False).ids
            )

    assert_encodings_match()
