"""Encode texts as token ids inside Spark tasks, using a ``tokenizers`` vocabulary file."""

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from bureaumill.llm.byte_pairs import to_rank_encoding
from bureaumill.llm.words import WordCache, Words, sizes_to_offsets, ranges

ID_TYPE = np.dtype("<u4")

_ENCODE_BATCH_SIZE = 128
# The rank encoding's split regex overflows the stack on about a million spaces.
_MAX_RANKED_CHARS = 100_000
_SEPARATOR = " \x01 "
_SPACING_PROBE = " It's  two\twords,\r\nor 42 - é\x0b.\x0c"


class TextEncoder:
    """Encodes texts as token ids without adding special tokens.

    If the tokenizer drops whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded about once and cached, which is several times faster and gives
    the same ids. Plain byte-level vocabularies get a similar speedup from encoding by merge rank.
    """

    def __init__(self, tokenizer_json: bytes, special_tokens_as_text: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.encode_special_tokens = special_tokens_as_text
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._ranks = (
            to_rank_encoding(tokenizer_json) if special_tokens_as_text else None
        )
        text_ids, _ = self._encode_texts([_SPACING_PROBE])
        word_ids, _ = self._encode_texts(_SPACING_PROBE.split())
        drops_whitespace = np.array_equal(text_ids, word_ids)
        self._word_ids = (
            WordCache(self._encode_words, ID_TYPE) if drops_whitespace else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and per-text offsets, treating nulls as empty texts."""
        if self._word_ids is None:
            ids, sizes = self._encode_texts(texts.fill_null("").to_pylist())
            return ids, sizes_to_offsets(sizes)
        words = Words.split(texts)
        distinct, inverse = words.distinct()
        ids, sizes = self._word_ids(distinct)
        starts = sizes_to_offsets(sizes)[inverse]
        sizes = sizes[inverse]
        return ids[ranges(starts, sizes)], sizes_to_offsets(sizes)[words.offsets]

    def _encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the token count of each text."""
        ids, sizes = array("I"), []
        for batch in _batch_texts(texts):
            for text_ids in self._encode_portion(batch):
                ids.fromlist(text_ids)
                sizes.append(len(text_ids))
        return np.array(ids, ID_TYPE), np.array(sizes, np.int64)

    def _encode_portion(self, texts: list[str]) -> Iterator[list[int]]:
        if self._ranks and max(map(len, texts)) <= _MAX_RANKED_CHARS:
            return map(self._ranks.encode_ordinary, texts)
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return (encoding.ids for encoding in encodings)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words like ``_encode_texts``, concatenating them to amortize per-call overhead."""
        separator_ids, _ = self._encode_texts([_SEPARATOR])
        ids, _ = self._encode_texts(
            [_SEPARATOR.join([*batch, ""]) for batch in _batch_texts(words)]
        )
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(ends) != len(words):
            return self._encode_texts(words)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1


def _batch_texts(texts: list[str]) -> Iterator[list[str]]:
    return (
        texts[start : start + _ENCODE_BATCH_SIZE]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
    )
