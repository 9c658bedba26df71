import json
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bureaumill.llm.byte_pairs import to_rank_encoding
from bureaumill.llm.inputs import read_tokenizer_file
from bureaumill.llm.tokenizing import TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, read_table_rows


@pytest.fixture(scope="module")
def definition() -> bytes:
    return read_tokenizer_file("byte_bpe_50k.json")


def assert_same_ids(definition: bytes, texts: list[str]) -> None:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    ids, offsets = TextEncoder(definition, special_tokens_as_text=True).encode(
        pa.array(texts)
    )
    for text, actual_ids in zip(texts, np.split(ids, offsets[1:-1]), strict=True):
        assert (
            actual_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        ), text[:80]


def test_rank_encoding_matches_tokenizer_ids(definition, tiny_dir):
    assert to_rank_encoding(definition)
    rng = random.Random(0)
    edge_cases = [text or "" for text in EDGE_CASE_TEXTS]
    fragments = [
        *edge_cases,
        *"".join(edge_cases),
        *map(chr, range(0x250)),
        *["'s", "'LL", "  ", "\n\n"] * 20,
    ]
    mixed_texts = ["".join(rng.choices(fragments, k=n % 30)) for n in range(3000)]
    turn_texts = [turn["text"] for turn in read_table_rows(tiny_dir, "conversations")]
    assert_same_ids(definition, [*edge_cases, *mixed_texts, *turn_texts])


@pytest.mark.parametrize("length", [100_000, 1_100_000])
def test_encodes_very_long_single_character_runs(definition, length):
    assert_same_ids(definition, [" " * (length - 1) + "x", "a" * length])


def test_rank_encoding_is_none_for_unsupported_tokenizers(definition):
    with_lowercase, with_reversed_merges, with_prefix_space = (
        json.loads(definition) for _ in range(3)
    )
    with_lowercase["normalizer"] = {"type": "Lowercase"}
    with_reversed_merges["model"]["merges"].reverse()
    with_prefix_space["pre_tokenizer"]["add_prefix_space"] = True
    for config in (with_lowercase, with_reversed_merges, with_prefix_space):
        assert to_rank_encoding(json.dumps(config).encode()) is None
    assert to_rank_encoding(read_tokenizer_file("word_bpe_49k.json")) is None
