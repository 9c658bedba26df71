"""A faster encoder for the plain byte-level BPE vocabularies of the ``tokenizers`` library."""

import json

from tiktoken import Encoding

# Regex used by the byte-level pre-tokenizer to split text.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_UNSUPPORTED_STEPS = ("normalizer", "truncation", "padding")
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
# Bytes that map to their own code points in the vocabulary. The rest map to U+0100 onward, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def to_rank_encoding(tokenizer_json: bytes) -> Encoding | None:
    """Convert a tokenizer definition to a tiktoken ``Encoding``, or return None if unsupported.

    Merge ranks can serve as token ids if the tokenizer only splits and merges, and assigns ids in
    merge order. The resulting encoding treats special tokens as ordinary text.
    """
    tokenizer = json.loads(tokenizer_json)
    model = tokenizer["model"]
    is_supported = (
        model.get("type") == "BPE"
        and _BYTE_LEVEL_PRE_TOKENIZER.items()
        <= (tokenizer["pre_tokenizer"] or {}).items()
        and not any(map(tokenizer.get, _UNSUPPORTED_STEPS))
        and not any(map(model.get, _MODEL_OPTIONS))
        and all(token["special"] for token in tokenizer["added_tokens"])
    )
    if not is_supported:
        return None

    non_printable = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
    byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(non_printable, 0x100)
    )
    # Each merge is stored as either a pair or a space-separated string.
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    vocab = model["vocab"]
    if not vocab.keys() >= set(tokens) or merged_tokens != sorted(
        set(merged_tokens), key=vocab.get
    ):
        return None
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }
    return Encoding(
        "byte-pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
