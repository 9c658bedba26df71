"""Byte-level BPE encoding and decoding using a merge ranks file.

Token ids are stored as little-endian unsigned 32-bit integers in one binary value per row, the same
format used for packing. Neither operation shuffles: a task needs only its rows and the vocabulary.
"""

import base64
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bureaumill.errors import RequestError
from bureaumill.llm.backtracking import BacktrackingEncoder
from bureaumill.llm.byte_pairs import SPLIT_PATTERN
from bureaumill.llm.frames import cache_per_worker, expand_struct
from bureaumill.llm.inputs import read_tokenizer_file
from bureaumill.llm.memory import limit_arrow_batch_size
from bureaumill.llm.packed import pack_runs, unpack_runs
from bureaumill.llm.tokenizing import ID_TYPE
from bureaumill.llm.words import sizes_to_offsets, ranges, text_chunks

# The rank of each token, which is also its id.
Ranks = dict[bytes, int]

# Cache only short pieces, so the entry limit also bounds memory use (about 170 MB of words).
_PIECE_CACHE_SIZE = 1_300_000
_MAX_SHORT_PIECE_LENGTH = 64
# For longer texts, iterate over the pieces lazily instead of materializing a list.
_MAX_FINDALL_CHARS = 1 << 20


def read_ranks(filename: str = "byte_bpe_multi_50k.tiktoken") -> Ranks:
    """Read a vocabulary file containing one Base64-encoded token and its rank per line."""
    lines = (
        line.split()
        for line in read_tokenizer_file(filename).splitlines()
        if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_texts(
    documents: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    and_decode: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns, encoding each pattern match independently.

    Special tokens are treated as ordinary text. Null or empty text produces no ids. Texts are never
    truncated, and time and memory are linear in text length. Ties between merges are broken
    leftmost first. Only ``text`` is read, so duplicate rows get identical ids. Existing columns are
    preserved unless they share a name with an output column. Empty input produces empty output.

    ``and_decode`` also adds the :func:`decode_ids` output without a second Python worker per task.
    """
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise RequestError(f"the vocabulary lacks single bytes, such as {missing[0]}")
    limit_arrow_batch_size(documents.sparkSession)
    get_encoder = cache_per_worker(
        documents.sparkSession, partial(_TextEncoder, ranks, pattern)
    )
    get_decoder = cache_per_worker(documents.sparkSession, partial(_Decoder, ranks))
    columns = ["token_ids", "decoded"] if and_decode else ["token_ids"]

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches):
            ids = pa.array(
                map(get_encoder().ids, texts.fill_null("").to_pylist()), pa.binary()
            )
            fields = [ids, get_decoder().spell(ids)] if and_decode else [ids]
            yield pa.StructArray.from_arrays(fields, columns)

    # Mark the UDF nondeterministic so the optimizer doesn't re-encode a text for each use of its ids.
    udf = F.arrow_udf(
        encode, ", ".join(f"{name} binary" for name in columns)
    ).asNondeterministic()
    encoded = expand_struct(documents, udf(F.col("text").cast("string")))
    return encoded.withColumn(
        "n_tokens", (F.length("token_ids") / ID_TYPE.itemsize).cast("long")
    )


def decode_ids(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, propagating nulls.

    The output is binary because a slice of token ids may end mid-character. An out-of-vocabulary id
    fails the job. Duplicate rows, other columns and empty input behave as in :func:`encode_texts`.
    """
    limit_arrow_batch_size(df.sparkSession)
    get_decoder = cache_per_worker(df.sparkSession, partial(_Decoder, ranks))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(get_decoder().spell, text_chunks(batches))

    decoded = F.arrow_udf(decode, "binary").asNondeterministic()("token_ids")
    return df.withColumn("decoded", F.when(F.isnotnull("token_ids"), decoded))


class _PieceIdCache(dict):
    """Maps pieces to packed token ids, encoding on a cache miss. Only short pieces are cached."""

    def __init__(self, ranks: Ranks):
        latin1_ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._split = BacktrackingEncoder(latin1_ranks).split
        packed_ids = (
            rank.to_bytes(ID_TYPE.itemsize, "little") for rank in latin1_ranks.values()
        )
        self._id_of = dict(zip(latin1_ranks, packed_ids)).get

    def __missing__(self, piece: str) -> bytes:
        ids = b"".join(map(self._id_of, self._split(piece.encode().decode("latin-1"))))
        if len(self) == _PIECE_CACHE_SIZE:
            self.clear()
        if len(piece) <= _MAX_SHORT_PIECE_LENGTH:
            self[piece] = ids
        return ids


class _TextEncoder:
    def __init__(self, ranks: Ranks, pattern: str):
        self._pattern = regex.compile(pattern)
        self._ids = _PieceIdCache(ranks)

    def ids(self, text: str) -> bytes:
        """Encode a text as packed token ids."""
        if len(text) <= _MAX_FINDALL_CHARS and not self._pattern.groups:
            pieces = self._pattern.findall(text, concurrent=False)
            return b"".join(map(self._ids.__getitem__, pieces))
        ids = bytearray()
        for match in self._pattern.finditer(text):
            ids += self._ids[match[0]]
        return bytes(ids)


class _Decoder:
    def __init__(self, ranks: Ranks):
        id_to_token = {rank: token for token, rank in ranks.items()}
        # The trailing empty token is a sentinel for all out-of-range ids.
        tokens = [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 2)]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._sizes = np.array([len(token) for token in tokens])
        self._starts = sizes_to_offsets(self._sizes)

    def spell(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each packed sequence of token ids to bytes."""
        ids, offsets = unpack_runs(packed_ids, ID_TYPE)
        sizes = self._sizes.take(ids, mode="clip")
        if not sizes.all():
            raise ValueError(f"the vocabulary has no id {ids[sizes.argmin()]}")
        decoded = self._bytes[ranges(self._starts[ids], sizes)]
        return pack_runs(decoded, sizes_to_offsets(sizes)[offsets])
