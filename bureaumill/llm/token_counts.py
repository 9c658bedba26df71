"""Count tokens under a unigram model without materializing token sequences."""

import math
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from bureaumill.llm.frames import cache_per_worker, expand_struct
from bureaumill.llm.inputs import read_tokenizer_file
from bureaumill.llm.unigram import UnigramVocabulary
from bureaumill.llm.words import WordCache, Words, sum_runs, text_chunks

_COUNTS_SCHEMA = pa.schema(
    {"n_pretokens": pa.int64(), "n_tokens": pa.int64(), "log_prob": pa.float64()}
)


def read_pieces(model_file: str = "piece_bpe_32k.model") -> dict[str, float]:
    """Read the non-special pieces of a SentencePiece model with their log probabilities.

    Unigram scores are used as is. A BPE model only ranks its pieces, so their probabilities are
    derived from Zipf's law; the resulting token counts only approximate the actual BPE counts.
    """
    processor = SentencePieceProcessor(model_proto=read_tokenizer_file(model_file))
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in range(processor.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def count_tokens(documents_df: DataFrame, pieces: Mapping[str, float]) -> DataFrame:
    """Add ``n_pretokens``, ``n_tokens`` and ``log_prob`` of the text's most probable segmentation.

    Pre-tokens are split on ASCII whitespace, which is not counted, and prefixed with the word-start
    marker. Each task segments its distinct pre-tokens in a trie and sums the counts from the
    terminal nodes, so no shuffle is needed.

    Null or empty texts get zero in all three columns, and long texts are never truncated. Ties
    between segmentations are broken in favor of the longer last piece. Results depend only on the
    text, so duplicate rows get identical results. Empty input produces empty output.
    """
    get_segmenter = cache_per_worker(
        documents_df.sparkSession, partial(_build_segmenter, pieces)
    )

    def compute_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches):
            words = Words.split(texts)
            distinct, inverse = words.distinct()
            word_stats, _ = get_segmenter()(distinct)
            n_tokens, log_prob = sum_runs(
                word_stats.reshape(-1, 2)[inverse], words.offsets
            ).T
            columns = [words.counts, n_tokens.astype(np.int64), log_prob]
            yield pa.record_batch(columns, schema=_COUNTS_SCHEMA).to_struct_array()

    count_udf = F.arrow_udf(
        compute_counts, from_arrow_schema(_COUNTS_SCHEMA)
    ).asNondeterministic()
    return expand_struct(documents_df, count_udf(F.col("text").cast("string")))


def aggregate_token_counts(counts_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``documents`` and ``tokens`` totals per group, or for the whole corpus if ungrouped."""
    total_tokens = F.coalesce(F.sum("n_tokens"), F.lit(0))
    return counts_df.groupBy(*group_cols).agg(
        F.count("*").alias("documents"), total_tokens.alias("tokens")
    )


def _build_segmenter(pieces: Mapping[str, float]) -> WordCache:
    """Build a cached segmenter that returns each word's token count and log probability."""
    vocabulary = UnigramVocabulary(pieces)

    def segment(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        word_stats = chain.from_iterable(vocabulary.segment(words))
        return np.fromiter(word_stats, np.float64), np.full(len(words), 2)

    return WordCache(segment, np.dtype(np.float64))
