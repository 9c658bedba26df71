"""Sequence packing by power-of-two decomposition.

Each document is split into sequences whose lengths follow the binary decomposition of its token
count. Sequences of equal length form a bucket from which batches are filled. No sequence crosses a
document boundary or needs padding (Pouransari et al., "Dataset Decomposition", 2024).
"""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bureaumill.llm.frames import (
    compute_block_offsets,
    select_keyed_texts,
    cache_per_worker,
)
from bureaumill.llm.inputs import read_tokenizer_file
from bureaumill.llm.memory import limit_arrow_batch_size, with_memory_release
from bureaumill.llm.packed import pack_runs
from bureaumill.llm.tokenizing import TextEncoder
from bureaumill.llm.words import sizes_to_offsets, row_chunks
from bureaumill.sources.scratch import ScratchSpace

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary, rank long"
)


def pack_documents(
    documents: DataFrame,
    tokenizer: str = "word_bpe_49k.json",
    end_id: int = 2,
    max_length: int = 4096,
    batch_tokens: int = 1 << 16,
    special_tokens_as_text: bool = False,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into one row per sequence.

    - ``doc_id``, ``start``, ``length``, ``doc_tokens``: the source document and token span.
    - ``token_ids``: the span's token ids as little-endian unsigned 32-bit integers.
    - ``bucket``: log2 of the sequence length.
    - ``sequence_id``: consecutive from 0, ordered by bucket and then by input order.
    - ``batch``: batch index within the bucket; all but the last hold ``batch_tokens`` tokens.

    A null or empty text produces only ``end_id``, and a long text produces as many full
    ``max_length`` sequences as possible. Every row is packed, including duplicates and rows with a
    null id. Other columns are ignored, and empty input gives empty output. Token ids are written
    once to ``scratch``, which backs the result, and are never shuffled.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    if batch_tokens < 1 or batch_tokens % max_length:
        raise ValueError("batch_tokens must be a multiple of max_length")
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    encoder_factory = partial(
        TextEncoder, read_tokenizer_file(tokenizer), special_tokens_as_text
    )
    encoder = cache_per_worker(spark, encoder_factory)
    split_fn = partial(
        _split_documents, encoder=encoder, end_id=end_id, max_length=max_length
    )
    sequences = (scratch or ScratchSpace(spark)).stage(
        select_keyed_texts(documents)
        .drop("version")
        .mapInArrow(split_fn, _PIECE_SCHEMA)
        .withColumn("task", F.spark_partition_id())
    )
    partition_offsets = compute_block_offsets(sequences, ["length"], ["task"])
    bucket_offsets = compute_block_offsets(sequences, [], ["length"]).withColumnRenamed(
        "rows_before", "shorter"
    )
    index_in_bucket = F.col("rows_before") + F.col("rank")
    return (
        sequences.join(partition_offsets, ["length", "task"])
        .join(bucket_offsets, "length")
        .select(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "token_ids",
            F.bit_count(F.col("length") - 1).alias("bucket"),
            (F.col("shorter") + index_in_bucket).alias("sequence_id"),
            F.floor(index_in_bucket * F.col("length") / batch_tokens).alias("batch"),
        )
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences to a new directory as Parquet, partitioned by bucket."""
    sequences.write.partitionBy("bucket").parquet(path)


def split_into_powers_of_two(
    totals: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each total into powers of two, largest first, returning source indices and lengths."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = totals[:, None] // powers
    counts[:, 1:] %= 2
    flat_indices = np.repeat(np.arange(counts.size), counts.ravel())
    return flat_indices // len(powers), powers[flat_indices % len(powers)]


def _split_documents(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], TextEncoder],
    end_id: int,
    max_length: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sequences, each ranked among its sequences of the same length."""
    counts_by_length: Counter = Counter()
    for chunk in with_memory_release(row_chunks(batches)):
        token_ids, offsets = encoder().encode(chunk["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        doc_indices, lengths = split_into_powers_of_two(token_counts, max_length)
        sequence_offsets = sizes_to_offsets(lengths)
        ranks = np.empty_like(lengths)
        for length, count in zip(*np.unique(lengths, return_counts=True)):
            ranks[lengths == length] = counts_by_length[length] + np.arange(count)
            counts_by_length[length] += count
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": sequence_offsets[:-1]
                - sizes_to_offsets(token_counts)[doc_indices],
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "token_ids": pack_runs(token_ids, sequence_offsets),
                "rank": ranks,
            }
        )
