"""A sparse document-term matrix, stored as CSR shards with one global dictionary.

The dictionary is distributed like the matrix: no task or broadcast ever holds all of it.

1. Each shard counts its terms using shard-local ids. Its distinct terms are hash-partitioned
   into buckets, so even the most frequent term is shuffled only once per shard.
2. Each bucket assigns global ids to the terms from all shards and returns them to each shard.
3. Each shard replaces its local ids with the global ids.

There are about as many buckets as shards, so a bucket receives about as many terms as a shard has.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bureaumill.llm.memory import limit_arrow_batch_size
from bureaumill.llm.packed import pack_runs, unpack_runs
from bureaumill.llm.words import (
    CHUNK_BYTES,
    Words,
    byte_sizes,
    chunk_ranges,
    sizes_to_offsets,
    sum_runs,
    hash_words,
)
from bureaumill.sources.scratch import ScratchSpace

SHARD_BYTES = 16 << 20

_TYPICAL_TEXT_BYTES = 4096
_PACKED_DTYPE = np.dtype("<u4")
# A counted shard has one row per document (columns, counts) and one per bucket (bucket, terms).
_SHARD_COUNTS_SCHEMA = (
    "columns binary, counts binary, bucket long, terms string, shard long"
)
_TERM_RANKS_SCHEMA = "task int, shard long, bucket long, ranks binary"
_SHARD_KEY = ("task", "shard")


@dataclass(frozen=True)
class CsrShard:
    """A block of matrix rows in CSR format. Row ``i`` has the entries ``indptr[i]:indptr[i + 1]``.

    ``indices`` holds the global term ids, unsorted within a row, and ``data`` holds their counts.
    """

    labels: pa.ChunkedArray
    indptr: np.ndarray
    indices: np.ndarray
    data: np.ndarray


class TermMatrix:
    """Term counts per document, with terms split on ASCII whitespace.

    Each row of ``documents_df`` becomes a matrix row tagged with ``label``, which may be any
    expression. A null text produces an empty row. A shard holds about ``shard_bytes`` of text, but
    longer texts are never split. Terms are counted eagerly and the texts are not read again;
    DataFrames derived from the matrix remain valid for the lifetime of ``scratch``.
    """

    def __init__(
        self,
        documents_df: DataFrame,
        label: Column,
        scratch: ScratchSpace,
        shard_bytes: int = SHARD_BYTES,
    ):
        limit_arrow_batch_size(documents_df.sparkSession)
        texts_df = documents_df.select(
            label.alias("label"), F.col("text").cast("string")
        )
        # Estimate the size from the partition and row counts, which avoids reading the texts.
        estimated_shards = texts_df.count() * _TYPICAL_TEXT_BYTES // shard_bytes
        self._buckets = max(texts_df.rdd.getNumPartitions(), estimated_shards + 1)
        self._label = texts_df.schema["label"].dataType
        count_terms = partial(
            _count_shards, shard_bytes=shard_bytes, buckets=self._buckets
        )
        counts_df = texts_df.mapInArrow(
            count_terms, self._labelled(_SHARD_COUNTS_SCHEMA)
        )
        staged_df = scratch.stage(counts_df.withColumn("task", F.spark_partition_id()))
        self._rows = staged_df.filter(F.isnull("bucket")).drop("bucket", "terms")
        self._terms = staged_df.filter(F.isnotnull("bucket")).select(
            *_SHARD_KEY, "bucket", "terms"
        )

    def dictionary(self) -> DataFrame:
        """Return each distinct ``term`` with its ``term_id``. The ids are nearly contiguous."""
        buckets = self._buckets

        def assign_term_ids(bucket_terms: pa.Table) -> pa.Table:
            terms, _, _ = _rank_terms(bucket_terms)
            ids = np.arange(len(terms)) * buckets + bucket_terms["bucket"][0].as_py()
            return pa.table({"term": terms, "term_id": ids})

        return self._terms.groupBy("bucket").applyInArrow(
            assign_term_ids, "term string, term_id long"
        )

    def map_shards(self, func: Callable[[CsrShard], dict], schema: str) -> DataFrame:
        """Apply ``func`` to each shard and return its columns with each document's ``label``."""
        buckets = self._buckets

        def process_shard(rows: pa.Table, term_ranks: pa.Table) -> pa.Table:
            shard = _build_csr_shard(rows, term_ranks, buckets)
            return pa.table({"label": shard.labels, **func(shard)})

        ranks_df = self._terms.groupBy("bucket").applyInArrow(
            _lookup_term_ranks, _TERM_RANKS_SCHEMA
        )
        shards = self._rows.groupBy(*_SHARD_KEY).cogroup(ranks_df.groupBy(*_SHARD_KEY))
        return shards.applyInArrow(process_shard, self._labelled(schema))

    def rows(self) -> DataFrame:
        """Return each document's ``label`` with its ``term_ids`` and ``counts`` arrays."""

        def to_list_columns(shard: CsrShard) -> dict:
            as_lists = partial(pa.ListArray.from_arrays, shard.indptr)
            return {"term_ids": as_lists(shard.indices), "counts": as_lists(shard.data)}

        return self.map_shards(
            to_list_columns, "term_ids array<long>, counts array<long>"
        )

    def row_totals(self) -> DataFrame:
        """Return each document's ``label``, row sum ``n_words`` and nonzero count ``n_distinct``."""

        def compute_totals(shard: CsrShard) -> dict:
            sums = sum_runs(shard.data, shard.indptr)
            return {"n_words": sums, "n_distinct": np.diff(shard.indptr)}

        return self.map_shards(compute_totals, "n_words long, n_distinct long")

    def _labelled(self, schema: str) -> StructType:
        label_schema = StructType().add("label", self._label).toNullable()
        return StructType([*label_schema, *StructType.fromDDL(schema)])


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = byte_sizes(batch["text"])
        for row_slice in chunk_ranges(sizes, min(shard_bytes, CHUNK_BYTES)):
            buffer.append(batch[row_slice])
            buffered_bytes += sizes[row_slice].sum()
            if buffered_bytes >= shard_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _count_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for shard_id, texts in enumerate(_split_into_shards(batches, shard_bytes)):
        counts = pa.concat_tables(
            _count_shard(texts, buckets), promote_options="default"
        )
        yield from counts.append_column(
            "shard", pa.repeat(shard_id, len(counts))
        ).to_batches()


def _count_shard(texts: pa.Table, buckets: int) -> tuple[pa.Table, pa.Table]:
    """Return the shard's per-document counts and its distinct terms grouped by bucket.

    A term's local id is its index in bucket order.
    """
    words = Words.split(texts["text"].combine_chunks())
    distinct, inverse = words.distinct()
    bucket_ids = (hash_words(distinct) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket_ids, kind="stable")
    used_buckets, sizes = np.unique(bucket_ids, return_counts=True)
    by_bucket = pa.ListArray.from_arrays(
        sizes_to_offsets(sizes), distinct.take(order).cast(pa.string())
    )

    # Pack each cell into one integer: row index in the high 32 bits, local term id in the low 32.
    row_starts = np.arange(len(texts) + 1) << 32
    cell_keys = np.repeat(row_starts[:-1], words.counts)
    cell_keys |= np.argsort(order)[inverse]
    cell_keys, counts = np.unique(cell_keys, return_counts=True)
    indptr = np.searchsorted(cell_keys, row_starts)
    rows = {
        "label": texts["label"],
        "columns": pack_runs(cell_keys.astype(_PACKED_DTYPE), indptr),
        "counts": pack_runs(counts.astype(_PACKED_DTYPE), indptr),
    }
    return pa.table(rows), pa.table(
        {"bucket": used_buckets, "terms": pc.binary_join(by_bucket, " ")}
    )


def _rank_terms(asked: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a bucket's sorted distinct terms, each input term's rank, and per-shard offsets.

    Sorting keeps the ranks deterministic if a retried task receives the terms in a different order.
    """
    words = Words.split(asked["terms"].combine_chunks())
    distinct, inverse = words.distinct()
    order = pc.sort_indices(distinct).to_numpy()
    return (
        distinct.take(order),
        np.argsort(order).astype(_PACKED_DTYPE)[inverse],
        words.offsets,
    )


def _lookup_term_ranks(asked: pa.Table) -> pa.Table:
    _, ranks, offsets = _rank_terms(asked)
    return asked.drop_columns("terms").append_column("ranks", pack_runs(ranks, offsets))


def _build_csr_shard(rows: pa.Table, term_ranks: pa.Table, buckets: int) -> CsrShard:
    term_ranks = term_ranks.sort_by("bucket")
    ranks, offsets = unpack_runs(term_ranks["ranks"], _PACKED_DTYPE)
    bucket_ids = np.repeat(term_ranks["bucket"].to_numpy(), np.diff(offsets))
    term_ids = ranks.astype(np.int64) * buckets + bucket_ids
    local_ids, indptr = unpack_runs(rows["columns"], _PACKED_DTYPE)
    counts, _ = unpack_runs(rows["counts"], _PACKED_DTYPE)
    return CsrShard(rows["label"], indptr, term_ids[local_ids], counts.astype(np.int64))
