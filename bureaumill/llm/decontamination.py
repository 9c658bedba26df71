"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

A *window* of a benchmark item is a set of positional word shingles. If a match may miss at most k
of them, it must contain one of any k + 1. So only the window's k + 1 least frequent shingles in the
corpus, its *prefix*, are joined with the document shingles (Chaudhuri, Ganti and Kaushik, "A
Primitive Operator for Similarity Joins", 2006). A shingle's positions in the document and the window
give a candidate start offset; candidates within the document bounds are verified word by word.

Document text is never shuffled. The scan uses a size-capped Bloom filter to emit only shingles that
may occur in the benchmark, each with a few words of context. There is no limit on the size of the
benchmark.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bureaumill.llm.frames import DOCUMENT_KEY, select_keyed_texts, without
from bureaumill.llm.words import Words, row_chunks, hash_ngrams
from bureaumill.operators.joins import join_summary
from bureaumill.sources.scratch import checkpoint, scratch_space

# The Bloom filter has one 64-bit block per shingle, up to 32 MB. Saturation only adds false positives.
MAX_FILTER_BLOCKS = 1 << 22
_BLOOM_FILTER_PROBES = 4

# Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching a document against part of a benchmark item."""

    # An item with fewer words is treated as a single window.
    window_words: int = 10
    shingle_words: int = 5
    # Percentage of a window's shingles that must match by position; 100 requires an exact match.
    min_percent: int = 100

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words
            and 1 <= self.min_percent <= 100
        ):
            raise ValueError(
                "shingles must fit into windows, and min_percent be from 1 to 100"
            )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per document with its matches against the (item_id, text) benchmark windows.

    Words are sequences of ASCII alphanumeric and non-ASCII characters; matching ignores ASCII case.
    The result has ``doc_id``, ``version`` (a hash of the text), ``n_words`` and:

    - ``hits``: the sorted (start, end) word offsets of all matches.
    - ``n_hit``: the number of words covered by any match; ``contaminated`` is true if there are any.
    - ``item_ids``: the sorted, distinct ids of the matched benchmark items.

    A null text has no words, and an item without words has no windows. An item with a null id
    produces hits but isn't listed. Duplicate documents get identical results, and duplicate items
    count once. A null ``doc_id`` is treated like any other id. Texts are never truncated. Other
    columns are ignored, empty input produces no rows, and an empty benchmark flags no documents.
    """
    with scratch_space(documents.sparkSession) as scratch:
        item_windows = scratch.stage(
            _build_item_windows(benchmark, overlap.window_words)
        )
        postings = scratch.stage(
            item_windows.select(F.col("window").alias("text"))
            .distinct()
            .mapInArrow(
                partial(_build_postings, shingle_words=overlap.shingle_words),
                "window string, size int, width int, offset int, shingle long",
            )
        )
        scan_batches = partial(
            _scan_candidate_shingles,
            bloom=_build_bloom_filter(postings),
            widths=[
                width for (width,) in postings.select("width").distinct().collect()
            ],
            reach=overlap.window_words - overlap.shingle_words,
        )
        scanned_docs = scratch.stage(
            select_keyed_texts(documents).mapInArrow(
                scan_batches,
                "doc_id long, version long, n_words long, "
                "found array<struct<shingle: long, position: long, before: long, context: string>>",
            )
        )
        candidates = scanned_docs.select(*DOCUMENT_KEY, "n_words", F.inline("found"))
        matches = _verify_candidates(
            candidates,
            scratch.stage(_select_prefix_shingles(postings, candidates, overlap)),
        )
        return checkpoint(
            _summarize_by_document(scanned_docs, matches.join(item_windows, "window"))
        )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that match any benchmark window, preserving all columns."""
    findings = find_contamination(documents, benchmark, overlap)
    return without(documents, findings.filter("contaminated"))


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in row_chunks(batches):
            words = _split_normalized_words(chunk["text"])
            for size, row_indices, starts in _iter_ngram_spans(words, window_words):
                texts = words.joined(starts, np.full(len(starts), size))
                yield pa.record_batch(
                    {"item_id": chunk["item_id"].take(row_indices), "text": texts}
                )

    items = benchmark.select("item_id", F.col("text").cast("string"))
    return (
        items.mapInArrow(extract_windows, items.schema)
        .toDF("item_id", "window")
        .distinct()
    )


def _select_prefix_shingles(
    postings: DataFrame, found: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Select each window's least frequent shingles; any match must contain at least one of them."""
    frequencies = found.groupBy("shingle").count()
    frequency_window = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    num_shingles = F.col("size") - F.col("width") + 1
    return (
        postings.join(frequencies, "shingle", "left")
        .withColumn("needed", F.ceil(num_shingles * overlap.min_percent / 100))
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(
            (F.col("rank") <= num_shingles - F.col("needed") + 1)
            & F.col("count").isNotNull()
        )
        .drop("rank", "count")
    )


def _verify_candidates(found: DataFrame, prefixes: DataFrame) -> DataFrame:
    start = F.col("position") - F.col("offset")
    has_enough_words = F.col("n_words") >= F.col("size")
    in_bounds = start.between(0, F.col("n_words") - F.col("size"))
    slice_start = (F.col("before") - F.col("offset") + 1).cast("int")
    word_matches = F.zip_with(
        F.slice(F.split("context", " "), slice_start, "size"),
        F.split("window", " "),
        lambda word, expected: (word == expected).cast("int"),
    )
    # Count the shingles whose words all match, including overlapping shingles.
    num_matching_shingles = F.regexp_count(
        F.array_join(word_matches, ""), F.format_string("(?=1{%d})1", "width")
    )
    return (
        join_summary(found, prefixes, ["shingle"])
        .filter(
            F.when(has_enough_words & in_bounds, num_matching_shingles)
            >= F.col("needed")
        )
        .select(
            *DOCUMENT_KEY,
            "window",
            start.alias("start"),
            (start + F.col("size")).alias("end")
        )
    )


def _summarize_by_document(scanned_docs: DataFrame, matches: DataFrame) -> DataFrame:
    key = F.struct(*DOCUMENT_KEY).alias("key")
    findings = matches.groupBy(key).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("hits"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )

    def accumulate_coverage(acc: Column, hit: Column) -> Column:
        end = F.greatest(acc["end"], hit["end"])
        num_new_words = end - F.greatest(acc["end"], hit["start"])
        return F.struct(end.alias("end"), (acc["words"] + num_new_words).alias("words"))

    zero = F.lit(0).cast("long")
    coverage = F.aggregate(
        "hits", F.struct(zero.alias("end"), zero.alias("words")), accumulate_coverage
    )
    return (
        scanned_docs.select(key, "n_words")
        .join(findings, "key", "left")
        .select(
            "key.*",
            "n_words",
            F.coalesce(coverage["words"], zero).alias("n_hit"),
            F.coalesce("hits", F.array()).alias("hits"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.col("hits").isNotNull().alias("contaminated"),
        )
    )


def _build_bloom_filter(postings: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter. A shingle's high bits select the block, its low bits the bits to set."""
    num_blocks = min(postings.count() + 1, MAX_FILTER_BLOCKS)
    probe_masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), _probe_bit(probe))
        for probe in range(_BLOOM_FILTER_PROBES)
    ]
    populated_blocks = (
        postings.select(
            (F.shiftrightunsigned("shingle", 32) % num_blocks).alias("block"),
            F.explode(F.array(*probe_masks)).alias("bit"),
        )
        .groupBy("block")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(num_blocks, np.int64)
    bloom[populated_blocks["block"].to_numpy()] = populated_blocks["bits"].to_numpy()
    return bloom.view(np.uint64)


def _probe_bit(probe: int) -> Column:
    return F.shiftright("shingle", 6 * probe).bitwiseAND(63).cast("int")


def _probe_bloom_filter(bloom: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Return the indices of the shingles that pass the Bloom filter."""
    candidate_indices = np.arange(len(shingles))
    blocks = bloom[
        (shingles >> np.uint64(32)).astype(np.uint32) % np.uint32(len(bloom))
    ]
    for probe in range(_BLOOM_FILTER_PROBES):
        bit_positions = shingles >> np.uint64(6 * probe) & np.uint64(63)
        hit_indices = np.flatnonzero(
            (blocks >> bit_positions & np.uint64(1)).astype(bool)
        )
        candidate_indices = candidate_indices[hit_indices]
        blocks = blocks[hit_indices]
        shingles = shingles[hit_indices]
    return candidate_indices


def _split_normalized_words(texts: pa.Array) -> Words:
    texts = pa.concat_arrays([texts.fill_null("")])
    _, offsets, data = texts.buffers()
    normalized = pa.py_buffer(bytes(data or b"").translate(_BYTE_NORMALIZATION_TABLE))
    return Words.split(
        pa.Array.from_buffers(texts.type, len(texts), [None, offsets, normalized])
    )


def _iter_ngram_spans(
    words: Words, max_words: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, row indices, starts) for n-grams of ``max_words``. A shorter text is one n-gram."""
    lengths = np.minimum(words.counts, max_words)
    for length in np.unique(lengths[lengths > 0]).tolist():
        row_indices, starts = words.windows(length)
        length_mask = lengths[row_indices] == length
        yield length, row_indices[length_mask], starts[length_mask]


def _build_postings(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in row_chunks(batches):
        words = Words.split(chunk["text"])
        hashes = words.hashes()
        for width, row_indices, starts in _iter_ngram_spans(words, shingle_words):
            yield pa.record_batch(
                {
                    "window": chunk["text"].take(row_indices),
                    "size": words.counts[row_indices].astype(np.int32),
                    "width": np.full(len(starts), width, np.int32),
                    "offset": (starts - words.offsets[row_indices]).astype(np.int32),
                    "shingle": hash_ngrams(hashes, width)[starts].view(np.int64),
                }
            )


def _scan_candidate_shingles(
    batches: Iterator[pa.RecordBatch], bloom: np.ndarray, widths: list[int], reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's Bloom filter hits, with up to ``reach`` context words on each side."""
    for chunk in row_chunks(batches):
        words = _split_normalized_words(chunk["text"])
        hashes = words.hashes()
        candidates = [np.empty((3, 0), np.int64)]
        for width in widths:
            shingles = hash_ngrams(hashes, width)
            starts = _probe_bloom_filter(bloom, shingles)
            candidates.append(
                np.stack([starts, starts + width, shingles[starts].view(np.int64)])
            )
        candidates = np.concatenate(candidates, axis=1)
        candidates = candidates[:, np.argsort(candidates[0])]
        row_indices = np.searchsorted(words.offsets, candidates[0], side="right") - 1
        in_bounds = candidates[1] <= words.offsets[row_indices + 1]
        (starts, ends, shingles), row_indices = (
            candidates[:, in_bounds],
            row_indices[in_bounds],
        )

        context_starts = np.maximum(starts - reach, words.offsets[row_indices])
        context_ends = np.minimum(ends + reach, words.offsets[row_indices + 1])
        contexts = words.joined(context_starts, context_ends - context_starts)
        candidate_structs = pa.StructArray.from_arrays(
            [
                shingles,
                starts - words.offsets[row_indices],
                starts - context_starts,
                contexts,
            ],
            ["shingle", "position", "before", "context"],
        )
        offsets = np.searchsorted(row_indices, np.arange(len(chunk) + 1))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "version": chunk["version"],
                "n_words": words.counts,
                "found": pa.ListArray.from_arrays(offsets, candidate_structs),
            }
        )
