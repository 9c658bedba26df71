"""Substring deduplication: remove long passages found in earlier documents, using suffix automata.

Text is streamed through the suffix automaton of a shard of earlier text. The matching statistics
give the maximal repeated spans, and those of at least ``min_words`` words are removed.

Streaming all text through all shards would be quadratic, so text is sharded by content. Every
window of ``min_words`` words has an *anchor* (a minimizer), the minimum hash of its shorter
n-grams, so equal windows have equal anchors. A *passage* is a run of windows with the same anchor;
it can only match passages with that anchor, and is skipped if no other document has the anchor.

- The shard of the most frequent anchors has a fixed size. Its automaton is broadcast, so passages
  are matched against it without a shuffle.
- Every other shard's automaton is needed by few passages, and is built in the task that receives
  them. A skewed anchor is salted across multiple shards.

A broadcast or salted anchor is represented by its earliest passage. Windows left unmatched are
searched in a second pass with the whole window as the anchor, where matching against the earliest
passage is sufficient. No duplicate is missed, and every removal is verified on words, not hashes.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bureaumill.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    prefilter_by_key,
    expand_struct,
    join_sparse_findings,
)
from bureaumill.llm.suffix_automaton import SuffixAutomaton
from bureaumill.llm.words import Words, ranges, row_chunks, hash_ngrams
from bureaumill.operators.joins import join_summary
from bureaumill.sources.scratch import ScratchSpace, checkpoint, scratch_space

# Maximum windows per passage. Bounds passage size even in a long text of one repeated word.
_PASSAGE_WINDOWS = 64
_SHARD_PASSAGES = 512

_PASSAGE_SCHEMA = "doc_id long, version long, start long, text string, anchor long, uses long, earliest boolean"
# Words ``start`` to ``end`` of a document: a duplicate if ``text`` is null, otherwise unmatched.
_MATCH_RESULT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*DOCUMENT_KEY, "start", "end")]
    + [("text", pa.string())]
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_CLEANED_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": _SPANS_TYPE,
        "kept_text": pa.string(),
    }
)
_WORD_AND_SPACE = re.compile(r"[^ \t-\r]+[ \t-\r]*")


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    broadcast_passages: int = 1024,
    crowded_above: int = 256,
) -> DataFrame:
    """Remove every run of at least ``min_words`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Adds ``n_words``,
    ``n_removed``, ``removed_spans`` (word offsets, end exclusive) and ``kept_text``, in which the
    remaining words keep their trailing whitespace.

    A null text has no words and stays null. Repeats within one ``doc_id`` are kept, so duplicate
    rows get identical results. Rows with a null id are excluded from matching. Texts of any length
    are searched in full, and empty input gives empty output. ``broadcast_passages`` limits the size
    of the broadcast shard, and ``crowded_above`` is the passage count above which an anchor is
    salted across tasks; neither affects the result.
    """
    if min(min_words, crowded_above) < 1:
        raise ValueError("min_words and crowded_above must be positive")
    segments = (
        select_keyed_texts(documents)
        .dropna()
        .withColumn("start", F.lit(0).cast("long"))
    )
    with scratch_space(documents.sparkSession) as scratch:
        search = _Search(min_words, broadcast_passages, crowded_above, scratch)
        results = search.run(segments, anchor_words=math.ceil(min_words / 4))
        results = results.union(
            search.run(results.dropna().drop("end"), anchor_words=min_words)
        )
        spans = F.collect_set(F.struct("start", "end")).alias("removed_spans")
        duplicate_spans = checkpoint(
            results.where(F.isnull("text")).groupBy(DOCUMENT_KEY).agg(spans)
        )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, from_arrow_schema(_CLEANED_SCHEMA)
    ).asNondeterministic()
    return expand_struct(
        join_sparse_findings(documents, duplicate_spans, "removed_spans"),
        remove_spans_udf(F.col("text").cast("string"), "removed_spans"),
    )


@dataclass(frozen=True)
class _Search:
    """Searches (doc_id, version, start, text) segments for windows found in earlier documents."""

    min_words: int
    broadcast_passages: int
    crowded_above: int
    scratch: ScratchSpace

    def run(self, segments: DataFrame, anchor_words: int) -> DataFrame:
        """Return the staged match results. Only anchors are shuffled to find candidate passages."""
        segments = segments.withColumn(
            "stretch", F.xxhash64("version", "start", "text")
        )
        runs = self.scratch.stage(
            segments.select("doc_id", "stretch", "text").mapInArrow(
                partial(
                    _find_anchor_runs,
                    min_words=self.min_words,
                    anchor_words=anchor_words,
                ),
                "doc_id long, stretch long, anchor long, offset int, size int",
            )
        )
        doc_id_bounds = (F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        anchors = runs.groupBy("anchor").agg(*doc_id_bounds, F.count("*").alias("uses"))
        shared_anchors = self.scratch.stage(
            anchors.where(F.col("first") < F.col("last"))
        )
        passages = self._passages(
            segments, join_summary(runs, shared_anchors, ["anchor"])
        )

        broadcast_threshold = self._popular_from(shared_anchors)
        is_broadcast = F.col("uses") >= broadcast_threshold
        needs_representative = is_broadcast | (F.col("uses") > self.crowded_above)
        representatives = passages.where(
            F.col("earliest") & needs_representative
        ).dropDuplicates(["anchor"])
        representatives = self.scratch.stage(representatives)
        automaton = tuple(_automaton(representatives.where(is_broadcast).toArrow()))
        broadcast = segments.sparkSession.sparkContext.broadcast(automaton)
        broadcast_results = (
            passages.where(is_broadcast)
            .withColumn("search_on", F.lit(True))
            .mapInArrow(
                partial(
                    _match_broadcast, automaton=broadcast, min_words=self.min_words
                ),
                from_arrow_schema(_MATCH_RESULT_SCHEMA),
            )
        )
        shard_results = self._match_in_shards(
            passages.where(~is_broadcast), representatives.where(~is_broadcast)
        )
        results = self.scratch.stage(broadcast_results.union(shard_results))
        broadcast.destroy()
        return results

    def _passages(self, segments: DataFrame, runs: DataFrame) -> DataFrame:
        """Extract each run's text. ``earliest`` flags passages from the anchor's first document."""
        is_earliest = (F.col("doc_id") == F.col("first")).alias("earliest")
        run_set = F.collect_set(
            F.struct("offset", "size", "anchor", "uses", is_earliest)
        )
        runs_by_segment = self.scratch.stage(
            runs.groupBy("doc_id", "stretch").agg(F.sort_array(run_set).alias("runs"))
        )
        return self.scratch.stage(
            prefilter_by_key(segments, runs_by_segment)
            .join(runs_by_segment, ["doc_id", "stretch"])
            .mapInArrow(_extract_passages, _PASSAGE_SCHEMA)
            .withColumn("passage_id", F.monotonically_increasing_id())
        )

    def _popular_from(self, anchors: DataFrame) -> int:
        """Return the lowest ``uses`` such that anchors at or above it fit the broadcast shard."""
        capacity = self.broadcast_passages
        histogram = (
            anchors.groupBy("uses").count().orderBy(F.desc("uses")).limit(capacity + 1)
        )
        for uses, count in histogram.collect():
            if (capacity := capacity - count) < 0:
                return uses + 1
        return 0

    def _match_in_shards(
        self, passages: DataFrame, representatives: DataFrame
    ) -> DataFrame:
        """Match passages by shard, replicating a skewed anchor's representative to every salt."""
        min_words = self.min_words

        def match_shard(shard: pa.Table) -> pa.Table:
            return pa.table(_match_passages(shard, _automaton(shard), min_words))

        num_salts = F.ceil(F.col("uses") / self.crowded_above)
        salted_passages = passages.withColumns(
            {
                "part": F.pmod(F.xxhash64("passage_id"), num_salts),
                "search_on": num_salts > 1,
            }
        )
        replicas = representatives.where(num_salts > 1).withColumns(
            {
                "part": F.explode(F.sequence(F.lit(0), num_salts - 1)),
                "search_on": F.lit(False),
            }
        )
        num_shards = passages.count() // _SHARD_PASSAGES + 1
        return (
            salted_passages.unionByName(replicas)
            .withColumn(
                "shard", F.pmod(F.xxhash64("anchor", "part"), F.lit(num_shards))
            )
            .select("shard", *DOCUMENT_KEY, "start", "text", "search_on")
            .groupBy("shard")
            .applyInArrow(match_shard, from_arrow_schema(_MATCH_RESULT_SCHEMA))
        )


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in row_chunks(batches):
        words = Words.split(batch["text"])
        row_indices, starts = words.windows(min_words)
        if not len(starts):
            continue
        ngram_hashes = hash_ngrams(words.hashes(), anchor_words)
        anchors = _sliding_minimum(ngram_hashes, min_words - anchor_words + 1)[starts]
        is_boundary = (anchors[1:] != anchors[:-1]) | (
            row_indices[1:] != row_indices[:-1]
        )
        run_starts = np.flatnonzero(np.concatenate([[True], is_boundary]))
        passage_counts = -(-np.diff(run_starts, append=len(starts)) // _PASSAGE_WINDOWS)
        passage_starts = np.repeat(
            run_starts, passage_counts
        ) + _PASSAGE_WINDOWS * ranges(0 * passage_counts, passage_counts)
        row_indices = row_indices[passage_starts]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "stretch": batch["stretch"].take(row_indices),
                "anchor": anchors[passage_starts].view(np.int64),
                "offset": (starts[passage_starts] - words.offsets[row_indices]).astype(
                    np.int32
                ),
                "size": (
                    np.diff(passage_starts, append=len(starts)) + min_words - 1
                ).astype(np.int32),
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in row_chunks(batches):
        words = Words.split(batch["text"])
        runs = batch["runs"].flatten()
        row_indices = np.repeat(
            np.arange(len(batch)), batch["runs"].value_lengths().to_numpy()
        )
        offsets, sizes = (runs.field(name).to_numpy() for name in ("offset", "size"))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "version": batch["version"].take(row_indices),
                "start": batch["start"].to_numpy()[row_indices] + offsets,
                "text": words.joined(words.offsets[row_indices] + offsets, sizes),
                **{name: runs.field(name) for name in ("anchor", "uses", "earliest")},
            }
        )


def _columns(table: pa.Table | pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(table[name].to_numpy(zero_copy_only=False).tolist() for name in names))


def _automaton(shard: pa.Table) -> SuffixAutomaton:
    first_doc_ids: dict[str, int] = {}
    for doc_id, text in _columns(shard.sort_by("doc_id"), "doc_id", "text"):
        first_doc_ids.setdefault(text, doc_id)
    return SuffixAutomaton.of(
        (doc_id, text.split(" ")) for text, doc_id in first_doc_ids.items()
    )


def _match_broadcast(
    batches: Iterator[pa.RecordBatch], automaton: Broadcast, min_words: int
) -> Iterator[pa.RecordBatch]:
    for passages in batches:
        yield _match_passages(passages, SuffixAutomaton(*automaton.value), min_words)


def _match_passages(
    passages: pa.Table | pa.RecordBatch, automaton: SuffixAutomaton, min_words: int
) -> pa.RecordBatch:
    results = []
    for doc_id, version, offset, text, emit_unmatched in _columns(
        passages, *DOCUMENT_KEY, "start", "text", "search_on"
    ):
        words = text.split(" ")
        spans = automaton.repeated_spans(doc_id, words, min_words)
        results += [
            (doc_id, version, offset + start, offset + end, None)
            for start, end in spans
        ]
        if emit_unmatched:
            results += [
                (
                    doc_id,
                    version,
                    offset + start,
                    offset + end,
                    " ".join(words[start:end]),
                )
                for start, end in _find_unmatched_spans(spans, len(words), min_words)
            ]
    return pa.RecordBatch.from_struct_array(
        pa.array(results, pa.struct(_MATCH_RESULT_SCHEMA))
    )


def _find_unmatched_spans(
    spans: list[tuple[int, int]], num_words: int, min_words: int
) -> list[tuple[int, int]]:
    """Return the word ranges covering the windows that are not fully contained in any span."""
    starts = [0, *(end - min_words + 1 for _, end in spans)]
    ends = [*(start + min_words - 1 for start, _ in spans), num_words]
    return [
        (start, end) for start, end in zip(starts, ends) if end - start >= min_words
    ]


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for batch in row_chunks(
        pa.record_batch(list(pair), ["text", "spans"]) for pair in batches
    ):
        cleaned = []
        word_counts = Words.split(batch["text"]).counts.tolist()
        for num_words, text, raw_spans in zip(
            word_counts, batch["text"].to_pylist(), batch["spans"].to_pylist()
        ):
            spans = _merge_spans(raw_spans or [])
            if spans:
                words = _WORD_AND_SPACE.findall(text)
                for start, end in reversed(spans):
                    del words[start:end]
                text = "".join(words)
            cleaned.append(
                (num_words, sum(end - start for start, end in spans), spans, text)
            )
        yield pa.array(cleaned, pa.struct(_CLEANED_SCHEMA))


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            start, previous_end = merged.pop()
            end = max(end, previous_end)
        merged.append((start, end))
    return merged
