"""Near-duplicate detection using SuperMinHash signatures and locality-sensitive hashing (LSH).

1. Documents with identical shingle sets form one *class*, so exact duplicates are searched once.
2. Signatures are split into bands, and classes that match in a band share a *bucket*.
3. Each bucket member is verified against the bucket's representative (its smallest id), and
   union-find merges the resulting edges into groups. This resolves nearly every bucket in linear
   time, regardless of its size.
4. A bucket remains *unresolved* if its other members span multiple groups. Members that share too
   few shingles with other groups to reach the threshold are pruned.
5. Overlapping unresolved buckets are merged into a *pool*, so documents that collide in many bands
   are compared once. Each pool is verified one *tile* (a pair of blocks) at a time.

The resulting groups match those from all-pairs verification within every bucket, without capping a
bucket, expanding it into pairs, or collecting it in one task. Edges are verified on full shingle
sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bureaumill.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    prefilter_by_key,
    without,
)
from bureaumill.llm.superminhash import build_shingle_sets, compute_signatures
from bureaumill.llm.union_find import find_connected_components
from bureaumill.llm.words import (
    byte_sizes,
    chunk_ranges,
    sizes_to_offsets,
    row_chunks,
    hash_ngrams,
)
from bureaumill.operators.joins import join_summary
from bureaumill.sources.scratch import ScratchSpace, checkpoint, scratch_space

_EDGE_SCHEMA = "node long, other long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection."""

    shingle_words: int = 5
    min_percent: int = 75
    # The probability that a pair shares no band is about 5 in a million at 75% similarity, and
    # under one in ten billion at 85%. Lower thresholds need more or shorter bands.
    bands: int = 32
    band_size: int = 4
    # Shingles per block of a pool; two blocks make a tile. Block size does not affect recall.
    block_shingles: int = 200_000

    def __post_init__(self):
        if not 1 <= self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")
        if min(self.shingle_words, self.bands, self.band_size, self.block_shingles) < 1:
            raise ValueError("every similarity setting must be positive")

    def reaches(self, numerator: Column | np.ndarray, denominator: Column | np.ndarray):
        """Check whether the ratio meets the similarity threshold, using integer arithmetic."""
        return numerator * 100 >= denominator * self.min_percent


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per document with ``doc_id``, ``version``, ``n_shingles``, ``component_id`` and
    ``kept``. Two documents are connected if the Jaccard similarity of their shingle sets is at or
    above the threshold. ``component_id`` is the smallest id in the component, and that document is
    marked ``kept``. ``version`` is a hash of the text.

    Null texts and texts without words have no shingles and never match. Rows sharing an id are
    treated as one document with multiple texts. Rows with a null id never match, have no component
    and are kept. Texts are never truncated. Other columns are ignored, and empty input gives empty
    output.
    """
    texts = select_keyed_texts(documents)
    with scratch_space(documents.sparkSession) as scratch:
        sketches = scratch.stage(
            texts.mapInArrow(
                partial(_compute_sketches, similarity=similarity),
                "doc_id long, version long, n_shingles long, digest binary, buckets array<long>",
            )
        )
        valid_sketches = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        representatives = valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("first")
        )
        classes = scratch.stage(
            join_summary(valid_sketches, representatives, ["digest"]).drop("digest")
        )
        is_representative = F.col("doc_id") == F.col("first")
        exact_edges = (
            classes.filter(~is_representative)
            .select("doc_id", "first")
            .toDF("node", "other")
        )
        near_edges = _find_edges_between_classes(
            classes.filter(is_representative), texts, similarity, scratch
        )

        groups = find_connected_components(exact_edges.union(near_edges), scratch).toDF(
            "doc_id", "component"
        )
        component = F.coalesce("component", "doc_id")
        return checkpoint(
            sketches.join(groups, "doc_id", "left").select(
                *DOCUMENT_KEY,
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per near-duplicate group, with all its columns and any repeated rows."""
    return without(
        documents,
        find_near_duplicate_groups(documents, similarity).filter(~F.col("kept")),
    )


def merge_buckets_into_pools(
    members: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Replace ``bucket`` with ``pool`` in the staged members, deduplicating within each pool.

    Members of a bucket that spans multiple groups share a pool; other buckets are already resolved
    and are dropped. Buckets with the same minimum group id are merged, unless they overlap so
    little that merging would replicate more text across tiles.
    """
    bucket_pools = (
        members.groupBy("bucket")
        .agg(F.min("group").alias("pool"), F.max("group").alias("last"))
        .filter(F.col("pool") < F.col("last"))
        .drop("last")
    )
    pooled_members = scratch.stage(join_summary(members, bucket_pools, ["bucket"]))
    unmerged_plans = _plan_tiles(
        pooled_members, ["pool", "bucket"], similarity
    ).groupBy("pool")
    merge_decisions = (
        _plan_tiles(pooled_members.drop("bucket").distinct(), ["pool"], similarity)
        .join(unmerged_plans.agg(F.sum("copied").alias("copied_apart")), "pool")
        .select("pool", (F.col("copied") <= F.col("copied_apart")).alias("merged"))
    )
    return (
        join_summary(pooled_members, merge_decisions, ["pool"])
        .withColumn(
            "pool", F.when(F.col("merged"), F.col("pool")).otherwise(F.col("bucket"))
        )
        .drop("bucket", "merged")
        .distinct()
    )


def _find_edges_between_classes(
    classes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return verified edges that give the same components as checking all pairs in each bucket."""
    members = classes.select(
        *DOCUMENT_KEY, "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
        .drop("size")
    )
    members = scratch.stage(join_summary(members, shared_buckets, ["bucket"]))
    member_keys = members.select(*DOCUMENT_KEY, "n_shingles").distinct()
    texts = scratch.stage(
        prefilter_by_key(texts, member_keys).join(member_keys, DOCUMENT_KEY).distinct()
    )

    other_members = members.filter(F.col("doc_id") != F.col("first"))
    edges = scratch.stage(
        _find_edges_to_representatives(other_members, texts, similarity)
    )
    groups = find_connected_components(edges, scratch).toDF("doc_id", "group")
    other_members = other_members.join(groups, "doc_id", "left")
    other_members = other_members.withColumn("group", F.coalesce("group", "doc_id"))
    unresolved = scratch.stage(
        _filter_multi_group_keys(scratch.stage(other_members.drop("first")), "bucket")
    )
    if unresolved.isEmpty():
        return edges
    candidates = _filter_by_overlap_bound(unresolved, texts, similarity, scratch)
    unresolved = scratch.stage(unresolved.join(candidates, DOCUMENT_KEY, "left_semi"))
    pools = scratch.stage(merge_buckets_into_pools(unresolved, similarity, scratch))
    return edges.union(scratch.stage(_find_edges_in_tiles(pools, texts, similarity)))


def _find_edges_to_representatives(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    representative_texts = texts.select("doc_id", "n_shingles", "text").toDF(
        "first", "size", "first_text"
    )
    size_cols = ("n_shingles", "size")
    return (
        members.select(*DOCUMENT_KEY, "first")
        .distinct()
        .join(texts, DOCUMENT_KEY)
        .join(representative_texts, "first")
        .filter(similarity.reaches(F.least(*size_cols), F.greatest(*size_cols)))
        .select("doc_id", "first", "text", "first_text")
        .mapInArrow(partial(_verify_pairs, similarity=similarity), _EDGE_SCHEMA)
    )


def _filter_multi_group_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key appears in more than one group."""
    key_summary = df.groupBy(key).agg((F.min("group") < F.max("group")).alias("mixed"))
    return join_summary(df, key_summary.filter("mixed").select(key), [key])


def _filter_by_overlap_bound(
    unresolved: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Keep documents that share enough shingles with other groups to possibly meet the threshold.

    This bound never drops a true match, and it eliminates the large buckets of unrelated documents
    caused by shared boilerplate.
    """
    groups = unresolved.select(*DOCUMENT_KEY, "group").distinct()
    shingles = scratch.stage(
        texts.join(groups, DOCUMENT_KEY).mapInArrow(
            partial(_explode_shingles, width=similarity.shingle_words),
            "doc_id long, version long, n_shingles long, group long, shingle long",
        )
    )
    return (
        _filter_multi_group_keys(shingles, "shingle")
        .groupBy(*DOCUMENT_KEY, "n_shingles")
        .count()
        .filter(similarity.reaches(F.col("count"), F.col("n_shingles")))
    )


def _plan_tiles(
    members: DataFrame, keys: list[str], similarity: SimilarityConfig
) -> DataFrame:
    """Compute each key's largest group, block counts and total shingles across all tiles.

    The largest group is blocked separately from the rest, since its blocks do not need to be
    compared with each other.
    """
    major_size = F.max("weight")
    rest_size = F.sum("weight") - F.max("weight")
    major_blocks, blocks = (
        F.ceil(size / similarity.block_shingles) for size in (major_size, rest_size)
    )
    replicated_shingles = major_size.cast("double") * blocks + rest_size.cast(
        "double"
    ) * (major_blocks + blocks)
    group_sizes = members.groupBy(*keys, "group").agg(
        F.sum("n_shingles").alias("weight")
    )
    return group_sizes.groupBy(*keys).agg(
        F.max_by("group", F.struct("weight", "group")).alias("major"),
        major_blocks.alias("major_blocks"),
        blocks.alias("blocks"),
        replicated_shingles.alias("copied"),
    )


def _find_edges_in_tiles(
    pools: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare members of different groups within each pool, one pair of blocks at a time."""
    # Blocks of the largest group get negative ids; all others are numbered from 0.
    in_major = F.col("group") == F.col("major")
    doc_hash = F.xxhash64(*DOCUMENT_KEY)
    block = F.when(in_major, -1 - F.pmod(doc_hash, "major_blocks")).otherwise(
        F.pmod(doc_hash, "blocks")
    )
    first_partner = F.when(in_major, 0).otherwise(-F.col("major_blocks"))
    partners = F.sequence(first_partner, F.col("blocks") - 1)
    block_cols = ("block", "partner")

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, similarity)

    return (
        join_summary(pools, _plan_tiles(pools, ["pool"], similarity), ["pool"])
        .select(
            *DOCUMENT_KEY,
            "pool",
            "group",
            block.alias("block"),
            partners.alias("partners"),
        )
        .join(texts, DOCUMENT_KEY)
        .withColumn("partner", F.explode("partners"))
        .select(
            F.xxhash64("pool", F.least(*block_cols), F.greatest(*block_cols)).alias(
                "tile"
            ),
            "group",
            "text",
        )
        .groupBy("tile")
        .applyInArrow(verify_tile, _EDGE_SCHEMA)
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    bands = similarity.bands
    band_size = similarity.band_size
    for chunk in row_chunks(batches):
        shingle_sets = build_shingle_sets(chunk["text"], similarity.shingle_words)
        signature_bands = compute_signatures(shingle_sets, bands * band_size).reshape(
            len(shingle_sets), bands, band_size
        )
        buckets = hash_ngrams(signature_bands, band_size)[..., 0].view(
            np.int64
        ) + np.arange(bands)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "version": chunk["version"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "buckets": pa.ListArray.from_arrays(
                    np.arange(len(shingle_sets) + 1) * bands, buckets.ravel()
                ),
            }
        )


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in row_chunks(batches):
        shingle_sets = build_shingle_sets(chunk["text"], width)
        row_indices = np.repeat(
            np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
        )
        keys = chunk.select([*DOCUMENT_KEY, "n_shingles", "group"]).take(row_indices)
        yield keys.append_column(
            "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
        )


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_ranges(
            byte_sizes(batch["text"]) + byte_sizes(batch["first_text"])
        ):
            pairs = batch[chunk]
            shingles_by_side = [
                build_shingle_sets(pairs[text_col], similarity.shingle_words)
                for text_col in ("text", "first_text")
            ]
            is_similar = []
            for left, right in zip(*shingles_by_side):
                overlap = len(np.intersect1d(left, right, assume_unique=True))
                is_similar.append(
                    similarity.reaches(overlap, len(left) + len(right) - overlap)
                )
            edges = pairs.select(["doc_id", "first"]).filter(is_similar)
            yield edges.rename_columns(["node", "other"])


def _verify_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the edges needed to merge all groups connected by similar pairs in the tile."""
    shingle_sets = build_shingle_sets(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = sizes_to_offsets(sizes)
    unique_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    groups = tile["group"].to_numpy().copy()
    group_ids, counts = np.unique(groups, return_counts=True)
    edges = []
    for member in np.flatnonzero(groups != group_ids[counts.argmax()]):
        has_shingle = np.zeros(len(unique_shingles), bool)
        has_shingle[shingle_ids[offsets[member] : offsets[member + 1]]] = True
        overlap = np.add.reduceat(
            has_shingle[shingle_ids], offsets[:-1], dtype=np.int64
        )
        matched_groups = np.unique(
            groups[similarity.reaches(overlap, sizes + sizes[member] - overlap)]
        )
        edges += [(matched_groups[0], group) for group in matched_groups[1:]]
        groups[np.isin(groups, matched_groups)] = matched_groups[0]
        if len(edges) == len(group_ids) - 1:
            break
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"])
