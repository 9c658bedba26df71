"""Mine hard negatives: rows with a different label that score almost as high as an anchor's positives.

Two exact searches compare the anchors against all rows: one for the positives, and one for
negatives in the score bands below them. Each search hash-partitions rows and anchors by id into
bounded-size blocks, so frequent labels or vectors don't cause skew. A task indexes one block of rows
in buckets by vector norm and queries it with one block of anchors. The per-block top-k results are
then merged.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bureaumill.llm.length_buckets import Anchor, LengthBuckets

_BLOCK_COMPONENTS = 1 << 22
# Lower bound on the block size when shrinking blocks to use all cores.
_MIN_BLOCK_ROWS = 4096
# Each dtype sums integers exactly up to its bound.
_EXACT_TYPES = {np.float32: 2**23, np.float64: 2**52, np.int64: 2**62}

_SEARCH_RESULT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")
)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    num_positives: int = 5,
    num_negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_rows: int = 1 << 15,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with ``rank`` and both scores.

    Both inputs have ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Each
    component x is quantized to floor(``scale`` * x), and a row's score is its inner product with the
    anchor. Rows are ranked by descending score, then ascending id. An anchor's positives are the
    top-ranked rows with the same label, excluding itself. A positive's negatives are the top-ranked
    rows with a different label that score within ``percent_range`` of the positive's score,
    inclusive. A positive that scores below zero has no negatives.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the first when sorted by label as a
    string and then by components. Empty input produces no triplets. The job fails if vector norms
    are so large that scores could overflow 64 bits.
    """
    if (
        min(num_positives, num_negatives, scale, block_rows) < 1
        or not 0 <= percent_range[0] < percent_range[1]
    ):
        raise ValueError(
            "numbers must be positive, and percent a rising pair from 0 on"
        )
    vectors = _filter_valid_vectors(vectors)
    anchors = _filter_valid_vectors(anchors)
    search = _Search.plan(vectors, anchors, scale, block_rows)

    null_long = F.lit(None).cast("long")
    score_limit = max(_EXACT_TYPES.values())
    full_range_bands = F.array(
        _score_band(null_long, null_long, F.lit(-score_limit), F.lit(score_limit))
    )
    positives = search.first(
        anchors.withColumn("bands", full_range_bands), num_positives, same_label=True
    )

    min_score, max_score = (
        F.col("score").cast("decimal(20)") * percent / 100 for percent in percent_range
    )
    min_score = F.ceil(min_score)
    max_score = F.least(F.floor(max_score), F.lit(score_limit))
    band = _score_band(F.col("vec_id"), F.col("score"), min_score, max_score)
    bands = (
        positives.where(F.col("score") >= 0)
        .groupBy("anchor_id")
        .agg(F.collect_list(band).alias("bands"))
        .withColumnRenamed("anchor_id", "vec_id")
    )
    return search.first(
        anchors.join(bands, "vec_id"), num_negatives, same_label=False
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


@dataclass(frozen=True)
class _Search:
    """A blocked search over all vectors. Each tile pairs one row block with one anchor block."""

    vectors: DataFrame
    scale: int
    row_blocks: int
    anchor_blocks: int

    @classmethod
    def plan(
        cls, vectors: DataFrame, anchors: DataFrame, scale: int, block_rows: int
    ) -> "_Search":
        """Size the blocks based on the row count and embedding dimension."""
        num_rows, dimensions = vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        block_rows = max(min(block_rows, _BLOCK_COMPONENTS // (dimensions or 1)), 1)
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        row_blocks = max(
            math.ceil(num_rows / block_rows),
            min(parallelism, num_rows // _MIN_BLOCK_ROWS),
            1,
        )
        return cls(vectors, scale, row_blocks, anchors.count() // block_rows + 1)

    def first(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows in each of the anchors' score ``bands``, with their ``rank``."""
        num_tiles = self.row_blocks * self.anchor_blocks
        scale = self.scale

        def get_block_id(num_blocks: int) -> Column:
            return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))

        def group_by_tile(
            df: DataFrame, first_tile: Column, num_replicas: int, stride: int
        ) -> GroupedData:
            tile_ids = F.sequence(
                first_tile, first_tile + (num_replicas - 1) * stride, F.lit(stride)
            )
            # Both sides may come from the same table, so re-alias columns to avoid ambiguous references.
            tiled = df.select("*", F.explode(tile_ids)).toDF(*df.columns, "tile")
            # Tiles are expensive for their size, so repartition explicitly to prevent AQE coalescing.
            return tiled.repartition(num_tiles, "tile").groupBy("tile")

        def search(row_block: pa.Table, anchor_block: pa.Table) -> pa.Table:
            return _search_tile(row_block, anchor_block, scale, k, same_label)

        grouped_rows = group_by_tile(
            self.vectors,
            get_block_id(self.row_blocks),
            self.anchor_blocks,
            self.row_blocks,
        )
        grouped_anchors = group_by_tile(
            anchors,
            get_block_id(self.anchor_blocks) * self.row_blocks,
            self.row_blocks,
            1,
        )
        candidates = grouped_rows.cogroup(grouped_anchors).applyInArrow(
            search, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
        )
        rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
            F.desc("score"), "vec_id"
        )
        return candidates.withColumn("rank", F.row_number().over(rank_window)).where(
            F.col("rank") <= k
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return F.coalesce(F.abs(component) < math.inf, F.lit(False))

    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding"
    )
    return vectors.dropna().where(F.forall("embedding", is_finite))


def _score_band(
    positive_id: Column, positive_score: Column, min_score: Column, max_score: Column
) -> Column:
    return F.struct(
        positive_id.alias("positive_id"),
        positive_score.alias("positive_score"),
        min_score.cast("long").alias("least"),
        max_score.cast("long").alias("most"),
    )


@dataclass(frozen=True)
class _Rows:
    """Rows deduplicated and sorted by ascending id. ``places`` holds their source table indices."""

    places: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(
        cls, table: pa.Table, labels: pa.Array, dimensions: int, scale: int
    ) -> "_Rows":
        """Build from an Arrow table, quantizing vectors and encoding labels as indices into ``labels``."""
        embeddings = table["embedding"].combine_chunks()
        vectors = np.zeros((len(table), dimensions))
        value_mask = (
            np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]
        )
        vectors[value_mask] = np.floor(
            embeddings.flatten().to_numpy().astype(np.float64) * scale
        )
        ids = table["vec_id"].to_numpy()
        label_codes = pc.index_in(table["label"], labels).to_numpy()
        has_duplicates = len(np.unique(ids)) < len(ids)
        sort_order = np.lexsort(
            (*vectors.T[::-1], label_codes, ids) if has_duplicates else (ids,)
        )
        row_indices = sort_order[np.unique(ids[sort_order], return_index=True)[1]]
        return cls(
            row_indices,
            ids[row_indices],
            label_codes[row_indices],
            vectors[row_indices],
        )

    @property
    def longest(self) -> float:
        """The maximum L2 norm of the vectors, clamped to at least 1."""
        return float(np.linalg.norm(self.vectors, axis=1).max(initial=1))


def _search_tile(
    row_block: pa.Table, anchor_block: pa.Table, scale: int, k: int, same_label: bool
) -> pa.Table:
    if not (len(row_block) and len(anchor_block)):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    labels = (
        pa.chunked_array([*row_block["label"].chunks, *anchor_block["label"].chunks])
        .unique()
        .sort()
    )
    embedding_sizes = (
        pc.max(pc.list_value_length(table["embedding"])).as_py()
        for table in (row_block, anchor_block)
    )
    dimensions = max(embedding_sizes)
    rows, anchors = (
        _Rows.of(table, labels, dimensions, scale)
        for table in (row_block, anchor_block)
    )
    exact_dtype = _select_exact_dtype(rows.longest * anchors.longest)
    index = LengthBuckets(rows.vectors.astype(exact_dtype))

    def is_eligible(anchor_id: int, label: int, row_indices: np.ndarray) -> np.ndarray:
        return ((rows.labels[row_indices] == label) == same_label) & (
            rows.ids[row_indices] != anchor_id
        )

    results = []
    for anchor_index, bands in enumerate(
        anchor_block["bands"].take(anchors.places).to_pylist()
    ):
        anchor_id, label = anchors.ids[anchor_index], anchors.labels[anchor_index]
        anchor = Anchor.of(anchors.vectors[anchor_index].astype(exact_dtype))
        score_ranges = [(band["least"], band["most"]) for band in bands]
        top_k_per_band = index.best(
            anchor, score_ranges, k, partial(is_eligible, anchor_id, label)
        )
        results += (
            (
                anchor_id,
                band["positive_id"],
                band["positive_score"],
                rows.ids[row_index],
                score,
            )
            for band, top_k in zip(bands, top_k_per_band)
            for row_index, score in top_k
        )
    return (
        pa.table(list(zip(*results)), schema=_SEARCH_RESULT_SCHEMA)
        if results
        else _SEARCH_RESULT_SCHEMA.empty_table()
    )


def _select_exact_dtype(max_score: float) -> type:
    """Return the fastest dtype for exact inner products. The product of the norms bounds all partial sums."""
    for dtype, bound in _EXACT_TYPES.items():
        if max_score <= bound:
            return dtype
    raise OverflowError("scores might not fit 64 bits; choose a smaller scale")
