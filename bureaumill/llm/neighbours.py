"""Approximate nearest neighbour search using multi-index hashing.

Each vector gets a learned binary code, which is indexed in four tables, one per substring. The
leading bits of a substring identify a *cell* of that table. The number of cells grows with the row
count, and skewed cells are salted by id. Queries are routed only to cells whose keys they probe:

1. A query's own cells give an upper bound on the Hamming distance to its k-th nearest code. Adding
   a slack, calibrated against brute-force search for the target recall, gives the search radius.
2. Probing the cells selected by the pigeonhole principle returns every code within that radius
   exactly once. Candidates are reranked by exact distance, and the per-cell top results are merged.

Unstructured vectors need a large radius, so few cells can be pruned.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bureaumill.llm.binary_codes import (
    CODE_BITS,
    SUBSTRING_BITS,
    SUBSTRINGS,
    Coder,
    SubstringTable,
)
from bureaumill.operators.frames import create_lookup_df
from bureaumill.sources.scratch import checkpoint

# Each task is limited to roughly one row per substring key, and to this many vector components.
_BLOCK_COMPONENTS = 1 << 21
_CALIBRATION_QUERIES = 256

_CELL_KEY = ["table", "cell"]
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_RADII_SCHEMA = pa.schema({"code": pa.int64(), "radius": pa.int64()})


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    sample_rows: int = 4096,
    block_rows: int = 1 << SUBSTRING_BITS,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``. The score is the Euclidean distance in double
    precision, and ties are broken by lowest id. Codes and slack are fitted on at most
    ``sample_rows`` vectors, but every vector is indexed.

    A query never matches its own id, and returns all other ids if there are fewer than ``k``. Rows
    are skipped if the id is null, or the vector is null, all zeros or has a non-finite component.
    Shorter vectors are zero-padded. Rows sharing an id are deduplicated, keeping the minimum
    distance. Empty input gives empty output.
    """
    if min(k, sample_rows, block_rows) < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k and the numbers of rows must be positive, and recall at most 1"
        )
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    (n_vectors, vector_dim), (n_queries, query_dim) = (
        df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (vectors, queries)
    )
    if not (n_vectors and n_queries):
        return _rank_top_k(
            create_lookup_df(
                vectors.sparkSession, [], from_arrow_schema(_RESULT_SCHEMA)
            ),
            k,
        )
    dimensions = max(vector_dim, query_dim)
    zeros = F.array_repeat(F.lit(0).cast("float"), dimensions - F.size("embedding"))
    padded = F.concat("embedding", zeros)
    vectors, queries = (df.withColumn("embedding", padded) for df in (vectors, queries))

    sampled_vectors = vectors.where(
        F.pmod(_sampling_hash(seed), F.lit(n_vectors)) < sample_rows
    )
    sample = _to_embedding_matrix(
        sampled_vectors.orderBy(_sampling_hash(seed)).limit(sample_rows).toArrow()
    )
    coder = Coder.fit(sample, np.random.default_rng(seed))
    slack = _calibrate_hamming_slack(sample, coder.encode(sample), k, recall)

    def encode(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            coder.encode(
                _to_embedding_matrix(pa.table({"embedding": embeddings}))
            ).view(np.int64)
        )

    code = F.arrow_udf(encode, "long")("embedding")
    vectors, queries = (
        checkpoint(df.withColumn("code", code)) for df in (vectors, queries)
    )
    block_rows = max(min(block_rows, _BLOCK_COMPONENTS // dimensions), 1)
    index = CellIndex(vectors, n_vectors, block_rows)

    initial_probes = index.routed(
        queries.select("code").distinct(), F.lit(SUBSTRINGS - 1)
    )
    bounds = index.meet(
        ["vec_id", "code"],
        initial_probes,
        partial(_compute_search_radii, k=k),
        _RADII_SCHEMA,
        everywhere=False,
    )
    radii = bounds.groupBy("code").agg(F.min("radius").alias("radius"))
    radius = F.least(F.col("radius") + slack, F.lit(CODE_BITS))
    queries = checkpoint(
        queries.join(radii, "code", "left").withColumn("radius", radius)
    )
    probes = index.routed(queries, F.col("radius"))
    return _rank_top_k(
        index.meet(
            vectors.columns, probes, partial(_search_block, k=k), _RESULT_SCHEMA
        ),
        k,
    )


class CellIndex:
    """Materialized ``vec_id`` and ``code`` rows, partitioned into the cells of all four tables."""

    def __init__(self, encoded_df: DataFrame, n_rows: int, block_rows: int):
        self._block_rows = block_rows
        self._bits = min(
            math.ceil(math.log2(max(n_rows / block_rows, 2))), SUBSTRING_BITS
        )
        self._rows = self.routed(encoded_df, F.lit(SUBSTRINGS - 1))
        self._parts = self._parts_of(self._rows, "row_parts")

    def routed(self, encoded_df: DataFrame, radius: Column) -> DataFrame:
        """Explode each row into one row per ``table`` and ``cell`` probed at the given radius."""
        # Sort XOR masks by popcount so the masks within any Hamming distance form a prefix.
        xor_masks = np.argsort(
            np.bitwise_count(np.arange(1 << self._bits)), kind="stable"
        )
        counts = np.cumsum(
            [0, *(math.comb(self._bits, bits) for bits in range(self._bits + 1))]
        )
        table_radius = F.least(
            F.floor((radius - F.col("table")) / SUBSTRINGS), F.lit(self._bits)
        )
        probe_masks = F.slice(
            _array_literal(xor_masks),
            1,
            _array_literal(counts)[table_radius.cast("int") + 1],
        )
        lower_bits = (F.col("table") + 1) * SUBSTRING_BITS - self._bits
        shifted = F.call_function("shiftrightunsigned", F.col("code"), lower_bits)
        base_cell = shifted.bitwiseAND((1 << self._bits) - 1)
        return (
            encoded_df.withColumn(
                "table", F.explode(_array_literal(np.arange(SUBSTRINGS)))
            )
            .withColumn("cell", F.explode(probe_masks))
            .withColumn("cell", base_cell.bitwiseXOR(F.col("cell")))
        )

    def meet(
        self,
        columns: list[str],
        routed_queries: DataFrame,
        search_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: pa.Schema,
        everywhere: bool = True,
    ) -> DataFrame:
        """Cogroup the given columns of each cell with its routed queries and apply ``search_fn``.

        Each query searches all salted partitions of a cell, or just one if ``everywhere`` is False.
        """
        # Safe to broadcast: there are at most 2^18 cells.
        partition_counts = F.broadcast(
            self._parts.join(self._parts_of(routed_queries, "query_parts"), _CELL_KEY)
        )

        def assign_salt(count_col: str, *keys: str) -> Column:
            return F.pmod(F.xxhash64(F.lit(count_col), *keys), count_col)

        def explode_salts(count_col: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

        def search_if_nonempty(block: pa.Table, asked: pa.Table) -> pa.Table:
            return (
                search_fn(block, asked)
                if len(block) and len(asked)
                else schema.empty_table()
            )

        rows = (
            self._rows.select(*columns, *_CELL_KEY)
            .join(partition_counts, _CELL_KEY)
            .withColumn("row_part", assign_salt("row_parts", "vec_id"))
            .withColumn("query_part", explode_salts("query_parts"))
        )
        searched_partitions = (
            explode_salts("row_parts")
            if everywhere
            else assign_salt("row_parts", "code")
        )
        queries = (
            routed_queries.join(partition_counts, _CELL_KEY)
            .withColumn("row_part", searched_partitions)
            .withColumn(
                "query_part", assign_salt("query_parts", *routed_queries.columns)
            )
        )
        # Both sides share lineage, so re-alias the columns to avoid ambiguous references.
        rows, queries = (
            df.toDF(*df.columns).groupBy(*_CELL_KEY, "row_part", "query_part")
            for df in (rows, queries)
        )
        return rows.cogroup(queries).applyInArrow(
            search_if_nonempty, from_arrow_schema(schema)
        )

    def _parts_of(self, routed_df: DataFrame, count_col: str) -> DataFrame:
        n_partitions = F.ceil(F.count("*") / self._block_rows).alias(count_col)
        return checkpoint(routed_df.groupBy(_CELL_KEY).agg(n_partitions))


def _array_literal(values: np.ndarray) -> Column:
    """Build a constant array that is a single literal in the query plan, regardless of length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return F.coalesce(F.abs(component) < float("inf"), F.lit(False))

    return (
        df.select(F.col("vec_id").cast("long"), "embedding")
        .where(F.col("vec_id").isNotNull() & F.forall("embedding", is_finite))
        .where(F.exists("embedding", lambda component: component != 0))
    )


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "vec_id", "embedding")


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        candidates.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return components.astype(np.float64).reshape(table.num_rows, -1)


def _euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = vectors - query
    return np.sqrt(np.square(differences, out=differences).sum(axis=1))


def _calibrate_hamming_slack(
    sample: np.ndarray, codes: np.ndarray, k: int, recall: float
) -> int:
    """Estimate the Hamming distance beyond the k-th nearest code needed for the target recall."""
    if len(sample) <= k + 1:
        return CODE_BITS
    required_slack = []
    for query in range(min(len(sample), _CALIBRATION_QUERIES)):
        hamming = np.delete(
            np.bitwise_count(codes ^ codes[query]).astype(np.int64), query
        )
        nearest = np.argpartition(
            np.delete(_euclidean_distances(sample, sample[query]), query), k
        )[:k]
        required_slack.append(hamming[nearest] - np.sort(hamming)[k - 1])
    return max(int(np.quantile(required_slack, recall, method="higher")), 0)


def _codes(table: pa.Table) -> np.ndarray:
    return table["code"].to_numpy().view(np.uint64)


def _compute_search_radii(block: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """Return the Hamming radius that covers k + 1 distinct ids in the block for each query code.

    The extra id allows for excluding the query itself. Returns no rows if there are too few ids.
    """
    block = block.sort_by([("vec_id", "ascending"), ("code", "ascending")])
    codes = _codes(block)[np.unique(block["vec_id"].to_numpy(), return_index=True)[1]]
    if len(codes) <= k:
        return _RADII_SCHEMA.empty_table()
    cumulative_counts = (
        np.bincount(np.bitwise_count(codes ^ code)).cumsum() for code in _codes(asked)
    )
    radii = [counts.searchsorted(k + 1) for counts in cumulative_counts]
    return pa.table([asked["code"], radii], schema=_RADII_SCHEMA)


def _search_block(block: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("vec_id")
    ids = block["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(block)
    index = SubstringTable(_codes(block), block["table"][0].as_py())
    query_ids = asked["vec_id"].to_numpy()
    radii = asked["radius"].to_pylist()
    results = []
    for query_id, query, code, radius in zip(
        query_ids, _to_embedding_matrix(asked), _codes(asked), radii
    ):
        rows = index.within(code, radius)
        rows = rows[ids[rows] != query_id]
        candidates, first_indices = np.unique(ids[rows], return_index=True)
        scores = np.minimum.reduceat(
            _euclidean_distances(vectors[rows], query), first_indices
        )
        top_indices = np.argsort(scores, kind="stable")[:k]
        results.append(
            (
                np.full(len(top_indices), query_id),
                candidates[top_indices],
                scores[top_indices],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )
