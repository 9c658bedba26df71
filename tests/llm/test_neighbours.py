import numpy as np
import pytest
from pyspark.sql import functions as F

from bureaumill.llm.binary_codes import SUBSTRINGS, Coder, SubstringTable
from bureaumill.llm.neighbours import CellIndex, find_nearest_neighbours
from bureaumill.llm.queries import embedding_neighbours
from bureaumill.operators.frames import create_lookup_df
from tests.llm.corpus import read_table_rows, with_conflicting_columns


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_lookup_df(spark, rows, "vec_id long, embedding array<double>")
    )


def compute_recall(neighbours_df, vectors: np.ndarray, query_ids: range) -> float:
    """Return mean recall@10, asserting that each query has ten ranked results with exact distances."""
    rows = neighbours_df.orderBy("query_id", "rank").collect()
    recalls = []
    assert [(row.query_id, row.rank) for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    for i, query_id in enumerate(query_ids):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        query_rows = rows[10 * i :][:10]
        ids = [row.vec_id for row in query_rows]
        assert [row.score for row in query_rows] == pytest.approx(
            sorted(distances[ids]), rel=1e-12
        )
        recalls.append(np.isin(ids, np.argsort(distances)[:10]).mean())
    return np.mean(recalls)


@pytest.mark.parametrize("count, slack", [(1, 0), (5, 0), (5, 3), (40, 9), (3000, 64)])
def test_probing_finds_every_code_within_the_radius(count, slack):
    codes = np.random.default_rng(0).integers(0, 2**64, 3000, dtype=np.uint64)
    tables = [SubstringTable(codes, table_index) for table_index in range(SUBSTRINGS)]
    for code in codes[:10] ^ np.uint64(0b1011):
        distances = np.bitwise_count(codes ^ code)
        radius = int(np.sort(distances)[count - 1]) + slack
        matches = np.concatenate([table.within(code, radius) for table in tables])
        assert sorted(matches) == np.flatnonzero(distances <= radius).tolist()


@pytest.mark.parametrize("radius, n_cells", [(0, 1), (3, 4), (6, 34), (9, 134)])
def test_query_is_routed_only_to_probed_cells_without_missing_codes(
    spark, radius, n_cells
):
    rng = np.random.default_rng(0)
    bits = np.uint64(1) << np.argsort(rng.random((500, 64)))[:, :radius].astype(
        np.uint64
    )
    nearby_codes = bits.sum(axis=1).view(np.int64) ^ -12345
    codes_df = create_lookup_df(
        spark, enumerate(nearby_codes.tolist()), "vec_id long, code long"
    )
    # Each of the four tables has 1024 cells.
    index = CellIndex(codes_df, 1 << 20, 1 << 10)
    probed_df = index.routed(
        create_lookup_df(spark, [(-12345,)], "code long"), F.lit(radius)
    )
    assert probed_df.count() == n_cells
    matched_df = index.routed(codes_df, F.lit(SUBSTRINGS - 1)).join(
        probed_df, ["table", "cell"], "semi"
    )
    assert matched_df.select("vec_id").distinct().count() == len(nearby_codes)


def test_learned_rotation_has_lower_quantisation_error_than_random_rotation():
    rng = np.random.default_rng(0)
    sample = rng.normal(size=(8, 64))[np.arange(800) % 8] + rng.normal(
        0, 0.3, (800, 64)
    )
    coder = Coder.fit(sample, rng)
    random_rotation = np.linalg.qr(rng.normal(size=(64, 64))).Q
    centred = sample - coder.centre
    assert coder.projection.T @ coder.projection == pytest.approx(np.eye(64))
    assert (
        np.abs(centred @ coder.projection).mean()
        > 1.1 * np.abs(centred @ random_rotation).mean()
    )


@pytest.mark.parametrize("dimensions, spread", [(3, 1), (64, 0), (100, 3)])
def test_recall_across_multiple_blocks(spark, dimensions, spread):
    rng = np.random.default_rng(0)
    centres = rng.normal(5, spread, (20, dimensions))
    vectors = centres[np.arange(3000) % 20] + rng.normal(size=(3000, dimensions))
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    queries_df = df.filter("vec_id % 21 = 0")
    neighbours_df = find_nearest_neighbours(
        df, queries_df, sample_rows=500, block_rows=1100
    )
    assert compute_recall(neighbours_df, vectors, range(0, 3000, 21)) >= 0.9


def test_ties_are_broken_by_lowest_id_in_every_block(spark):
    df = make_embeddings_df(spark, [(n, [1.0, 2.0]) for n in range(90)])
    neighbours_df = find_nearest_neighbours(df, df, k=2, block_rows=40).orderBy(
        "query_id", "rank"
    )
    assert [row.vec_id for row in neighbours_df.collect()] == [1, 2, 0, 2] + [0, 1] * 88


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (1, [4.0, 4.0]),
        (2, [1.0, 2.0]),
    ]
    df = make_embeddings_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = find_nearest_neighbours(df, df.filter("vec_id NOT IN (1, 2)"))
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 1, 5.0),
    ]


def test_searches_vectors_of_mixed_dimensions(spark):
    df = make_embeddings_df(
        spark, [(0, [1.0, 0.0]), (1, [1.0, 3.0]), (2, [1.0, 0.0, 4.0]), (3, [2.0])]
    )
    neighbours_df = find_nearest_neighbours(df, df.filter("vec_id IN (0, 2)"), k=2)
    expected = [(0, 1, 3, 1.0), (0, 2, 1, 3.0), (2, 1, 0, 4.0), (2, 2, 3, 17**0.5)]
    assert sorted(map(tuple, neighbours_df.collect())) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    assert (
        find_nearest_neighbours(
            make_embeddings_df(spark, rows), make_embeddings_df(spark, rows)
        ).collect()
        == []
    )


def test_query_recall(spark, large_dir):
    rows = sorted(
        read_table_rows(large_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            embedding_neighbours(spark, large_dir), vectors, range(0, len(rows), 100)
        )
        >= 0.9
    )
