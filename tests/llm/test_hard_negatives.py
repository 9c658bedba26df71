import math

import numpy as np
import pytest

from bureaumill.llm.hard_negatives import mine_hard_negatives
from bureaumill.llm.length_buckets import Anchor, LengthBuckets
from bureaumill.llm.queries import hard_negatives
from bureaumill.operators.frames import create_lookup_df
from tests.compare import assert_tables_equal
from tests.llm.corpus import (
    get_physical_plan,
    run_reference_sql,
    with_conflicting_columns,
)


def make_embeddings_df(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_conflicting_columns(
        create_lookup_df(spark, rows, schema).selectExpr("*", "1 AS bands")
    )


def collect_hard_negatives(spark, rows, every=1, **options) -> list[tuple]:
    embeddings_df = make_embeddings_df(spark, rows)
    triplets_df = mine_hard_negatives(
        embeddings_df, embeddings_df.filter(f"vec_id % {every} = 0"), **options
    )
    return sorted(map(tuple, triplets_df.collect()))


def brute_force_negatives(rows, every=1) -> list[tuple]:
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    triplets = []
    for anchor_id, anchor, anchor_label in (
        row for row in quantized if row[0] % every == 0
    ):
        scored = sorted(
            (-sum(x * y for x, y in zip(anchor, vector)), vec_id, label == anchor_label)
            for vec_id, vector, label in quantized
            if vec_id != anchor_id
        )
        for positive_score, positive_id in [
            (-s, vec_id) for s, vec_id, same_label in scored if same_label
        ][:5]:
            negatives = (
                (-s, vec_id) for s, vec_id, same_label in scored if not same_label
            )
            in_band = [
                (s, vec_id)
                for s, vec_id in negatives
                if 50 * positive_score <= 100 * s <= 95 * positive_score
            ]
            for rank, (score, vec_id) in enumerate(in_band[:3], 1):
                triplets.append(
                    (anchor_id, positive_id, rank, vec_id, positive_score, score)
                )
    return sorted(triplets)


def label_vectors(vectors: np.ndarray, n_labels: int = 4) -> list[tuple]:
    return [
        (vec_id, vector, vec_id // 3 % n_labels)
        for vec_id, vector in enumerate(vectors.tolist())
    ]


RNG = np.random.default_rng(0)
VECTOR_DISTRIBUTIONS = {
    "even": RNG.normal(size=(900, 16)),
    "lengths far apart": RNG.normal(size=(2500, 3)) * RNG.lognormal(0, 2, (2500, 1)),
    "full of ties and zeros": RNG.integers(-2, 3, (1500, 3)) / 256,
    "a third alike": np.where(
        np.arange(900)[:, None] % 3, RNG.normal(size=(900, 5)), 1
    ),
    "too large for floats": RNG.normal(size=(400, 4)) * 1e6,
}


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
@pytest.mark.parametrize("block_rows", [20, 1 << 15])
def test_mining_matches_brute_force(spark, shape, block_rows):
    rows = label_vectors(VECTOR_DISTRIBUTIONS[shape][: 10 * block_rows])
    anchor_stride = 7 if block_rows < 100 else 41
    expected = brute_force_negatives(rows, anchor_stride)
    assert (
        expected
        and collect_hard_negatives(spark, rows, anchor_stride, block_rows=block_rows)
        == expected
    )


@pytest.mark.parametrize("dimensions", [1, 2, 6])
def test_coordinate_pruning_keeps_all_vectors_meeting_threshold(dimensions):
    vectors = np.random.default_rng(1).integers(-9, 10, (1000, dimensions))
    for bucket in LengthBuckets(vectors).buckets:
        for vector in vectors[:30]:
            scores = bucket.vectors @ vector
            for threshold in np.unique(scores).tolist():
                candidates = bucket.candidates(Anchor.of(vector), threshold)
                assert np.isin(np.flatnonzero(scores >= threshold), candidates).all()


@pytest.mark.parametrize("dimensions, spread, share", [(4, 0, 0.05), (64, 1, 0.1)])
def test_direction_or_norm_pruning_skips_most_dot_products(dimensions, spread, share):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(30_000, dimensions))
    vectors *= (
        rng.lognormal(6, spread, (30_000, 1)) / np.linalg.norm(vectors, axis=1)[:, None]
    )
    index = LengthBuckets(np.floor(vectors))
    candidate_counts = []

    def count_candidates(rows: np.ndarray) -> np.ndarray:
        candidate_counts.append(len(rows))
        return np.ones(len(rows), bool)

    for vector in np.floor(vectors[:20]):
        index.best(Anchor.of(vector), [(-(2**62), 2**62)], 5, count_candidates)
    assert sum(candidate_counts) < share * 20 * len(vectors)


def test_score_band_bounds_are_inclusive(spark):
    scores = {
        1: (100, 0),
        2: (96, 1),
        3: (95, 1),
        4: (50, 1),
        5: (49, 1),
        6: (-7, 0),
        7: (-5, 1),
    }
    rows = [
        (0, [1 / 256], 0),
        *((vec_id, [s / 256], label) for vec_id, (s, label) in scores.items()),
    ]
    assert collect_hard_negatives(spark, rows, every=50) == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 4, 100, 50),
    ]


def test_handles_invalid_rows_duplicate_ids_and_mixed_dimensions(spark):
    valid_rows = [
        *label_vectors(VECTOR_DISTRIBUTIONS["even"][:40]),
        (40, [], 0),
        (41, [3.0], 1),
        (42, [0.5] * 20, 2),
    ]
    invalid_vectors = [None, [1.0, None], [np.nan], [np.inf, 1.0]]
    invalid_rows = [
        (None, [9.0], 0),
        (50, [9.0], None),
        *((n, v, 0) for n, v in enumerate(invalid_vectors, 60)),
    ]
    duplicates = [*valid_rows[:9], (0, [9.0] * 16, 3), (1, [99.0], 0)]
    assert collect_hard_negatives(
        spark, [*duplicates, *invalid_rows, *valid_rows], block_rows=15
    ) == brute_force_negatives(valid_rows)


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0], 0)], [(0, [1.0], 0), (1, [1.0], 0)], [(0, [], 0), (1, [], 1)]],
)
def test_returns_no_rows_when_no_triplet_exists(spark, rows):
    assert collect_hard_negatives(spark, rows) == []


def test_rejects_scores_that_overflow_int64(spark):
    with pytest.raises(Exception, match="smaller scale"):
        collect_hard_negatives(spark, [(0, [1e30], 0), (1, [1e30], 0)])


def test_query_matches_reference_sql(spark, large_dir):
    result_df = hard_negatives(spark, large_dir)
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)
    assert_tables_equal(result_df, run_reference_sql(large_dir, "hard_negatives"))
