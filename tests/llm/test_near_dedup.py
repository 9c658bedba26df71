import random
from itertools import combinations

import numpy as np
import pytest

from bureaumill.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    merge_buckets_into_pools,
)
from bureaumill.llm.queries import near_duplicates
from bureaumill.llm.superminhash import _draw_swap_and_value, compute_signatures
from bureaumill.llm.union_find import find_connected_components
from bureaumill.operators.frames import create_lookup_df
from bureaumill.sources.scratch import scratch_space
from tests.compare import assert_tables_equal, row_multiset
from tests.llm.corpus import (
    make_documents_df,
    run_reference_sql,
    with_conflicting_columns,
    random_words,
)


def random_set(rng, size: int) -> np.ndarray:
    return rng.integers(0, 2**64, size, dtype=np.uint64)


def brute_force(texts: list[list[str]]) -> list[int]:
    shingle_sets = [set(zip(*(text[shift:] for shift in range(5)))) for text in texts]
    groups = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 100 * len(shingle_sets[i] & shingle_sets[j]) >= 75 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return groups


def collect_pools(
    spark, buckets: list[list[int]], similarity: SimilarityConfig
) -> list[list[int]]:
    """Return each pool's doc IDs, giving every document 100 shingles and group doc_id // 1000."""
    rows = [
        (doc_id, 0, 100, -1 - bucket, doc_id // 1000)
        for bucket, members in enumerate(buckets)
        for doc_id in members
    ]
    schema = "doc_id long, version long, n_shingles long, bucket long, group long"
    with scratch_space(spark) as scratch:
        pools_df = merge_buckets_into_pools(
            create_lookup_df(spark, rows, schema), similarity, scratch
        )
        pool_rows = pools_df.groupBy("pool").agg({"doc_id": "collect_list"}).collect()
    return sorted(sorted(members) for _, members in pool_rows)


def test_early_stopping_does_not_change_signatures():
    sets = [
        random_set(np.random.default_rng(size), size) for size in (1, 2, 9, 40, 300)
    ]
    for members, signature in zip(sets, compute_signatures(sets, 16)):
        values_by_slot = [[] for _ in range(16)]
        for element in members:
            slots = list(range(16))
            for rank in range(16):
                (swap_index,), (value,) = _draw_swap_and_value(
                    np.array([element]), rank, 16
                )
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                values_by_slot[slots[rank]].append(value)
        assert signature.tolist() == list(map(min, values_by_slot))


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    rng = np.random.default_rng(0)
    unions = [random_set(rng, 40) for _ in range(1500)]
    left, right = (
        [union[part] for union in unions] for part in (slice(30), slice(10, 40))
    )
    estimates = (compute_signatures(left, 128) == compute_signatures(right, 128)).mean(
        axis=1
    )
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / 128


@pytest.mark.parametrize("links_per_task", [40, 1000])
def test_union_find_resolves_long_chains(spark, links_per_task):
    edges_df = create_lookup_df(
        spark, [(n + 2, n) for n in range(200)], "node long, other long"
    )
    with scratch_space(spark) as scratch:
        components = dict(
            find_connected_components(edges_df, scratch, links_per_task).collect()
        )
    assert components == {n: n % 2 for n in range(202)}


@pytest.mark.parametrize("block_shingles", [2000, 200_000])
def test_groups_match_brute_force_with_skewed_buckets(spark, block_shingles):
    rng = random.Random(0)
    base = random_words("base", 100)
    texts = [[*base[:80], *random_words(n, rng.randint(5, 40))] for n in range(80)]
    for n in range(160):
        text = rng.choice([base, *texts[80:]]).copy()
        for word in random_words(-n, rng.randint(2, 4)):
            text[rng.randrange(100)] = word
        texts.append(text)
    rng.shuffle(texts)
    documents_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    groups_df = find_near_duplicate_groups(
        documents_df, SimilarityConfig(block_shingles=block_shingles)
    )
    assert [
        row.component_id for row in groups_df.orderBy("doc_id").collect()
    ] == brute_force(texts)


def test_documents_colliding_in_many_bands_share_one_pool(spark):
    buckets = [[1, 1000]] * 20 + [[1, 2, 1000], [2, 2000], [5000, 6000], [7000, 7001]]
    assert collect_pools(spark, buckets, SimilarityConfig()) == [
        [1, 2, 1000, 2000],
        [5000, 6000],
    ]


def test_buckets_are_not_merged_when_pooling_replicates_more_text(spark):
    buckets = [[n, 1000 * n] for n in range(1, 40)]
    assert (
        collect_pools(spark, buckets, SimilarityConfig(block_shingles=200)) == buckets
    )


def test_handles_threshold_boundary_short_texts_and_edge_cases(spark):
    long_doc_words = random_words(0, 200_000)
    cases = [
        (1, "a b c d e f g h", 4, 1),
        (2, "A  b c d e f\ng", 3, 1),
        (3, "a b c d e f", 2, 3),
        (4, "Two words", 1, 4),
        (5, " two\tWORDS ", 1, 4),
        (5, " two\tWORDS ", 1, 4),
        (6, "É", 1, 6),
        (7, "é", 1, 7),
        (8, None, 0, 8),
        (9, None, 0, 9),
        (10, "", 0, 10),
        (11, " ", 0, 11),
        (None, "Two words", 1, None),
        (13, " ".join(long_doc_words), 199_996, 12),
        (12, " ".join(long_doc_words[30_000:]), 169_996, 12),
        (14, "la " * 100, 1, 14),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    assert sorted(
        row_multiset(
            find_near_duplicate_groups(documents_df).drop("version")
        ).elements(),
        key=str,
    ) == sorted(
        (
            (doc_id, n_shingles, group, doc_id == group)
            for doc_id, _, n_shingles, group in cases
        ),
        key=str,
    )


def test_deduplication_keeps_lowest_id_and_preserves_columns(spark):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [(n, "the same text") for n in range(3, 3000)])
    )
    assert row_multiset(drop_near_duplicates(documents_df)) == row_multiset(
        documents_df.filter("doc_id = 3")
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    assert_tables_equal(
        near_duplicates(spark, small_dir),
        run_reference_sql(small_dir, "near_duplicates"),
    )
