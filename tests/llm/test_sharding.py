import math
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from bureaumill.llm.queries import shuffled_shards
from bureaumill.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    read_table_rows,
    with_conflicting_columns,
)


def expected_shard_positions(n_rows: int, n_shards: int) -> list[tuple[int, int]]:
    return sorted((i % n_shards, i // n_shards) for i in range(n_rows))


def test_sampler_follows_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    observed = Counter(sample_hypergeometric(7, 5, 8, rng) for _ in range(20_000))
    for successes in range(9):
        expected = (
            math.comb(7, successes) * math.comb(5, 8 - successes) / math.comb(12, 8)
        )
        assert observed[successes] / 20_000 == pytest.approx(expected, abs=0.012)


def test_sampler_supports_trillions_of_items():
    rng = np.random.default_rng(0)
    samples = [
        sample_hypergeometric(10**12, 3 * 10**12, 160_000, rng) for _ in range(2000)
    ]
    assert np.mean(samples) == pytest.approx(40_000, abs=20)
    assert np.var(samples) == pytest.approx(30_000, rel=0.15)


def test_matrix_has_exact_row_and_column_sums():
    matrix = sample_communication_matrix([0, 1000, 3, 50], 8, np.random.default_rng(0))
    assert matrix.min() >= 0
    assert matrix.sum(axis=1).tolist() == [0, 1000, 3, 50]
    assert matrix.sum(axis=0).tolist() == [132] * 5 + [131] * 3


@pytest.mark.parametrize("count", [0, 3, 1003])
def test_edge_case_and_duplicate_rows_fill_every_slot_once(spark, count):
    rows = [
        (None, None),
        (1, "x" * 10**6),
        *enumerate(EDGE_CASE_TEXTS),
        *[(5, "copy")] * count,
    ][:count]
    sharded_rows = shuffle_into_shards(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert sorted(
        (row.shard, row.slot) for row in sharded_rows
    ) == expected_shard_positions(count, 8)
    assert all(row.draw == row["a.b"] == "own" for row in sharded_rows)


def test_order_is_random_and_determined_by_seed(spark):
    def collect_shuffled_ids(seed: int) -> np.ndarray:
        sharded_df = shuffle_into_shards(
            spark.range(8000, numPartitions=5), shards=4, seed=seed
        )
        return np.array(
            [row.id for row in sharded_df.orderBy("shard", "slot").collect()]
        )

    ids = collect_shuffled_ids(1)
    assert (ids == collect_shuffled_ids(1)).all() and (
        ids == collect_shuffled_ids(2)
    ).mean() < 0.01
    assert abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.05
    bin_counts = np.histogram2d(ids, np.arange(8000), bins=10)[0]
    # Two-sided chi-square test with 81 degrees of freedom: neither clustered nor overly uniform.
    assert 45 < ((bin_counts - 80) ** 2 / 80).sum() < 130


def test_shuffle_matches_reference_implementation(spark):
    def compute_sort_key(seed: int, partition: int, rank: int) -> bytes:
        seed_hash = xxhash.xxh64_intdigest(seed.to_bytes(4, "little", signed=True), 42)
        return xxhash.xxh64_digest(
            (partition << 33 | rank).to_bytes(8, "little"), seed_hash
        )

    matrix = sample_communication_matrix([50] * 4, 3, np.random.default_rng(7))
    rows_by_shard = [[], [], []]
    for partition, counts in enumerate(matrix):
        sort_keys = [
            int.from_bytes(compute_sort_key(7, partition, rank), signed=True)
            for rank in range(50)
        ]
        permutation = np.argsort(sort_keys).tolist()
        for rank, (row, shard) in enumerate(
            zip(permutation, np.repeat(range(3), counts))
        ):
            rows_by_shard[shard].append(
                (compute_sort_key(~7, partition, rank), 50 * partition + row)
            )
    expected = [
        (row, shard, slot)
        for shard, rows in enumerate(rows_by_shard)
        for slot, (_, row) in enumerate(sorted(rows))
    ]
    sharded_df = shuffle_into_shards(
        spark.range(200, numPartitions=4), shards=3, seed=7
    )
    assert sorted(sharded_df.collect()) == sorted(expected)


def test_null_and_empty_text_have_same_size_and_checksum(spark, tmp_path):
    make_documents_df(spark, [(1, None), (2, "")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = shuffled_shards(spark, str(tmp_path)).select("size", "text_crc32").collect()
    assert rows == [(1, 0), (1, 0)]


def test_output_is_partitioned_by_shard(spark, target):
    write_shards(shuffle_into_shards(spark.range(50), shards=3), target)
    sizes = [
        spark.read.parquet(f"{target}/shard={shard}").count() for shard in range(3)
    ]
    assert sizes == [17, 17, 16]


def test_query_uses_single_shuffle_and_no_python_udfs(spark, small_dir):
    result_df = shuffled_shards(spark, small_dir)
    plan = get_physical_plan(result_df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(small_dir, "documents")
    }
    rows = result_df.collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert sorted((row.shard, row.slot) for row in rows) == expected_shard_positions(
        len(texts), 8
    )
