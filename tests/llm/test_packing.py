import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from bureaumill.llm.inputs import read_tokenizer_file
from bureaumill.llm.packing import (
    split_into_powers_of_two,
    pack_documents,
    write_buckets,
)
from bureaumill.llm.queries import packed_sequences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_table_rows,
    with_conflicting_columns,
    random_words,
)


def make_encoder(tokenizer_file="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(tokenizer_file))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_sequence_lengths_follow_binary_decomposition():
    doc_indices, lengths = split_into_powers_of_two(
        np.array([1, 8, 21, 7]), max_length=8
    )
    assert lengths.tolist() == [1, 8, 8, 8, 4, 1, 4, 2, 1]
    assert doc_indices.tolist() == [0, 1, 2, 2, 2, 2, 3, 3, 3]


@pytest.mark.parametrize("tokenizer", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_reconstruct_every_document(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(1, 30_000, 500)), "a" * 20_000]
    df = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    reconstructed = defaultdict(list)
    for sequence in pack_documents(df, tokenizer).orderBy("start").collect():
        assert sequence.start == len(reconstructed[sequence.doc_id])
        assert sequence.length == 2**sequence.bucket <= 4096
        reconstructed[sequence.doc_id] += np.frombuffer(
            sequence.token_ids, "<u4"
        ).tolist()
    assert reconstructed == dict(enumerate(map(make_encoder(tokenizer), texts)))


def test_packs_duplicate_rows_and_null_ids(spark):
    sequences = pack_documents(
        make_documents_df(spark, [(1, "a"), (1, "a"), (None, None)])
    ).collect()
    assert Counter((sequence.doc_id, sequence.length) for sequence in sequences) == {
        (1, 2): 2,
        (None, 1): 1,
    }
    assert sorted(sequence.sequence_id for sequence in sequences) == [0, 1, 2]


def test_batches_are_full_and_output_is_partitioned_by_bucket(spark, target):
    df = make_documents_df(spark, [(n, "a " * (n % 11)) for n in range(200)])
    write_buckets(pack_documents(df, max_length=4, batch_tokens=16), target)
    for bucket in range(3):
        bucket_df = spark.read.parquet(f"{target}/bucket={bucket}")
        *full_sizes, last_size = [
            row[1] for row in sorted(bucket_df.groupBy("batch").sum("length").collect())
        ]
        assert set(full_sizes) == {16} and 0 < last_size <= 16


def test_empty_input(spark):
    assert pack_documents(make_documents_df(spark, [])).collect() == []


def test_max_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        pack_documents(make_documents_df(spark, []), max_length=1000)


def test_query_covers_every_token_exactly_once(spark, small_dir):
    encode = make_encoder()
    ids_by_doc = {
        row["doc_id"]: encode(row["text"])
        for row in read_table_rows(small_dir, "documents")
    }
    sequences = packed_sequences(spark, small_dir).collect()
    for sequence in sequences:
        expected_ids = np.array(
            ids_by_doc[sequence.doc_id][sequence.start :][: sequence.length], "<u4"
        )
        assert (sequence.ids_crc32, sequence.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids_by_doc[sequence.doc_id]),
        )
    assert len({(sequence.doc_id, sequence.start) for sequence in sequences}) == len(
        sequences
    )
    assert sum(sequence.length for sequence in sequences) == sum(
        map(len, ids_by_doc.values())
    )
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
