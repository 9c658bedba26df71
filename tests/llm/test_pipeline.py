import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bureaumill.errors import RequestError
from bureaumill.llm.inputs import read_tokenizer_file
from bureaumill.operators.frames import create_lookup_df
from tests.llm.corpus import make_documents_df, random_text, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Synthetic languages, benchmark item and email address.
LANGUAGES = {"aa": "ka lo mi ta ne su", "bb": "ber zü ch ung ei st"}
BENCHMARK_ITEM = random_text("item", 14, LANGUAGES["aa"])
EMAIL_ADDRESS = "kalo@mail.example"


def write_folder(spark, folder, rows) -> str:
    documents_df = create_lookup_df(
        spark, [(*row, "web", len(row[1] or "")) for row in rows], DOCUMENT_SCHEMA
    )
    with_conflicting_columns(documents_df).coalesce(2).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark_df = create_lookup_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    clean_rows = [
        (n, random_text(n, 80, LANGUAGES[lang]), lang)
        for n, lang in enumerate([*LANGUAGES] * 30)
    ]
    unique_texts = [random_text(f"fresh{n}", 80, LANGUAGES["aa"]) for n in range(3)]
    edge_case_rows = [
        (100, None, "aa"),
        (101, "12 345 !!", None),
        (102, "совсем другой язык " * 20, None),
        (103, clean_rows[0][1], "aa"),
        (104, clean_rows[1][1] + " berch", None),
        (105, f"{unique_texts[0]} {BENCHMARK_ITEM.upper()}", "aa"),
        (106, f"{unique_texts[1]} {EMAIL_ADDRESS}", "aa"),
        (107, random_text("long", 60_000, LANGUAGES["bb"]), "bb"),
        (None, unique_texts[2], "aa"),
    ]
    return write_folder(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*clean_rows, clean_rows[5], *edge_case_rows],
    )


@pytest.fixture(scope="module")
def cleaned(spark, folder) -> list[list]:
    """Return the input rows, followed by the output rows of each stage except the last."""
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, stage_dfs[-1], folder).write.parquet(f"{folder}/{name}")
        stage_dfs.append(spark.read.parquet(f"{folder}/{name}"))
        assert stage_dfs[-1].schema == stage_dfs[0].schema
    return [df.collect() for df in stage_dfs]


def test_each_stage_affects_only_expected_rows(cleaned):
    affected_ids = [
        {row.doc_id for row in set(before) - set(after)}
        for before, after in zip(cleaned, cleaned[1:])
    ]
    assert affected_ids == [{100, 101, 102}, {103, 104}, {105}, {106}]
    assert [len(rows) for rows in cleaned] == [70, 67, 65, 64, 64]
    (masked,) = set(cleaned[4]) - set(cleaned[3])
    assert masked.text.endswith(" [EMAIL]") and masked.n_chars == len(masked.text)


def test_run_packs_cleaned_documents(spark, folder, cleaned):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file("word_bpe_49k.json"))
    encoded_docs = [
        (row.doc_id, [*tokenizer.encode(row.text).ids, 2]) for row in cleaned[-1]
    ]
    sequences = corpus_pipeline.run(spark, folder).collect()
    assert sum(sequence.length for sequence in sequences) == sum(
        len(token_ids) for _, token_ids in encoded_docs
    )
    for sequence in sequences:
        expected = dict(encoded_docs)[sequence.doc_id][
            sequence.start : sequence.start + sequence.length
        ]
        assert np.frombuffer(sequence.token_ids, "<u4").tolist() == expected


def test_masks_disclosing_name_regardless_of_distance_from_email(spark, tmp_path):
    # The name and the messages are synthetic.
    gaps = [""] * 9 + ["and so on " * 150]
    texts = [f"n{n} Qwyx {gap}{EMAIL_ADDRESS}" for n, gap in enumerate(gaps)]
    background_texts = ["and so on kalo mail example"] * 90
    df = make_documents_df(spark, enumerate(texts + background_texts))
    rows = corpus_pipeline.mask_personal_data(spark, df, str(tmp_path)).collect()
    assert [row.text for row in sorted(rows)] == [
        *(f"n{n} [REMOVED] {gap}[EMAIL]" for n, gap in enumerate(gaps)),
        *background_texts,
    ]


def test_rejects_corpus_without_language_labels(spark, tmp_path):
    with pytest.raises(RequestError, match="all would be dropped"):
        corpus_pipeline.run(
            spark, write_folder(spark, tmp_path, [(1, "kalo mita", None)])
        )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [])).collect() == []
