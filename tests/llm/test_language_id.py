import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from bureaumill.llm.language_id import fit_language_model, identify_language
from bureaumill.llm.queries import document_languages
from bureaumill.llm.subword_classifier import (
    BUCKET_BITS,
    SubwordClassifier,
    apply_sgd_step,
)
from bureaumill.operators.frames import create_lookup_df
from tests.llm.corpus import (
    make_documents_df,
    get_physical_plan,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

# Synthetic languages. They share syllables, so a single word may belong to several.
LANGUAGES = {
    "aa": "ka lo mi ta ne su",
    "bb": "ka lo mi ber zü ch",
    "cc": "ka lo ta ne ñi qué",
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (random_text(n, 60, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for n in range(300)
    ]
    edge_cases = [
        (None, "aa"),
        ("", "bb"),
        ("123", "dd"),
        ("text", None),
        *[rows[0]] * 500,
    ]
    return create_lookup_df(spark, rows + edge_cases, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(with_conflicting_columns(labelled))


def predict_languages(spark, model, texts):
    documents_df = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    return identify_language(documents_df, model).orderBy("doc_id").collect()


def test_scores_of_short_texts_are_calibrated(spark, model):
    cases = [
        (random_text(f"{n}", 1, LANGUAGES[lang]), lang)
        for n, lang in enumerate([*LANGUAGES] * 600)
    ]
    rows = predict_languages(spark, model, [text for text, _ in cases])
    is_correct = np.array(
        [row.lang_pred == lang for row, (_, lang) in zip(rows, cases)]
    )
    is_rejected = np.array([row.rejected for row in rows])
    assert np.mean([row.score for row in rows]) == pytest.approx(
        is_correct.mean(), abs=0.05
    )
    assert is_correct[is_rejected].mean() < 0.6 < is_correct[~is_rejected].mean()


def test_prediction_does_not_truncate_long_texts(spark, model):
    text = (
        random_text(0, 20_000, LANGUAGES["aa"])
        + " "
        + random_text(0, 400_000, LANGUAGES["bb"])
    )
    (row,) = predict_languages(spark, model, [text])
    assert (row.lang_pred, row.rejected, row.draw) == ("bb", False, "own")


def test_prediction_ignores_case_and_punctuation(spark, model):
    text = random_text(-1, 30, LANGUAGES["cc"])
    original, modified = predict_languages(
        spark, model, [text, text.upper().replace(" ", "!! | ")]
    )
    assert (original.lang_pred, original.score) == ("cc", pytest.approx(modified.score))


def test_texts_without_letters_are_undetermined(spark, model):
    rows = predict_languages(spark, model, [None, "", " \n", "12 + 3 = 15!", "😀"])
    assert {(row.lang_pred, row.score, row.rejected) for row in rows} == {
        ("und", 0, True)
    }


def test_unknown_scripts_get_known_label_but_are_rejected(spark, model):
    for row in predict_languages(
        spark, model, ["это совсем другой язык " * 50, "これは別の言語です"]
    ):
        assert row.lang_pred in LANGUAGES and row.rejected


@pytest.mark.parametrize("left_out", ["de", "en", "es", "fr"])
def test_unknown_language_in_same_script_is_rejected(
    spark, small_dir, large_dir, left_out
):
    train_df = spark.read.parquet(f"{small_dir}/documents.parquet").filter(
        f"lang <> '{left_out}'"
    )
    predictions_df = identify_language(
        spark.read.parquet(f"{large_dir}/documents.parquet"),
        fit_language_model(train_df),
    )
    rejection_rates = dict(
        predictions_df.selectExpr("lang", "int(rejected)")
        .groupBy("lang")
        .avg()
        .collect()
    )
    assert rejection_rates.pop(left_out) >= 0.9 and max(rejection_rates.values()) < 0.02


def test_training_includes_end_of_long_texts(spark):
    rows = [("kalo " * 100_000 + "züber " * 50_000, "aa"), ("kalo mita " * 100, "bb")]
    (row,) = predict_languages(
        spark,
        fit_language_model(create_lookup_df(spark, rows, LABELLED_SCHEMA)),
        ["züber"],
    )
    assert (row.lang_pred, row.rejected) == ("aa", False)


def test_scores_match_reference_forward_pass(model):
    def compute_probabilities(text: str) -> np.ndarray:
        padded_words = [
            f" {word} ".encode() for word in re.findall(r"[^\W\d_]+", text.lower())
        ]
        ngrams = [
            word[start : start + size]
            for word in padded_words
            for size in range(1, 5)
            for start in range(len(word) - size + 1)
        ]
        hashes = [
            int.from_bytes(ngram) * 0x9E3779B1 % 2**32
            for ngram in ngrams
            if ngram != b" "
        ]
        logits = model.buckets[np.array(hashes) >> (32 - BUCKET_BITS), :3].mean(
            axis=0, dtype=float
        )
        weights = np.exp(
            logits * model.scale * (len(hashes) / 100) ** model.length_power
        )
        return weights / weights.sum()

    texts = [
        random_text(n, n, syllables) + ", É 7"
        for syllables in LANGUAGES.values()
        for n in range(1, 9)
    ]
    predicted_classes, scores, _ = model.classify(pa.array(texts))
    expected = np.array([compute_probabilities(text) for text in texts])
    assert predicted_classes.tolist() == expected.argmax(axis=1).tolist()
    assert scores == pytest.approx(
        np.interp(expected.max(axis=1), *model.reliability), rel=1e-4
    )


def test_sgd_step_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    layers = [rng.normal(size=(4, 3)), rng.normal(size=(3, 2))]
    buckets = np.array([0, 2])
    bucket_weights = np.array([0.25, 0.75])
    updated_layers = [layer.copy() for layer in layers]
    apply_sgd_step(*updated_layers, buckets, bucket_weights, target=1, rate=1)

    def compute_loss() -> float:
        logits = bucket_weights @ layers[0][buckets] @ layers[1]
        return np.logaddexp(*logits) - logits[1]

    for layer, updated_layer in zip(layers, updated_layers):
        for index in np.ndindex(layer.shape):
            base_loss, value = compute_loss(), layer[index]
            layer[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                value - updated_layer[index], abs=1e-5
            )
            layer[index] = value


def test_tie_resolves_to_first_language(spark):
    uniform_model = SubwordClassifier(
        ["aa", "bb"], np.ones((1 << BUCKET_BITS, 4), np.float32)
    )
    (row,) = predict_languages(spark, uniform_model, ["kalo"])
    assert (row.lang_pred, row.score, row.rejected) == ("aa", 0.5, False)


def test_model_is_independent_of_partitioning(labelled, model):
    assert (fit_language_model(labelled.repartition(5)).buckets == model.buckets).all()


def test_fits_on_single_labelled_row(spark):
    model = fit_language_model(
        create_lookup_df(spark, [("kalo mita", "aa")], LABELLED_SCHEMA)
    )
    (row,) = predict_languages(spark, model, ["kalo mita"])
    assert (row.lang_pred, row.rejected) == ("aa", False)


def test_model_without_training_data_predicts_undetermined(spark):
    model = fit_language_model(create_lookup_df(spark, [], LABELLED_SCHEMA))
    assert [row.lang_pred for row in predict_languages(spark, model, ["kalo"])] == [
        "und"
    ]
    assert predict_languages(spark, model, []) == []


def test_query_is_accurate_on_held_out_documents(spark, small_dir):
    result_df = document_languages(spark, small_dir)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(small_dir, "documents")
    }
    held_out = {
        row.doc_id: row.lang_pred for row in result_df.collect() if row.held_out
    }
    assert set(held_out) == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert (
        np.mean([true_labels[doc_id] == lang for doc_id, lang in held_out.items()])
        > 0.98
    )
