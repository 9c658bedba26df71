"""Language identification with a model trained on the corpus's own labels."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bureaumill.llm.frames import expand_struct
from bureaumill.llm.memory import limit_arrow_batch_size, with_memory_release
from bureaumill.llm.subword_classifier import SubwordClassifier, train
from bureaumill.llm.words import text_chunks

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PREDICTION_SCHEMA = pa.schema(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)
# Excerpt lengths in words. Training on excerpts as well as full texts helps with short inputs.
_EXCERPT_WORDS = (1, 2, 4, 8, 16)
_CALIBRATION_STRIDE = 5


def fit_language_model(
    labelled_df: DataFrame, sample_rows: int = 4000, seed: int = 0
) -> SubwordClassifier | None:
    """Train and calibrate a language classifier on the ``text`` and ``lang`` columns.

    Sampling is independent of partitioning. The sample contains at most ``sample_rows`` distinct,
    untruncated texts, with the same cap for each language. Every fifth text per language is held
    out for calibration. Returns None if no labelled row contains a letter.
    """
    sample = _sample(labelled_df, sample_rows, seed).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("rank", "ascending")])
    if not sample.num_rows:
        return None

    labels = sorted(set(sample["lang"].to_pylist()))
    rng = np.random.default_rng(seed)
    holdout_mask = sample["rank"].to_numpy() % _CALIBRATION_STRIDE == 0
    model = train(
        *_build_examples(sample.filter(~holdout_mask), labels, rng), labels, rng
    )
    calibration_set = sample.filter(holdout_mask) if holdout_mask.any() else sample
    return model.calibrated(*_build_examples(calibration_set, labels, rng))


def identify_language(
    documents: DataFrame, model: SubwordClassifier | None, min_score: float = 0.5
) -> DataFrame:
    """Classify each full text, adding ``lang_pred``, ``score`` and ``rejected`` columns.

    ``score`` is the calibrated probability of the predicted language. A text is rejected if it
    scores below ``min_score`` or is out of distribution. Null texts, texts without letters, and all
    texts when ``model`` is None are labelled ``und`` with score 0 and rejected. Ties are broken
    alphabetically by language.

    Predictions depend only on the text, so duplicate rows get identical results. Empty input gives
    empty output. Task memory scales with the longest text, and no shuffle is required.
    """
    limit_arrow_batch_size(documents.sparkSession)

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = text_chunks(batches)
        return with_memory_release(
            _predict_languages(texts.fill_null(""), model, min_score)
            for texts in chunks
        )

    predict_udf = F.arrow_udf(
        predict_batches, from_arrow_schema(_PREDICTION_SCHEMA)
    ).asNondeterministic()
    return expand_struct(documents, predict_udf(F.col("text").cast("string")))


def _sample(labelled_df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Draw a sample stratified by language. Selection shuffles only the text hashes."""
    rows_per_lang = max(
        max_rows // max(labelled_df.select("lang").dropna().distinct().count(), 1), 1
    )
    texts = (
        labelled_df.select(F.col("text").cast("string"), F.col("lang").cast("string"))
        .where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
        .withColumn("draw", F.xxhash64(F.lit(seed), "text"))
    )
    sampled_hashes = (
        texts.groupBy("lang", F.pmod("draw", F.lit(rows_per_lang)).alias("slot"))
        .agg(F.min("draw").alias("draw"))
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("slot"))
        )
        .orderBy("rank", "lang")
        .limit(max_rows)
    )
    sampled_texts = texts.join(F.broadcast(sampled_hashes), ["lang", "draw"])
    return sampled_texts.select("lang", "rank", "text").distinct()


def _build_examples(
    sample: pa.Table, labels: list[str], rng: np.random.Generator
) -> tuple[pa.Array, np.ndarray]:
    examples, targets = [], []
    for text, lang in zip(sample["text"].to_pylist(), sample["lang"].to_pylist()):
        words = [
            word
            for word in text.split()
            if word.isalpha() or any(map(str.isalpha, word))
        ]
        examples.append(text)
        for size in _EXCERPT_WORDS:
            start = rng.integers(max(len(words) - size, 0) + 1)
            examples.append(" ".join(words[start : start + size]))
        targets += [labels.index(lang)] * (len(_EXCERPT_WORDS) + 1)
    return pa.array(examples, pa.large_string()), np.array(targets)


def _predict_languages(
    texts: pa.Array, model: SubwordClassifier | None, min_score: float
) -> pa.Array:
    undetermined = pa.scalar((UNDETERMINED, 0.0, True), pa.struct(_PREDICTION_SCHEMA))
    if model is None:
        return pa.repeat(undetermined, len(texts))
    label_indices, scores, out_of_distribution = model.classify(texts)
    rejected = (scores < min_score) | out_of_distribution
    predictions = pa.record_batch(
        [pa.array(model.labels).take(label_indices), scores, rejected],
        _PREDICTION_SCHEMA,
    )
    has_letter = pc.match_substring_regex(texts, _LETTER)
    return pc.if_else(has_letter, predictions.to_struct_array(), undetermined)
