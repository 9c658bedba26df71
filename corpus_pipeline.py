"""Pipeline that turns raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
but the last preserve their input columns, regardless of column names; the last uses only the id and
text. Every stage processes texts of any length without truncation and returns no rows for empty
input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaumill.errors import RequestError
from bureaumill.llm.decontamination import drop_contaminated
from bureaumill.llm.inputs import read_corpus_table
from bureaumill.llm.language_id import fit_language_model, identify_language
from bureaumill.llm.near_dedup import drop_near_duplicates
from bureaumill.llm.packing import pack_documents
from bureaumill.llm.sanitisation import sanitise
from bureaumill.sources.scratch import scratch_space


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the input's ``lang`` labels and drop the documents it rejects.

    Null texts and texts with no letters are always dropped, and duplicate rows get the same result.
    A text tied between languages is filtered on its score like any other. Raises ``RequestError``
    if the input is non-empty but no row has both a label and at least one letter.
    """
    model = fit_language_model(docs)
    if model is None and not docs.isEmpty():
        raise RequestError(
            "no document has both a lang and a letter, so all would be dropped"
        )
    predictions = identify_language(_with_row_struct(docs), model)
    return predictions.filter(~F.col("rejected")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows with a null id or no words aren't clustered and are always kept. All rows with a retained
    id are kept, including duplicates.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or all of a shorter item.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and terms that reveal them, updating ``n_chars`` for changed texts.

    No rows are dropped, null texts remain null, and duplicate rows are masked identically.
    """
    has_pii = F.size("spans") > 0
    masked_row = F.col("row").withField("text", F.col("sanitised_text"))
    if "n_chars" in docs.columns:
        masked_length = F.length("sanitised_text").cast(docs.schema["n_chars"].dataType)
        masked_row = masked_row.withField("n_chars", masked_length)
    row = F.when(has_pii, masked_row).otherwise(F.col("row"))
    return sanitise(_with_row_struct(docs)).select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of token ids.

    A null or empty text yields only the end-of-text token. All rows are packed, even duplicates.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with scratch_space(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.stage(stage(spark, docs, sf_dir))
        # Packing materializes its own output, so it survives cleanup of the intermediate tables.
        return packing_stage(spark, docs, sf_dir)


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select id, text and the full row as a struct, so added columns can't overwrite its fields."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
