"""Queries that run each corpus operator on the full tables in a data directory.

Large outputs, such as token ids and cleaned texts, are reported as checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaumill.llm.bpe import encode_texts, read_ranks
from bureaumill.llm.chat import build_speaker_examples
from bureaumill.llm.decontamination import find_contamination
from bureaumill.llm.filter_audit import audit_filter_orders, evaluate_filters
from bureaumill.llm.hard_negatives import mine_hard_negatives
from bureaumill.llm.identifiers import IDENTIFIER_TYPES
from bureaumill.llm.inputs import read_corpus_table
from bureaumill.llm.language_id import fit_language_model, identify_language
from bureaumill.llm.near_dedup import find_near_duplicate_groups
from bureaumill.llm.neighbours import find_nearest_neighbours
from bureaumill.llm.packing import pack_documents
from bureaumill.llm.sanitisation import sanitise
from bureaumill.llm.sharding import shuffle_into_shards
from bureaumill.llm.substring_dedup import remove_repeated_passages
from bureaumill.llm.token_counts import count_tokens, read_pieces


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into power-of-two chunks. Each fills a sequence, so its offset is 0."""
    return pack_documents(_read_documents(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "bucket",
        "batch",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after shuffling into eight evenly sized shards."""
    sharded = shuffle_into_shards(
        _read_documents(spark, data_dir).select("doc_id", "text"), shards=8
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after removing passages found in earlier documents."""
    # Skip single spaces: they are by far the most common whitespace and need no replacement.
    normalised_text = F.regexp_replace(
        F.coalesce("kept_text", F.lit("")), r"[\t-\r]\s*| \s+", " "
    )
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalised_text), 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    documents = _read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    model = fit_language_model(documents.filter(~F.col("held_out")))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's direct identifiers and the terms that could disclose them."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialise_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_TYPES
        ),
        F.sha2(serialise_spans(filter_spans_by_kind(*IDENTIFIER_TYPES)), 256).alias(
            "base_sha256"
        ),
        serialise_spans(F.col("spans")).alias("spans"),
        F.sha2(F.coalesce("sanitised_text", F.lit("")), 256).alias("sanitised_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate group of each document."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir)).drop("version")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0)
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unigram token count of every document."""
    token_counts = count_tokens(_read_documents(spark, data_dir), read_pieces())
    return token_counts.select("doc_id", "n_pretokens", "n_tokens", "log_prob")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tokens and masks for every conversation from each participant's perspective."""
    return build_speaker_examples(read_corpus_table(spark, data_dir, "conversations"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every id divisible by 50, mine three hard negatives for each of five positives."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(embeddings, embeddings.filter(F.col("vec_id") % 50 == 0))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and checksum the token ids and decoded bytes."""
    return encode_texts(
        _read_documents(spark, data_dir), read_ranks(), and_decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what five quality filters remove in each of their 120 orderings."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return audit_filter_orders(
        evaluate_filters(_read_documents(spark, data_dir)), labels
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
