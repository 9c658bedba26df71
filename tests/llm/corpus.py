"""Helpers for building small test corpora. All words, names and numbers are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bureaumill.operators.frames import create_lookup_df
from bureaumill.sql_statements import get_statement

# Column names that could collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "version",
    "row",
    "fields",
    "finding",
    "start",
    "rank",
    "count",
    "shard",
    "draw",
    "spans",
    "score",
    "rejected",
    "bucket",
    "key",
    "part",
    "n_tokens",
    "removed_spans",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "?! 123",
    "  Ünï cödé é ́ΣΑΣ 😀\x0b漢字\x1c end ",
    "it's <|endoftext|> \x00 'll",
]


def make_documents_df(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return create_lookup_df(spark, rows, "doc_id long, text string").coalesce(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def random_words(seed, num_words: int, vocabulary: int = 10**9) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def random_text(seed, num_words: int, syllables: str) -> str:
    """Generate text in a synthetic language built from the given space-separated syllables."""
    rng = random.Random(seed)
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named query's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings", "labels"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(get_statement(name)).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
