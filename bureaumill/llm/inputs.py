"""Readers for corpus tables and tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from bureaumill.errors import RequestError
from bureaumill.sources.inputs import input_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations`` from ``data_dir``."""
    return spark.read.parquet(input_path(data_dir, name))


def read_tokenizer_file(name: str) -> bytes:
    """Read a tokenizer vocabulary file, given its full path or its name in ``TOKENIZER_DIR``.

    The file is read on the driver, and its contents are shipped to the executors with the tasks.
    """
    path = Path(os.environ.get("TOKENIZER_DIR", ""), name)
    if not path.is_file():
        raise RequestError(
            f"no tokenizer file at {path}; give a full path or set TOKENIZER_DIR"
        )
    return path.read_bytes()
