"""An append-only log of small records, consistently ordered across concurrent writers."""

import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from bureaumill.sources.files import Folder

# Streams append a record per batch. Above this many uncached files, Spark reads them in parallel.
_DISTRIBUTED_READ_THRESHOLD = 50


class Journal:
    """A directory of immutable, numbered JSON files. Only one writer can claim each number."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._names: list[str] | None = None
        self._records: dict[str, dict] = {}

    def names(self) -> list[str]:
        """Return the file names, refreshing the cached listing only if another writer added one."""
        while self._names is None or self._folder.exists(numbered(len(self._names))):
            self._names = self._folder.list()
        return self._names

    def read(self, file_names: Sequence[str] | None = None) -> list[dict]:
        """Return the records in the given files (default: all), caching each on first read."""
        file_names = self.names() if file_names is None else file_names
        uncached = [name for name in file_names if name not in self._records]
        if len(uncached) > _DISTRIBUTED_READ_THRESHOLD:
            files_df = self._spark.read.text(
                [f"{self._folder.path}/{name}" for name in uncached]
            )
            contents = files_df.select("_metadata.file_name", "value").collect()
        else:
            contents = zip(uncached, map(self._folder.read_text, uncached))
        self._records.update((name, json.loads(text)) for name, text in contents)
        return [self._records[name] for name in file_names]

    def add_after(self, expected_files: Sequence[str], record: dict) -> bool:
        """Append a record if the journal still has only ``expected_files``; True on success."""
        file_name = numbered(len(expected_files))
        try:
            self._folder.create_text(file_name, json.dumps(record))
        except FileExistsError:
            return False
        self._names = [*expected_files, file_name]
        return True

    def add(self, record: dict) -> int:
        """Append a record, retrying on conflict, and return its sequence number."""
        while not self.add_after(file_names := self.names(), record):
            pass
        return len(file_names)


def numbered(sequence_number: int) -> str:
    """Return a zero-padded JSON file name that sorts in numeric order."""
    return f"{sequence_number:012}.json"
