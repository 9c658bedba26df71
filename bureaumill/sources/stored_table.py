"""A partitioned Parquet table with atomic, manifest-based commits.

::

    <table>/data/write_id=<random>/file_month=2024-02/part-*.parquet
    <table>/manifest/<number>.json
    <table>/folds/<number of entries>.json

Each write goes to a new directory and is committed by a small manifest entry that lists the
directories it adds and replaces. Uncommitted data is invisible, so retrying a failed job cannot
duplicate rows, and a table can be rewritten from its own data while staying fully readable.

Concurrent writers use optimistic concurrency control. Entries are numbered, so each is validated
against all earlier ones and rejected if another job has changed the data it was derived from.

Nothing is deleted: :meth:`StoredTable.unused_folders` lists what a retention policy may remove.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bureaumill.errors import ConflictError
from bureaumill.sources.buckets import BucketSpec
from bureaumill.sources.files import Folder, TempFolder
from bureaumill.sources.journal import Journal, numbered

_log = logging.getLogger(__name__)

DATA = "data"
MANIFEST = "manifest"
COMPACTIONS = "folds"

MANIFEST_SCHEMA = (
    "step struct<run_id: string, months: array<string>, attempt: int>, "
    "added array<string>, replaced array<string>"
)


@dataclass(frozen=True)
class Step:
    """A unit of work: one run's write to one table for a set of months.

    A step is committed at most once per table, by the first attempt to succeed. The ``settled``
    months are complete after the commit, so older runs must not append to them.
    """

    run_id: str
    months: list[str] = field(default_factory=list)
    attempt: int = 1
    settled: list[str] = field(default_factory=list)

    @classmethod
    def unique(cls, prefix: str) -> "Step":
        """Create a step with a unique run ID, for work that is safe to repeat."""
        return cls(f"{prefix}-{uuid.uuid4().hex}")

    @property
    def key(self) -> str:
        """The idempotency key shared by all attempts at this step."""
        return hashlib.sha256(
            json.dumps([self.run_id, self.months]).encode()
        ).hexdigest()[:32]


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of the table version and the directories of some or all partitions."""

    partitions: Collection[str] | None
    folders: list[str]
    version: int

    def folders_of(self, partitions: Collection[str]) -> list[str]:
        """Return the directories of the given partitions."""
        return [folder for folder in self.folders if partition_of(folder) in partitions]


@dataclass(frozen=True)
class Entry:
    """A manifest entry: a completed step and the partition directories it added and replaced.

    The table version is the highest ``version`` of any entry. An entry is rejected if its version
    is lower, its ``basis`` snapshot is stale, or it replaces a directory that is no longer active.
    """

    step: Step
    added: list[str]
    replaced: list[str]
    version: int | None = None
    basis: Snapshot | None = field(default=None, compare=False)

    def to_dict(self) -> dict:
        """Serialize the entry, omitting ``basis``, which is only needed until the commit."""
        return {name: value for name, value in asdict(self).items() if name != "basis"}

    @classmethod
    def from_dict(cls, record: dict) -> "Entry":
        """Deserialize an entry from a manifest record."""
        return cls(**record | {"step": Step(**record["step"])})


class _ManifestHistory(NamedTuple):
    """Manifest file names, a map from step key to file name, and the entries still in effect."""

    names: list[str]
    steps: dict[str, str]
    entries: list[Entry]

    @property
    def version(self) -> int:
        return max((entry.version or 0 for entry in self.entries), default=0)

    def folders(
        self, partitions: Collection[str] | None = None, run_id: str | None = None
    ) -> list[str]:
        replaced = {folder for entry in self.entries for folder in entry.replaced}
        selected = None if partitions is None else set(partitions)
        return sorted(
            folder
            for entry in self.entries
            if run_id in (None, entry.step.run_id)
            for folder in entry.added
            if folder not in replaced
            and (selected is None or partition_of(folder) in selected)
        )


class StoredTable:
    """A table at ``path`` with a declared schema and a single string partition column.

    Columns added to the schema are null in older rows. ``on_change`` is called after each commit
    by this instance, and ``before_change`` can abort a commit by raising. ``compression`` applies
    to new files and defaults to the session's codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str = "file_month",
        on_change: Callable[[], None] | None = None,
        buckets: BucketSpec | None = None,
        before_change: Callable[[], None] | None = None,
        compression: str | None = None,
    ):
        self._before_change = before_change
        self._on_change = on_change
        self.spark = spark
        self.partition_by = partition_by
        self.buckets = buckets
        self.compression = compression
        self.schema = StructType(
            [*schema.fields, StructField(partition_by, StringType())]
        )
        self._root = Folder(spark, path)
        self._manifest = Journal(spark, f"{self.path}/{MANIFEST}")
        self._known: _ManifestHistory | None = None

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self._root.path

    @property
    def data_uri(self) -> str:
        """The fully qualified URI of the table's data directory."""
        return f"{self._root.uri()}/{DATA}"

    def entries(self) -> list[Entry]:
        """Return the manifest entries. Obsolete ones may have been dropped by :meth:`fold`."""
        return self._history().entries

    def fold(self) -> None:
        """Compact the manifest into one file, so that opening the table replays only later entries.

        Retains only entries that have active data, months or the table version. Safe to run
        alongside concurrent writers.
        """
        history = self._history()
        file_name = f"{COMPACTIONS}/{numbered(len(history.names))}"
        if not history.names or self._root.exists(file_name):
            return
        active = set(history.folders())
        max_version_entry = max(history.entries, key=lambda entry: entry.version or 0)
        retained = [
            replace(entry, added=added, replaced=[]).to_dict()
            for entry in history.entries
            if (added := sorted(active.intersection(entry.added)))
            or entry.step.months
            or entry.step.settled
            or entry is max_version_entry
        ]
        self._root.create_text(
            file_name, json.dumps({"steps": history.steps, "entries": retained})
        )
        self._known = None

    def is_started(self) -> bool:
        """Return whether any step has been committed, even an empty one."""
        return bool(self._manifest.names())

    def entry(self, step: Step) -> Entry | None:
        """Return the step's manifest entry, or None if it has not been committed."""
        file_name = self._history().steps.get(step.key)
        return file_name and Entry.from_dict(*self._manifest.read([file_name]))

    def is_finished(self, step: Step) -> bool:
        """Return whether the step has been committed."""
        return step.key in self._history().steps

    def folders(
        self, partitions: Collection[str] | None = None, run_id: str | None = None
    ) -> list[str]:
        """Return the active data directories, optionally filtered by partition or run."""
        return self._history().folders(partitions, run_id)

    def snapshot(self, partitions: Collection[str] | None = None) -> Snapshot:
        """Capture the current state, so that a write based on it can detect conflicts."""
        history = self._history()
        return Snapshot(partitions, history.folders(partitions), history.version)

    def partitions(self) -> list[str]:
        """Return the non-empty partitions."""
        return sorted({partition_of(folder) for folder in self.folders()})

    def read(
        self, partitions: Collection[str] | None = None, run_id: str | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by partition or run."""
        return self.read_folders(self.folders(partitions, run_id))

    def still_has(self, folders: Collection[str]) -> bool:
        """Return whether all the given directories, active or replaced, still exist."""
        return all(self._root.exists(f"{DATA}/{folder}") for folder in folders)

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the rows in the given data directories."""
        if not folders:
            nulls = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in self.schema
            )
            return self.spark.range(0).select(*nulls).limit(0)
        base_path = f"{self.path}/{DATA}"
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).drop(
            "write_id"
        )

    def append(self, df: DataFrame, step: Step) -> None:
        """Append rows and commit the step."""
        self.replace([], df, step)

    def replace(self, folders: Collection[str], df: DataFrame, step: Step) -> None:
        """Replace the rows in the given directories with ``df``. A partition may end up empty."""
        self.record(self.prepare(df, step, folders))

    def rewrite(self, basis: Snapshot, df: DataFrame, step: Step) -> None:
        """Replace a snapshot's rows with ``df``, failing if its partitions have since changed."""
        self.record(self.prepare(df, step, basis.folders, basis))

    def prepare(
        self,
        df: DataFrame,
        step: Step,
        replaced_folders: Collection[str] = (),
        basis: Snapshot | None = None,
    ) -> Entry:
        """Write a step's rows and return the entry to commit with :meth:`record`."""
        return Entry(step, self.write(df), list(replaced_folders), basis=basis)

    def write(self, df: DataFrame) -> list[str]:
        """Write rows without committing them, and return their partition directories."""
        if df.dtypes != self._column_types():
            raise TypeError(
                f"{self.path} is declared as {self._column_types()}, not {df.dtypes}"
            )
        # The "w" prefix prevents Spark from inferring a numeric type for an all-digit write ID.
        folder = TempFolder(self.spark, f"{self.path}/{DATA}", "write_id=w")
        if self.buckets:
            self.buckets.write(df, self.partition_by, folder.uri(), self.compression)
        else:
            writer = df.write.partitionBy(self.partition_by)
            writer.parquet(folder.path, compression=self.compression)
        partitions = folder.list()
        if not partitions:
            folder.discard()
        return [f"{folder.name}/{partition}" for partition in partitions]

    def record(self, entry: Entry) -> None:
        """Commit an entry to the manifest, atomically making its rows visible."""
        while True:
            history = self._history()
            self._refuse_conflicts(entry, history)
            if self._before_change:
                self._before_change()
            if self._manifest.add_after(history.names, entry.to_dict()):
                break
        _log.info("run %s finished %s", entry.step.run_id, self.path)
        if self._on_change:
            self._on_change()

    def unused_folders(self) -> list[str]:
        """Return the paths of replaced data and uncommitted writes, including in-progress ones."""
        active = set(self.folders())
        unused = []
        for write_dir in self._root.list(DATA):
            folders = {
                f"{write_dir}/{name}" for name in self._root.list(f"{DATA}/{write_dir}")
            }
            unused += sorted(folders - active) if folders & active else [write_dir]
        return [f"{self.path}/{DATA}/{folder}" for folder in unused]

    def _refuse_conflicts(self, entry: Entry, history: _ManifestHistory) -> None:
        if entry.step.key in history.steps:
            raise FileExistsError(
                f"{self.path} has already finished run {entry.step.run_id}"
            )
        conflicts = set(entry.replaced) - set(history.folders())
        if entry.basis:
            conflicts |= set(entry.basis.folders) ^ set(
                history.folders(entry.basis.partitions)
            )
        if conflicts:
            partition = partition_of(min(conflicts))
            raise ConflictError(
                f"another job has changed {partition} of {self.path}; run it again"
            )
        if entry.version is not None and entry.version < history.version:
            raise ConflictError(
                f"{self.path} has had newer corrections meanwhile; run it again"
            )

    def _history(self) -> _ManifestHistory:
        """Return the cached history (initially the last compaction), updated with new entries."""
        history = self._known or self._last_fold()
        file_names = self._manifest.names()
        if len(file_names) > len(history.names):
            new_files = sorted(set(file_names) - set(history.names))
            entries = [
                Entry.from_dict(record) for record in self._manifest.read(new_files)
            ]
            steps = {entry.step.key: name for entry, name in zip(entries, new_files)}
            history = _ManifestHistory(
                file_names, history.steps | steps, history.entries + entries
            )
        self._known = history
        return history

    def _last_fold(self) -> _ManifestHistory:
        if not (compaction_files := self._root.list(COMPACTIONS)):
            return _ManifestHistory([], {}, [])
        compaction = json.loads(
            self._root.read_text(f"{COMPACTIONS}/{compaction_files[-1]}")
        )
        entries = [Entry.from_dict(record) for record in compaction["entries"]]
        return _ManifestHistory(
            sorted(compaction["steps"].values()), compaction["steps"], entries
        )

    def _column_types(self) -> list[tuple[str, str]]:
        return [(column.name, column.dataType.simpleString()) for column in self.schema]


def partition_of(folder: str) -> str:
    """Extract the partition value from a data directory's path."""
    return folder.rpartition("=")[2]
