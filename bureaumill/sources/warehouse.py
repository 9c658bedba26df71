"""The warehouse directory that load jobs write to."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bureaumill.concurrency import run_in_parallel
from bureaumill.errors import ConflictError, RequestError
from bureaumill.layouts.profiles import DORMANT, HEADER, Profile
from bureaumill.layouts.typed import DORMANT_TABLE_NAMES
from bureaumill.sources.buckets import BucketSpec
from bureaumill.sources.files import Folder
from bureaumill.sources.named_tables import NamedTable, TableNaming
from bureaumill.sources.settings import SettingsStore
from bureaumill.sources.stored_table import MANIFEST, StoredTable

_log = logging.getLogger(__name__)


class Warehouse:
    """A profile's tables under a target directory, each stored at ``<target>/<profile>_<table>``.

    These settings are persisted in the target and apply automatically to all later jobs:

    - the profile's user-supplied layouts, and its ``split`` and ``year_first`` options;
    - a ``database``, where each table is registered as ``<profile>_<table>`` and kept in sync;
    - the number of ``buckets`` (by report id and date), which must be set before the first write.

    Catalog entries are refreshed on initialization, in case a job stopped before updating them.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        profile: Profile,
        database: str | None = None,
        buckets: int | None = None,
    ):
        require_database(spark, database)
        self.spark = spark
        self.target = target.rstrip("/")
        self._settings = SettingsStore(spark, target, profile.name)
        self.profile = self._settings.remember_profile(profile)
        self._tables: dict[str, StoredTable] = {}
        self.buckets = self._settings.buckets()
        if buckets not in (None, self.buckets):
            self._start_buckets(buckets)

        namings = self._namings()
        for naming in set(self._settings.namings()) - set(namings):
            _log.warning(
                "there is no database %s here, so its names stay behind",
                naming.database,
            )
        self._publish(namings)
        if (
            database
            and (naming := TableNaming(database, f"{profile.name}_")) not in namings
        ):
            self._add_naming(naming)

    @property
    def text_compression(self) -> str | None:
        """A higher-ratio codec for raw loads, which stage report text before writing; else None."""
        return "zstd" if self.profile.keyed else None

    def table(self, name: str) -> StoredTable:
        """Return one of the profile's tables, even if it has no rows yet."""
        if name not in self._tables:
            self._tables[name] = StoredTable(
                self.spark,
                f"{self.target}/{self.profile.name}_{name}",
                self.profile.schema(name),
                on_change=lambda: self._update_names(self._namings(), name),
                buckets=self._buckets_of(name),
                before_change=partial(self._refuse_if_outdated, name),
                compression=self.text_compression if name == HEADER else None,
            )
        return self._tables[name]

    def reopened(self, *options: str) -> "Warehouse":
        """Return the warehouse with ``options`` added and any settings saved by other jobs."""
        profile = self._settings.completed(self.profile.extended(options))
        if profile is self.profile and self.buckets == self._settings.buckets():
            return self
        return Warehouse(self.spark, self.target, profile)

    def with_every_loaded_table(self) -> "Warehouse":
        """Like :meth:`reopened`, but include the discontinued tables if any has been loaded."""
        root = Folder(self.spark, self.target)
        prefix = self.profile.name
        excluded_tables = (
            name for name in DORMANT_TABLE_NAMES if name not in self.profile.tables
        )
        if any(root.exists(f"{prefix}_{name}/{MANIFEST}") for name in excluded_tables):
            return self.reopened(DORMANT)
        return self.reopened()

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows, via the catalog if registered so Spark can use bucketing."""
        if namings := self._namings():
            return self.spark.table(namings[0].of(self.profile, name)).drop(
                "file_month"
            )
        return self.table(name).read().drop("file_month")

    def loaded_table_names(self) -> list[str]:
        """Return the names of tables with a completed load, including empty tables."""
        return [
            name for name in self.profile.table_names if self.table(name).is_started()
        ]

    def stored_table_names(self) -> list[str]:
        """Return the names of non-empty tables."""
        return [name for name in self.profile.table_names if self.table(name).folders()]

    def create_views(
        self,
        database: str | None = None,
        prefix: str | None = None,
        numbered: bool = False,
    ) -> None:
        """Expose the tables to SQL, including ``file_month`` for partition pruning.

        With a ``database``, catalog entries are kept in sync with later writes. Otherwise, these
        are temporary views of the current snapshot. Names are ``<profile>_<table>`` unless a
        ``prefix`` is given; ``numbered`` produces names like ``<prefix>segment_1_2_3_address``.
        """
        require_database(self.spark, database)
        prefix = f"{self.profile.name}_" if prefix is None else prefix
        if database:
            self._add_naming(TableNaming(database, prefix, numbered, with_month=True))
            return
        for name in self.profile.table_names:
            base_name = self.profile.numbered_name(name) if numbered else name
            self.table(name).read().createOrReplaceTempView(f"{prefix}{base_name}")

    def _refuse_if_outdated(self, name: str) -> None:
        """Raise if settings have changed, as rewriting with a stale schema would drop columns."""
        latest = self._settings.completed(self.profile)
        changed = {
            layout.table
            for layout in latest.layouts
            if layout not in self.profile.layouts
        }
        buckets_changed = self.buckets != self._settings.buckets()
        if name in changed or latest.options != self.profile.options or buckets_changed:
            raise ConflictError(
                f"another job has given {name} new layouts, options or buckets; run this one again"
            )

    def _start_buckets(self, num_buckets: int) -> None:
        if num_buckets < 1 or (self.buckets is None and self.stored_table_names()):
            raise RequestError(
                "buckets must be positive, and be given before any row is stored"
            )
        self._settings.remember_buckets(num_buckets)
        self.buckets, self._tables = num_buckets, {}

    def _buckets_of(self, name: str) -> BucketSpec | None:
        if not self.buckets:
            return None
        id_column = "bus_ptnr" if name in self.profile.tables else "id"
        databases = [naming.database for naming in self._namings()]
        database = databases[0] if databases else self.spark.catalog.currentDatabase()
        return BucketSpec(self.buckets, (id_column, "file_date"), database)

    def _namings(self) -> list[TableNaming]:
        """Return naming schemes whose database exists in this session; the last duplicate wins."""
        latest = {
            (n.database, n.prefix, n.numbered): n for n in self._settings.namings()
        }
        return [
            n for n in latest.values() if self.spark.catalog.databaseExists(n.database)
        ]

    def _add_naming(self, naming: TableNaming) -> None:
        table_names = self.profile.table_names
        run_in_parallel(
            self.spark, lambda name: self._named(naming, name).declare(), table_names
        )
        self._settings.remember_naming(naming)
        self._publish(self._namings())

    def _publish(self, namings: list[TableNaming]) -> None:
        if namings:
            run_in_parallel(
                self.spark,
                partial(self._update_names, namings),
                self.profile.table_names,
            )

    def _update_names(self, namings: list[TableNaming], name: str) -> None:
        for naming in namings:
            self._named(naming, name).update()

    def _named(self, naming: TableNaming, name: str) -> NamedTable:
        return NamedTable(
            self.table(name), naming.of(self.profile, name), naming.with_month
        )


def require_database(spark: SparkSession, database: str | None) -> None:
    """Raise ``RequestError`` if a database is specified but doesn't exist."""
    if database and not spark.catalog.databaseExists(database):
        raise RequestError(f"there is no database {database!r}")
