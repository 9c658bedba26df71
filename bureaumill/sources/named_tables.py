"""Publish stored tables to the Spark catalog so that they can be queried by name.

``<name>_parts`` is an external table with the declared schema and bucketing. Each active directory
is registered as a partition, so readers never list or open any other files.

The catalog cannot add and drop partitions in one atomic operation. ``<name>`` is therefore a view
over that table, switched from the old directories to the new ones between the add and the drop.
"""

import hashlib
from collections.abc import Collection
from dataclasses import dataclass

from bureaumill.errors import RequestError
from bureaumill.layouts.profiles import Profile
from bureaumill.sources.stored_table import StoredTable, partition_of

_OWNER_PROPERTY = "bureaumill.owner"
_PUBLISHED_PROPERTY = "bureaumill.shown"


@dataclass(frozen=True)
class TableNaming:
    """Catalog naming convention for a profile's tables, and whether they expose ``file_month``."""

    database: str
    prefix: str
    numbered: bool = False
    with_month: bool = False

    def of(self, profile: Profile, table_name: str) -> str:
        """Return the database-qualified name of a table."""
        base_name = profile.numbered_name(table_name) if self.numbered else table_name
        return f"{self.database}.{self.prefix}{base_name}"


class NamedTable:
    """A stored table's catalog registration under a single name."""

    def __init__(self, table: StoredTable, name: str, with_month: bool = False):
        self._table, self._spark = table, table.spark
        self._view, self._parts = name, f"{name}_parts"
        self._types = {
            column.name: column.dataType.simpleString() for column in table.schema
        }
        self._columns = [
            name for name in self._types if with_month or name != table.partition_by
        ]

    def declare(self) -> dict[str, str]:
        """Create the table if needed and return its properties. Raise if another target owns it."""
        table = self._table
        owner = _digest(self._table.data_uri)
        if not self._spark.catalog.tableExists(self._parts):
            location = table.data_uri.replace("\\", "\\\\").replace("'", "\\'")
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._parts}"
                f" ({self._declarations(self._types)}, write_id string) USING parquet"
                f" PARTITIONED BY (write_id, {table.partition_by})"
                f" {table.buckets.clause if table.buckets else ''}"
                f" LOCATION '{location}' TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{owner}')"
            )
        properties = dict(
            self._spark.sql(f"SHOW TBLPROPERTIES {self._parts}").collect()
        )
        if properties.get(_OWNER_PROPERTY) != owner:
            raise RequestError(
                f"{self._parts} exists, and is not the table of {table.path}"
            )
        return properties

    def update(self) -> None:
        """Sync partitions and schema to the catalog. Writes nothing if it is already up to date."""
        published = self.declare().get(_PUBLISHED_PROPERTY)
        if not self._spark.catalog.tableExists(self._view):
            published = None
        # Jobs may sync concurrently. The last to finish loops until the catalog is up to date.
        while published != self._state(self._table.folders()):
            partition_rows = self._spark.sql(f"SHOW PARTITIONS {self._parts}").collect()
            registered = {folder for (folder,) in partition_rows}
            folders = self._table.folders()
            self._add_new_columns()
            self._alter_partitions("ADD IF NOT EXISTS", set(folders) - registered, " ")
            self._switch_to(folders)
            self._alter_partitions("DROP IF EXISTS", registered - set(folders), ", ")
            published = self._state(folders)
            self._spark.sql(
                f"ALTER TABLE {self._parts} SET TBLPROPERTIES ('{_PUBLISHED_PROPERTY}' = '{published}')"
            )

    def _state(self, folders: list[str]) -> str:
        return _digest(*self._columns, *folders)

    def _declarations(self, column_names: Collection[str]) -> str:
        return ", ".join(f"`{name}` {self._types[name]}" for name in column_names)

    def _add_new_columns(self) -> None:
        self._spark.catalog.refreshTable(self._parts)
        existing = self._spark.table(self._parts).columns
        if missing := [name for name in self._types if name not in existing]:
            self._spark.sql(
                f"ALTER TABLE {self._parts} ADD COLUMNS ({self._declarations(missing)})"
            )

    def _alter_partitions(
        self, action: str, folders: Collection[str], separator: str
    ) -> None:
        partition_specs = separator.join(
            f"PARTITION (write_id = '{write_id}', {self._table.partition_by} = '{value}')"
            for write_id, value in (
                map(partition_of, folder.split("/")) for folder in sorted(folders)
            )
        )
        if partition_specs:
            self._spark.sql(f"ALTER TABLE {self._parts} {action} {partition_specs}")

    def _switch_to(self, folders: list[str]) -> None:
        partition_col = self._table.partition_by
        in_list = ", ".join(f"'{folder}'" for folder in folders)
        is_active = f"concat('write_id=', write_id, '/{partition_col}=', {partition_col}) IN ({in_list})"
        # Prefer ALTER: replacing a view drops it first, so a concurrent reader might not find it.
        action = (
            "ALTER"
            if self._spark.catalog.tableExists(self._view)
            else "CREATE OR REPLACE"
        )
        columns = ", ".join(f"`{name}`" for name in self._columns)
        self._spark.sql(
            f"{action} VIEW {self._view} AS SELECT {columns} FROM {self._parts}"
            f" WHERE {is_active if folders else 'false'}"
        )


def _digest(*values: str) -> str:
    return hashlib.sha256("\n".join(values).encode()).hexdigest()
