"""The raw and typed load profiles, with their tables and declared schemas."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from bureaumill.errors import RequestError
from bureaumill.layouts.dated import Layout, apply_layouts
from bureaumill.layouts.fields import TEXT, Field
from bureaumill.layouts.header import COUNTER_SLOTS, HEADER_FIELDS
from bureaumill.layouts.raw import get_raw_tables
from bureaumill.layouts.segments import Segment
from bureaumill.layouts.tables import SegmentTable
from bureaumill.layouts.typed import DORMANT_TABLE_NAMES, get_typed_tables

HEADER = "header"
# When concatenated reports are split, pieces that belong to other requests go to this table.
QUARANTINE = "quarantined_pieces"

DORMANT = "dormant"
SPLIT = "split"
# These options change row semantics, so they stay enabled for a target once a job has used them.
PERSISTENT_OPTIONS = ("year_first", SPLIT)
PROFILE_OPTIONS = {"raw": ("strict",), "typed": (DORMANT, *PERSISTENT_OPTIONS)}

# Two tables have different names in the numbered naming scheme.
_NUMBERED_TABLE_ALIASES = {
    "trade_check": "trade_check_for_check",
    "local_special_service": "locate_special_service",
}


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


def _report_columns(text_col: str) -> list[StructField]:
    file_date = StructField("file_date", DateType())
    return [
        *_string_fields("id", "file_name"),
        file_date,
        *_string_fields("business_partner_id", text_col),
    ]


# Columns that each piece of a split text has in addition to the report columns.
PIECE_FIELDS = (
    StructField("piece_no", LongType()),
    StructField("start_offset", LongType()),
    *_string_fields("reference_no", "status"),
)


@dataclass(frozen=True, eq=False)
class Profile:
    """A header table and a set of segment tables.

    In a ``keyed`` profile every hit gets a ``match_flag``, and the header lists its report's flags.
    ``debug_rows`` is the number of source rows that a dry run parses.
    """

    name: str
    options: tuple[str, ...]
    header_fields: tuple[Field, ...]
    tables: Mapping[str, SegmentTable]
    keyed: bool
    debug_rows: int
    layouts: tuple[Layout, ...] = ()

    @property
    def splits(self) -> bool:
        """Whether concatenated reports are split before parsing."""
        return SPLIT in self.options

    @property
    def report_tables(self) -> tuple[str, ...]:
        """Names of the tables that store whole reports or split pieces rather than segments."""
        return (QUARANTINE, HEADER) if self.splits else (HEADER,)

    @property
    def table_names(self) -> tuple[str, ...]:
        """All table names in load order.

        The header is written last, so a stored header implies that its segments are stored too.
        """
        return (*self.tables, *self.report_tables)

    @property
    def segments(self) -> dict[str, Segment]:
        """Segment definitions for all tables, keyed by segment code."""
        return {
            code: seg
            for table in self.tables.values()
            for code, seg in table.segments.items()
        }

    def extended(
        self, options: Iterable[str] = (), layouts: Iterable[Layout] = ()
    ) -> "Profile":
        """Return the profile with the given options and layouts added."""
        options = tuple(dict.fromkeys([*self.options, *options]))
        layouts = tuple(dict.fromkeys([*self.layouts, *layouts]))
        if (options, layouts) == (self.options, self.layouts):
            return self
        return get_profile(self.name, *options, layouts=layouts)

    def codes(self, table_names: Iterable[str] | None = None) -> tuple[str, ...]:
        """Return the segment codes of the given tables, or of all tables by default."""
        names = self.tables if table_names is None else table_names
        tables = (self.tables[name] for name in names if name not in self.report_tables)
        return tuple(code for table in tables for code in table.codes)

    def table_named(self, name: str) -> str:
        """Resolve a table name or alias to the canonical table name."""
        return {alias: table for table, alias in _NUMBERED_TABLE_ALIASES.items()}.get(
            name, name
        )

    def numbered_name(self, table_name: str) -> str:
        """Build a table's numbered name from its codes' slots in the header's segment counter."""
        codes = [code for code in self.codes([table_name]) if code in COUNTER_SLOTS]
        slot_numbers = [COUNTER_SLOTS.index(code) + 1 for code in codes] or [0]
        alias = _NUMBERED_TABLE_ALIASES.get(table_name, table_name)
        return "_".join(["segment", *map(str, slot_numbers), alias])

    def schema(self, table_name: str) -> StructType:
        """Return the declared schema of a table."""
        if table_name == HEADER:
            return self._header_schema()
        if table_name == QUARANTINE:
            return StructType([*_report_columns("file_raw_content"), *PIECE_FIELDS])
        return StructType(
            [
                *(_string_fields("match_flag") if self.keyed else ()),
                StructField("bus_ptnr", StringType()),
                StructField("file_date", DateType()),
                *(field.column for field in self.tables[table_name].fields),
                *_string_fields("segment_code", "segment_description"),
                StructField("order_in_segment", LongType()),
            ]
        )

    def _header_schema(self) -> StructType:
        report_fields = _report_columns("file_raw_content" if self.keyed else "mfile")
        schema = StructType(
            [*report_fields, *(field.column for field in self.header_fields)]
        )
        if self.keyed:
            for family in self.tables:
                schema.add(f"{family}_nrecords", LongType()).add(
                    f"{family}_flag", StringType()
                )
        return schema


@cache
def get_profile(name: str, *options: str, layouts: tuple[Layout, ...] = ()) -> Profile:
    """Return the ``raw`` or ``typed`` profile with the given options enabled.

    Only the typed profile accepts custom ``layouts``.
    """
    if name not in PROFILE_OPTIONS:
        raise RequestError(
            f"unknown profile {name!r}; choose from {list(PROFILE_OPTIONS)}"
        )
    if unknown := sorted(set(options) - set(PROFILE_OPTIONS[name])):
        raise RequestError(
            f"unknown options {unknown}; {name} has {PROFILE_OPTIONS[name]}"
        )
    for layout in layouts:
        layout.require(name == "typed", "can only be given to the typed profile")
        is_reserved = layout.table in (HEADER, QUARANTINE, *DORMANT_TABLE_NAMES)
        layout.require(not is_reserved, "is for a table that takes no layouts")
    flags = {option: True for option in options if option != SPLIT}
    if name == "raw":
        raw_header_fields = tuple(replace(field, kind=TEXT) for field in HEADER_FIELDS)
        tables = {table.name: table for table in get_raw_tables(**flags)}
        return Profile(
            name, options, raw_header_fields, tables, keyed=True, debug_rows=20
        )
    tables = apply_layouts(
        {table.name: table for table in get_typed_tables(**flags)}, layouts
    )
    return Profile(
        name,
        options,
        HEADER_FIELDS,
        tables,
        keyed=False,
        debug_rows=200,
        layouts=layouts,
    )


RAW = get_profile("raw")
TYPED = get_profile("typed")
