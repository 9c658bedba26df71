"""Schema evolution through user-supplied layouts: new segment types and new versions of any type.

A version is effective from its ``valid_from`` date until the next version's. It inherits all fields
of the previous version and lists those that are new or have moved. A table has the columns of all
its versions plus ``layout_version``, so old and new reports are read as one table, and adding a
column does not require rewriting stored rows. Built-in layouts have no version number.
"""

import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from itertools import groupby, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from bureaumill.errors import RequestError
from bureaumill.functions import checks
from bureaumill.layouts.fields import (
    AMOUNT,
    DATE,
    INTEGER,
    LEFT_ALIGNED,
    MONTH,
    TEXT,
    Field,
    FieldType,
)
from bureaumill.layouts.segments import SEGMENTS, Segment
from bureaumill.layouts.tables import SegmentTable

KINDS = {kind.name: kind for kind in (TEXT, LEFT_ALIGNED, MONTH, DATE, INTEGER, AMOUNT)}
CHECKS = {
    "year_month": checks.year_month,
    "optional_year_month": checks.optional_year_month,
    "date_shaped": checks.date_format,
    "optional_digits": checks.optional_digits,
    "optional_letters": checks.optional_letters,
    "optional_two_letters": checks.optional_two_letters,
    "optional_member_number": checks.optional_member_number,
    "optional_left_aligned": checks.optional_left_aligned,
}

VERSION_FIELD = Field("layout_version", 0, 0, FieldType("version", IntegerType()))

_NAME = "[a-z][a-z0-9_]*"
_CODE = "[A-Z][A-Z0-9]"
_FIRST_OFFSET = 3
# Key and metadata columns whose names a layout may not reuse.
_RESERVED_COLUMNS = {
    "id",
    "match_flag",
    "bus_ptnr",
    "file_date",
    "layout_version",
    "segment_code",
    "segment_description",
    "order_in_segment",
    "file_month",
    "write_id",
}


@dataclass(frozen=True)
class Layout:
    """One version of a table's layout.

    The first version of a new table must set ``code`` and may omit ``valid_from``. ``rules`` pairs
    field names with the names of :data:`CHECKS` that hits must pass from this version onward.
    """

    table: str
    version: int
    fields: tuple[Field, ...]
    valid_from: date | None = None
    code: str | None = None
    rules: tuple[tuple[str, str], ...] = ()

    def __post_init__(self):
        names = [field.name for field in self.fields]
        self.require(
            names and len(set(names)) == len(names), "needs fields with different names"
        )
        for name in (self.table, *names):
            self.require(
                re.fullmatch(_NAME, name) and name not in _RESERVED_COLUMNS,
                f"can't use {name!r}",
            )
        for field in self.fields:
            self.require(
                _FIRST_OFFSET <= field.start < field.end, f"misplaces {field.name}"
            )
            self.require(
                field.kind in KINDS.values(), f"has no known kind for {field.name}"
            )
        for _, check in self.rules:
            self.require(
                check in CHECKS, f"has the check {check!r}; choose from {list(CHECKS)}"
            )

    def require(self, condition: object, message: str) -> None:
        """Raise :class:`RequestError` for this layout if ``condition`` is falsy."""
        if not condition:
            raise RequestError(f"version {self.version} of {self.table} {message}")

    def to_dict(self) -> dict:
        """Serialize the layout to a JSON-compatible dict."""
        return {
            "table": self.table,
            "version": self.version,
            "valid_from": self.valid_from and self.valid_from.isoformat(),
            "code": self.code,
            "fields": [[f.name, f.start, f.end, f.kind.name] for f in self.fields],
            "rules": [list(rule) for rule in self.rules],
        }

    @classmethod
    def from_dict(cls, data: dict) -> "Layout":
        """Deserialize a layout from the format produced by :meth:`to_dict`."""
        return cls(
            data["table"],
            data["version"],
            tuple(
                Field(*field_args, KINDS[kind]) for *field_args, kind in data["fields"]
            ),
            data.get("valid_from") and date.fromisoformat(data["valid_from"]),
            data.get("code"),
            tuple((field, check) for field, check in data.get("rules", ())),
        )


def parse_layouts(json_text: str) -> list[Layout]:
    """Parse layouts from a JSON array."""
    try:
        return [Layout.from_dict(data) for data in json.loads(json_text)]
    except (KeyError, TypeError, ValueError) as error:
        raise RequestError(f"the layouts can't be read: {error!r}") from error


@dataclass(frozen=True)
class TableVersion:
    """A table definition effective for reports dated ``valid_from`` or later."""

    number: int | None
    valid_from: date | None
    table: SegmentTable


@dataclass(frozen=True, eq=False, kw_only=True)
class VersionedTable(SegmentTable):
    """A table that parses and validates each hit by the version in effect on its ``file_date``."""

    versions: tuple[TableVersion, ...]
    own_segments: Mapping[str, Segment]

    @property
    def segments(self) -> Mapping[str, Segment]:
        return self.own_segments

    def value(self, name: str, hit: Column) -> Column:
        def get_version_value(version: TableVersion) -> Column:
            if name == VERSION_FIELD.name:
                return F.lit(version.number).cast("int")
            has_field = any(field.name == name for field in version.table.fields)
            return version.table.value(name, hit) if has_field else F.lit(None)

        return self._by_date(map(get_version_value, self.versions), F.lit(None))

    def keeps(self, hit: Column) -> Column:
        return self._by_date(
            (version.table.keeps(hit) for version in self.versions), F.lit(False)
        )

    def _by_date(self, columns: Iterable[Column], default: Column) -> Column:
        result = default
        for version, column in zip(self.versions, columns):
            in_effect = F.col("file_date") >= F.lit(
                str(version.valid_from or date.min)
            ).cast("date")
            result = (
                F.when(in_effect, column).otherwise(result)
                if version.valid_from
                else column
            )
        return result


def apply_layouts(
    tables: Mapping[str, SegmentTable], layouts: Iterable[Layout]
) -> dict[str, SegmentTable]:
    """Return the existing tables with their layout versions applied, followed by any new tables."""
    merged_tables = dict(tables)
    used_codes = set(SEGMENTS)
    sorted_layouts = sorted(
        dict.fromkeys(layouts), key=lambda layout: (layout.table, layout.version)
    )
    for name, group in groupby(sorted_layouts, lambda layout: layout.table):
        first, *_ = versions = list(group)
        if name in tables:
            merged_tables[name] = _build_versioned_table(
                [TableVersion(None, None, tables[name])], versions
            )
            continue
        is_code_available = (
            re.fullmatch(_CODE, first.code or "") and first.code not in used_codes
        )
        first.require(
            is_code_available, "needs a code of two characters that no other table has"
        )
        used_codes.add(first.code)
        merged_tables[name] = _build_versioned_table([], versions)
    return merged_tables


def _build_versioned_table(
    built_in: list[TableVersion], layouts: list[Layout]
) -> VersionedTable:
    name, code = layouts[0].table, layouts[0].code
    table = built_in[0].table if built_in else SegmentTable(name, {code: ()})
    segments = table.segments if built_in else {code: Segment(code, name, name, ())}
    versions = list(built_in)
    for layout in layouts:
        table = _build_next_version(table, layout)
        versions.append(TableVersion(layout.version, layout.valid_from, table))
    for previous, current in pairwise(versions):
        is_chronological = (previous.valid_from or date.min) < (
            current.valid_from or date.min
        )
        if previous.number == current.number or not is_chronological:
            raise RequestError(
                f"version {current.number} of {name} is given twice or out of order"
            )

    def widen_segment(code: str) -> Segment:
        """Include every version's fields so a hit's text is long enough for all of them."""
        fields = (
            field for version in versions for field in version.table.layouts[code]
        )
        return replace(segments[code], fields=tuple(fields))

    columns = {code: (*fields, VERSION_FIELD) for code, fields in table.layouts.items()}
    own_segments = {code: widen_segment(code) for code in table.codes}
    return VersionedTable(
        name, columns, versions=tuple(versions), own_segments=own_segments
    )


def _build_next_version(table: SegmentTable, layout: Layout) -> SegmentTable:
    field_updates = {field.name: field for field in layout.fields}
    layout.require(
        layout.code in (None, *table.codes), "has another code than its table"
    )
    for field in table.fields:
        has_same_type = field_updates.get(field.name, field).column == field.column
        layout.require(has_same_type, f"changes the type of {field.name}")
    layouts = {
        code: tuple(({field.name: field for field in fields} | field_updates).values())
        for code, fields in table.layouts.items()
    }
    table = replace(table, layouts=layouts)
    for name, check in layout.rules:
        layout.require(
            any(field.name == name for field in table.fields), f"has no field {name!r}"
        )
        table = table.require(**{name: CHECKS[check]})
    return table
