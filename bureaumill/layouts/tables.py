"""Output table definitions: segment codes, columns and validation rules."""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from bureaumill.functions.checks import Check
from bureaumill.layouts.fields import TEXT, Field
from bureaumill.layouts.segments import SEGMENTS, Segment, get_family_codes


@dataclass(frozen=True)
class Rule:
    """A validation rule with checks keyed by field name. It passes if any check passes."""

    checks: Mapping[str, Check]


@dataclass(frozen=True, eq=False)
class SegmentTable:
    """An output table with one row per valid segment match.

    ``layouts`` maps each segment code to its fields. Methods that take ``segment_text`` build
    expressions over the matched text, so they work on both exploded rows and array elements.
    """

    name: str
    layouts: Mapping[str, tuple[Field, ...]]
    rules: tuple[Rule, ...] = ()

    @classmethod
    def of(cls, name: str, *codes: str) -> "SegmentTable":
        """Create a table with no rules. ``codes`` defaults to all codes in the family ``name``."""
        return cls(
            name,
            {code: SEGMENTS[code].fields for code in codes or get_family_codes(name)},
        )

    @property
    def codes(self) -> tuple[str, ...]:
        """The segment codes included in this table."""
        return tuple(self.layouts)

    @property
    def segments(self) -> Mapping[str, Segment]:
        """The table's segment definitions, keyed by code."""
        return {code: SEGMENTS[code] for code in self.codes}

    @property
    def family(self) -> str:
        """The family that the table's codes belong to."""
        return self.segments[self.codes[0]].family

    @property
    def fields(self) -> tuple[Field, ...]:
        """The table's fields in column order. Codes may differ in offsets, but not in columns."""
        return self.layouts[self.codes[0]]

    def require(self, **checks: Check) -> "SegmentTable":
        """Return a copy that also requires every named field to pass its check."""
        rules = (Rule({name: check}) for name, check in checks.items())
        return replace(self, rules=(*self.rules, *rules))

    def require_any(self, **checks: Check) -> "SegmentTable":
        """Return a copy that also requires at least one named field to pass its check."""
        return replace(self, rules=(*self.rules, Rule(checks)))

    def as_printed(self, *names: str) -> "SegmentTable":
        """Return a copy that keeps the named fields (all by default) as raw text."""
        return self._map_fields(
            lambda field: (
                replace(field, kind=TEXT) if not names or field.name in names else field
            )
        )

    def with_field(self, name: str, /, **changes: str | int) -> "SegmentTable":
        """Return a copy with the given field's name or offsets overridden."""
        return self._map_fields(
            lambda field: replace(field, **changes) if field.name == name else field
        )

    def without_field(self, name: str) -> "SegmentTable":
        """Return a copy with the given field dropped."""
        return self._map_fields(lambda field: None if field.name == name else field)

    def value(self, name: str, segment_text: Column) -> Column:
        """Extract a field and convert it to its output value."""
        return self._by_layout(name, segment_text, Field.value)

    def text(self, name: str, segment_text: Column) -> Column:
        """Extract a field's text before conversion."""
        return self._by_layout(name, segment_text, Field.text)

    def passes(self, rule: Rule, segment_text: Column) -> Column:
        """Build a predicate that is true if the segment satisfies the given rule."""
        conditions = (
            check(self.text(name, segment_text)) for name, check in rule.checks.items()
        )
        return reduce(operator.or_, conditions)

    def keeps(self, segment_text: Column) -> Column:
        """Build a predicate that is true if the segment satisfies every rule."""
        return reduce(
            operator.and_,
            (self.passes(rule, segment_text) for rule in self.rules),
            F.lit(True),
        )

    def _map_fields(self, func: Callable[[Field], Field | None]) -> "SegmentTable":
        layouts = {
            code: tuple(filter(None, map(func, fields)))
            for code, fields in self.layouts.items()
        }
        return replace(self, layouts=layouts)

    def _by_layout(
        self, name: str, segment_text: Column, read: Callable[[Field, Column], Column]
    ) -> Column:
        """Read a field, branching on the segment code only where the layouts differ."""
        field_by_code = {
            code: {field.name: field for field in fields}[name]
            for code, fields in self.layouts.items()
        }
        default_field = field_by_code[self.codes[0]]
        column = read(default_field, segment_text)
        for code, field in field_by_code.items():
            if field != default_field:
                column = F.when(
                    segment_text.startswith(code), read(field, segment_text)
                ).otherwise(column)
        return column
