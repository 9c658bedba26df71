"""Convert hits to segment rows: apply a table's validation rules, then extract and cast fields."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bureaumill.functions.wide import force_codegen_split
from bureaumill.layouts.profiles import TYPED
from bureaumill.layouts.segments import SEGMENTS
from bureaumill.layouts.tables import SegmentTable
from bureaumill.operators.hits import explode_hit_array, segment_property, with_hits


def build_segment_rows(hits: DataFrame, table: SegmentTable, *keep: str) -> DataFrame:
    """Build a table from hits of its codes, passing through ``keep`` and any ``match_flag``."""
    code = F.col("segment_code")
    description = segment_property(code, "description", table.codes, table.segments)
    return hits.filter(_is_valid_hit(table)).select(
        *(["match_flag"] if "match_flag" in hits.columns else []),
        F.col("id").alias("bus_ptnr"),
        "file_date",
        *(_field_value(table, field.name) for field in table.fields),
        "segment_code",
        description.alias("segment_description"),
        force_codegen_split("order_in_segment").alias("order_in_segment"),
        *keep,
    )


def extract_typed_fields(
    reports: DataFrame, family: str, fields: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Extract ``fields`` of a typed table, with ``order_in_segment`` and the ``keep`` columns.

    This lets analyses avoid joining a segment table to the header table.
    """
    return extract_typed_hit_fields(
        with_hits(reports, TYPED.tables[family].codes), family, fields, keep
    )


def extract_typed_hit_fields(
    reports_with_hits: DataFrame,
    family: str,
    fields: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Like :func:`extract_typed_fields`, for rows that already have the family's ``hits``."""
    table = TYPED.tables[family]
    valid_hits = explode_hit_array(reports_with_hits, table.codes, keep).filter(
        _is_valid_hit(table)
    )
    # Wrap the fields in a generator so they are parsed once, not again by a downstream filter.
    values = F.inline(
        F.array(F.struct(*(_field_value(table, name) for name in fields)))
    )
    return valid_hits.select(*keep, "order_in_segment", values)


def typed_array(code: str, *fields: str) -> Column:
    """Return a report's valid ``hits`` of a code, in order, as structs of the given typed fields.

    These arrays allow per-report calculations without a shuffle, and without a unique key to
    distinguish duplicate reports.
    """
    table = TYPED.tables[SEGMENTS[code].family]
    valid_hits = F.filter("hits", lambda hit: hit.startswith(code) & table.keeps(hit))
    return F.transform(
        valid_hits,
        lambda hit: F.struct(*(table.value(name, hit).alias(name) for name in fields)),
    )


def with_first_typed(reports: DataFrame, code: str, *fields: str) -> DataFrame:
    """Add ``fields`` from each report's first valid hit of a code, dropping reports with none."""
    first_hit = F.slice(typed_array(code, *fields), 1, 1)
    return with_hits(reports, [code]).select(*reports.columns, F.inline(first_hit))


@cache
def _is_valid_hit(table: SegmentTable) -> Column:
    return table.keeps(F.col("segment_text"))


@cache
def _field_value(table: SegmentTable, name: str) -> Column:
    return table.value(name, F.col("segment_text")).alias(name)
