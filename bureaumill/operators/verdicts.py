"""Validate hits of any segment code in a single pass, for jobs that process many tables at once."""

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from bureaumill.functions.wide import apply_with_single_eval
from bureaumill.layouts.profiles import Profile
from bureaumill.layouts.tables import SegmentTable
from bureaumill.operators.hits import extract_segment_code, code_position


def dispatch_by_table(
    tables: Iterable[SegmentTable],
    build_expr: Callable[[SegmentTable, Column], Column],
    hit_text: Column | str = "segment_text",
) -> Column:
    """Return ``build_expr(table, hit_text)`` for the table matching the hit's code, else null."""
    tables = list(tables)
    codes = [code for table in tables for code in table.codes]

    def build_branches(hit: Column, position: Column, low: int, high: int) -> Column:
        """Build a binary search expression over the tables from ``low`` to ``high``, inclusive."""
        if low == high:
            return build_expr(tables[low], hit)
        mid = (low + high) // 2
        in_first_half = position <= codes.index(tables[mid].codes[-1]) + 1
        return F.when(in_first_half, build_branches(hit, position, low, mid)).otherwise(
            build_branches(hit, position, mid + 1, high)
        )

    def dispatch_hit(hit: Column) -> Column:
        return apply_with_single_eval(
            lambda position: F.when(
                position > 0, build_branches(hit, position, 0, len(tables) - 1)
            ),
            code_position(extract_segment_code(hit), codes),
        )

    return apply_with_single_eval(dispatch_hit, hit_text)


@cache
def kept_by(profile: Profile) -> Column:
    """Return whether the hit is valid for any table in the profile."""
    return dispatch_by_table(profile.tables.values(), SegmentTable.keeps).eqNullSafe(
        True
    )


@cache
def failed_fields(profile: Profile) -> Column:
    """Return the sorted, comma-separated names of the fields that fail validation.

    The result is empty for a valid hit. If a failed rule could have been satisfied by any of several
    fields, all of them are listed.
    """

    def list_failed_fields(table: SegmentTable, hit: Column) -> Column:
        failures: dict[str, Column] = {}
        for rule in table.rules:
            rule_failed = ~table.passes(rule, hit)
            for name in rule.checks:
                failures[name] = (
                    failures[name] | rule_failed if name in failures else rule_failed
                )
        return F.concat_ws(
            ",", *(F.when(failures[name], name) for name in sorted(failures))
        )

    return dispatch_by_table(profile.tables.values(), list_failed_fields)
