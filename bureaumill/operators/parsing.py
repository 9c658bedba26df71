"""Parse deliveries into the tables defined by a profile."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bureaumill.functions.wide import force_codegen_split
from bureaumill.layouts.header import HEADER_WIDTH
from bureaumill.layouts.profiles import HEADER, QUARANTINE, Profile
from bureaumill.operators.hits import explode_hit_array, with_hits
from bureaumill.operators.match_flags import HitNumbering
from bureaumill.operators.pieces import (
    is_own_piece,
    split_into_pieces,
    find_unmatched_pieces,
)
from bureaumill.operators.reports import body, body_slice, filter_valid_reports
from bureaumill.operators.segments import build_segment_rows
from bureaumill.sources.scratch import Materializer, checkpoint


class ParsedReports:
    """Headers and hits parsed from deliveries, used to build the requested tables of a profile.

    A segment table's rows never depend on which other tables are requested. A raw header has counts
    and flags for the ``listed`` families (by default, the requested ones) and nulls for all others.
    Raw hits are numbered eagerly and persisted with ``materialize``.
    """

    def __init__(
        self,
        deliveries: DataFrame,
        profile: Profile,
        table_names: Sequence[str] | None = None,
        listed: Sequence[str] = (),
        materialize: Materializer = checkpoint,
    ):
        requested_names = profile.table_names if table_names is None else table_names
        self.profile = profile
        self.families = [
            name for name in requested_names if name not in profile.report_tables
        ]
        if profile.splits:
            self._strays = find_unmatched_pieces(deliveries)
            deliveries = (
                split_into_pieces(deliveries)
                .filter(is_own_piece())
                .select(*deliveries.columns)
            )
        self._reports = filter_valid_reports(deliveries)
        required_families = {
            *self.families,
            *(listed if HEADER in requested_names else ()),
        }
        tables_to_number = [
            table for name, table in profile.tables.items() if name in required_families
        ]
        self.numbering = None
        if profile.keyed and tables_to_number:
            self.numbering = HitNumbering(
                deliveries,
                tables_to_number,
                materialize,
                with_texts=HEADER in requested_names,
                with_hits=bool(self.families),
            )

    def hits(self, families: Sequence[str] | None = None) -> DataFrame:
        """Return one row per hit of ``families`` (default: all requested), from one text scan."""
        codes = self.profile.codes(self.families if families is None else families)
        if self.numbering:
            return self.numbering.flagged_hits(codes)
        return explode_hit_array(
            with_hits(self._reports, codes, self.profile.segments), codes
        )

    def table(self, name: str) -> DataFrame:
        """Build one of the requested tables."""
        if name == QUARANTINE:
            return self._strays.select(*self.profile.schema(name).names)
        if name != HEADER:
            return build_segment_rows(self.hits([name]), self.profile.tables[name])
        reports = (
            self.numbering.reports_with_flag_lists()
            if self.numbering
            else self._reports
        )
        header_df = reports.withColumns(
            {"mfile": body(), "record": body_slice(0, HEADER_WIDTH)}
        )
        column_exprs = {name: name for name in header_df.columns} | _header_values(
            self.profile
        )
        columns = (
            (
                column_exprs[field.name]
                if field.name in column_exprs
                else F.lit(None).cast(field.dataType).alias(field.name)
            )
            for field in self.profile.schema(HEADER)
        )
        return header_df.select(*columns)


def parse_table(deliveries: DataFrame, profile: Profile, name: str) -> DataFrame:
    """Parse the deliveries into one table of a profile. A raw header lists every family."""
    return ParsedReports(
        deliveries, profile, [name], listed=list(profile.tables)
    ).table(name)


@cache
def _header_values(profile: Profile) -> dict[str, Column]:
    column_exprs = {
        field.name: field.value(F.col("record")) for field in profile.header_fields
    }
    column_exprs["file_date"] = force_codegen_split("file_date")
    return {name: expr.alias(name) for name, expr in column_exprs.items()}
