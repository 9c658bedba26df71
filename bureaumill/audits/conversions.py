"""Finding the values that the typed profile silently turns into nulls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bureaumill.functions.text import strip
from bureaumill.functions.wide import apply_with_single_eval
from bureaumill.layouts.fields import Field
from bureaumill.layouts.header import HEADER_WIDTH
from bureaumill.layouts.profiles import HEADER, TYPED, Profile
from bureaumill.operators.frames import create_lookup_df
from bureaumill.operators.hits import explode_hits
from bureaumill.operators.reports import body_slice, filter_valid_reports
from bureaumill.operators.verdicts import dispatch_by_table

# A (table name, converted field) pair. Rows refer to it by list index in the ``place`` column.
_ConvertedField = tuple[str, Field]


def audit_conversion_failures(
    deliveries: DataFrame, profile: Profile = TYPED
) -> DataFrame:
    """Count converted, blank and unparseable values for each numeric or date column.

    The result also includes each column's most frequent unparseable value. Raw values are
    aggregated first, so each distinct value is converted only once.
    """
    fields_by_table = {name: table.fields for name, table in profile.tables.items()}
    converted_fields = [
        (name, field)
        for name, table_fields in {
            HEADER: profile.header_fields,
            **fields_by_table,
        }.items()
        for field in table_fields
        if field.kind.is_converted
    ]
    raw_values = _extract_raw_values(
        filter_valid_reports(deliveries), profile, converted_fields
    )
    failed_value = F.when(~_is_parseable(converted_fields), strip("printed")).alias(
        "failure"
    )
    outcomes = (
        raw_values.groupBy("place", "printed")
        .count()
        .groupBy("place", failed_value)
        .sum("count")
    )

    n_values = F.col("sum(count)")
    is_failure = F.col("failure") != ""
    top_failure = F.min(F.when(is_failure, F.struct(-n_values, "failure")))["failure"]
    field_stats = outcomes.groupBy("place").agg(
        F.sum(F.when(F.isnull("failure"), n_values)).alias("n_converted"),
        F.sum(F.when(~is_failure, n_values)).alias("n_blank"),
        F.sum(F.when(is_failure, n_values)).alias("n_failed"),
        top_failure.alias("top_failure"),
    )
    field_lookup = create_lookup_df(
        deliveries.sparkSession,
        (
            (index, name, field.name)
            for index, (name, field) in enumerate(converted_fields)
        ),
        "place int, table_name string, column_name string",
    )
    return field_lookup.join(field_stats, "place", "left").drop("place").fillna(0)


def _extract_raw_values(
    reports: DataFrame, profile: Profile, converted_fields: Sequence[_ConvertedField]
) -> DataFrame:
    """Return a (field index, raw value) row per converted field of each header and accepted hit."""

    def extract_values(table_name: str, record: Column) -> Column:
        return F.array(
            *(
                F.struct(
                    F.lit(index).alias("place"), field.text(record).alias("printed")
                )
                for index, (name, field) in enumerate(converted_fields)
                if name == table_name
            )
        )

    table_names = [name for name in profile.tables if name in dict(converted_fields)]
    hit_values = dispatch_by_table(
        (profile.tables[name] for name in table_names),
        lambda table, hit: F.when(table.keeps(hit), extract_values(table.name, hit)),
    )
    hit_rows = explode_hits(reports, profile.codes(table_names), keep=()).select(
        F.inline(hit_values)
    )
    header_values = apply_with_single_eval(
        lambda record: extract_values(HEADER, record), body_slice(0, HEADER_WIDTH)
    )
    return hit_rows.unionByName(reports.select(F.inline(header_values)))


def _is_parseable(converted_fields: Sequence[_ConvertedField]) -> Column:
    indices_by_kind = {}
    for index, (_, field) in enumerate(converted_fields):
        indices_by_kind.setdefault(field.kind, []).append(index)
    return F.coalesce(
        *(
            F.when(
                F.col("place").isin(indices), kind.read(F.col("printed")).isNotNull()
            )
            for kind, indices in indices_by_kind.items()
        )
    )
