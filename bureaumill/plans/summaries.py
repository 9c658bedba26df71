"""Describing what jobs have stored. Each summary reads the tables back, a few columns only."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bureaumill.concurrency import run_in_parallel
from bureaumill.operators.frames import create_lookup_df, union_all
from bureaumill.sources.warehouse import Warehouse

# Picks or computes one column from the rows of a table, whatever its schema.
Measure = Callable[[DataFrame], Column]


def report_id(rows: DataFrame) -> Column:
    """The id of the report that a header or segment row came from."""
    return F.col("bus_ptnr" if "bus_ptnr" in rows.columns else "id")


def match_flag(rows: DataFrame) -> Column:
    """A raw segment row's key; null for any other row."""
    return (
        F.col("match_flag")
        if "match_flag" in rows.columns
        else F.lit(None).cast("string")
    )


def file_date(rows: DataFrame) -> Column:
    """The date of the report that a row came from."""
    return rows["file_date"]


def null_values(rows: DataFrame) -> Column:
    """How many of a row's numbers and dates are null."""
    nulls = (
        F.isnull(name).cast("int") for name, kind in rows.dtypes if kind != "string"
    )
    return reduce(operator.add, nulls)


def value_sum(rows: DataFrame) -> Column:
    """The sum of a row's whole numbers: a checksum for conversions."""
    zero = F.lit(0).cast("bigint")
    return sum(
        (F.coalesce(name, zero) for name, kind in rows.dtypes if kind == "bigint"), zero
    )


def read_stored_rows(
    warehouse: Warehouse, names: Sequence[str], *measures: Measure
) -> DataFrame:
    """One row per stored row of the named tables: table_name, file_month and the measures."""

    def read(name: str) -> DataFrame:
        rows = warehouse.table(name).read()
        measured = (measure(rows).alias(measure.__name__) for measure in measures)
        return rows.select(F.lit(name).alias("table_name"), "file_month", *measured)

    return union_all(run_in_parallel(warehouse.spark, read, names))


def fill_missing_tables(
    summary: DataFrame, names: Sequence[str], months: Sequence[str] | None = None
) -> DataFrame:
    """Complete a summary by table, or by month and table, with zeros where nothing is stored."""
    spark = summary.sparkSession
    if months is None:
        cells = create_lookup_df(spark, zip(names), "table_name string")
    else:
        cells = create_lookup_df(
            spark, product(months, names), "file_month string, table_name string"
        )
    return cells.join(summary, cells.columns, "left").fillna(0)


def n_rows() -> Column:
    """An aggregate: the number of rows."""
    return F.count("*").alias("n_rows")


def n_ids() -> Column:
    """An aggregate over :func:`report_id`: the number of distinct reports."""
    return F.count_distinct("report_id").alias("n_ids")


def max_flag() -> Column:
    """An aggregate over :func:`match_flag`: the greatest key."""
    return F.max("match_flag").alias("max_flag")
