"""Helpers for comparing Spark results with reference SQL results and with each other."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from bureaumill.sources.inputs import INPUT_SCHEMAS, input_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a statement in DuckDB, with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            if Path(input_path(data_dir, name)).exists():
                connection.read_parquet(input_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def row_multiset(df: DataFrame) -> Counter:
    """Collect the rows into a multiset of tuples for order-independent comparison."""
    return Counter(_to_tuples(df.toArrow()))


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    result = actual.toArrow()
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert result.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(result), _sorted_rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def non_floats_first(row: tuple) -> tuple[str, str]:
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted(_to_tuples(table), key=non_floats_first)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
