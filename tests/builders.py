"""Builders for test reports and input tables. All names, numbers and addresses are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bureaumill.operators.frames import create_lookup_df
from bureaumill.sources.inputs import INPUT_SCHEMAS, input_path


class Delivery(NamedTuple):
    id: str
    file_name: str | None
    file_date: date | None
    business_partner_id: str | None
    file_raw_content: str | None
    loaded_at: datetime | None


def delivery(
    report_id: str,
    text: str | None,
    day: str | None = "2024-02-10",
    partner: str | None = "P1",
    file_name: str | None = "report.txt",
    loaded_at: str | None = None,
) -> Delivery:
    load_time = loaded_at and datetime.fromisoformat(loaded_at)
    return Delivery(
        report_id, file_name, day and date.fromisoformat(day), partner, text, load_time
    )


def record(prefix: str, values: Mapping[int, str] | None = None, lines: int = 1) -> str:
    """Build a fixed-width record of 80-character lines from a prefix and values keyed by offset."""
    characters = list(prefix.ljust(80 * lines))
    for offset, value in (values or {}).items():
        characters[offset : offset + len(value)] = value
    return "".join(characters)


def header(
    last_name: str = "DOE",
    first_name: str = "JO",
    sin: str = "",
    birth: str = "",
    alert: str = "",
) -> str:
    return record(
        "FULL", {80: last_name, 106: first_name, 162: sin, 172: birth, 210: alert}, 4
    )


def full_header(reference: str) -> str:
    """Build a header with the record codes used to detect concatenated reports."""
    return record("FULL", {5: reference, 160: "SS", 190: "SO"}, 4)


def address(
    number: str = "12", street: str = "MAIN ST", city: str = "TOWN", code: str = "CA"
) -> str:
    values = {3: number, 14: street, 80: city, 101: "QQ", 104: "A1B2C3", 111: "03/2020"}
    return record(code, values, 2)


def trade(balance: str = "$100", rate: str = "1", opened: str = "01/2020") -> str:
    values = {
        5: "I",
        47: "123AB45678",
        66: opened,
        74: "$1K",
        85: balance,
        97: f"R{rate}",
    }
    return record("TC", {**values, 120: "777"}, 3)


def inquiry(day: str = "01/15/2024", member: str = "123AB45678") -> str:
    return record("IQ", {3: day, 14: "SOME BANK", 53: member})


def score(value: int | str) -> str:
    return record("BS", {3: f"{value:>5}"})


def make_deliveries_df(spark: SparkSession, rows: Iterable[Delivery]) -> DataFrame:
    return create_lookup_df(spark, rows, INPUT_SCHEMAS["raw_reports"])


def write_rows(path: Path | str, table: str, rows: Iterable[tuple]) -> str:
    """Write an input table's rows to a single Parquet file and return its path."""
    schema = INPUT_SCHEMAS[table]
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def write_data_folder(folder: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all input tables, leaving unspecified ones empty."""
    for table in INPUT_SCHEMAS:
        write_rows(input_path(str(folder), table), table, rows_by_table.get(table, ()))
    return str(folder)
