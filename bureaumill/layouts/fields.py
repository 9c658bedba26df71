"""Field definitions and field types for parsing fixed-width records."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
)

from bureaumill.functions import convert
from bureaumill.functions.text import slice_record, strip_left


def _identity(text: Column) -> Column:
    return text


def _parse_rating(text: Column) -> Column:
    return convert.to_digit(text).cast("double")


@dataclass(frozen=True)
class FieldType:
    """The data type and parsing steps for a field.

    ``prepare`` normalizes the raw text before validation. ``read`` converts the normalized text.
    """

    name: str
    data_type: DataType = StringType()
    prepare: Callable[[Column], Column] = _identity
    read: Callable[[Column], Column] = _identity

    @property
    def is_converted(self) -> bool:
        """Whether the value is parsed as a number or date, so malformed input becomes null."""
        return self.data_type != StringType()


TEXT = FieldType("text")
LEFT_ALIGNED = FieldType("left_aligned", prepare=strip_left)
MONTH = FieldType("month", prepare=convert.year_first)
DATE = FieldType("date", DateType(), read=convert.to_date)
INTEGER = FieldType("integer", LongType(), read=convert.to_integer)
AMOUNT = FieldType("amount", LongType(), read=convert.to_amount)
RATING = FieldType("rating", DoubleType(), read=_parse_rating)
SALARY = FieldType(
    "salary", LongType(), prepare=convert.without_salary_mark, read=convert.to_amount
)
SALARY_MARK = FieldType("salary_mark", read=convert.salary_mark)


@dataclass(frozen=True)
class Field:
    """A fixed-width field at ``[start:end]``, relative to the start of the record."""

    name: str
    start: int
    end: int
    kind: FieldType = TEXT

    @property
    def column(self) -> StructField:
        """The field's entry in a table schema."""
        return StructField(self.name, self.kind.data_type)

    def text(self, record: Column) -> Column:
        """Return the normalized text used for validation, before type conversion."""
        return self.kind.prepare(slice_record(record, self.start, self.end))

    def value(self, record: Column) -> Column:
        """Return the parsed value to store."""
        return self.kind.read(self.text(record))
