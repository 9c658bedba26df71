"""Helpers for array columns that hold a report's segments."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column) -> Column:
    """Sum the non-null integers in an array, returning 0 if there are none."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        values, zero, lambda total, value: total + F.coalesce(value, zero)
    )


def running_sum(values: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty array.

    The lag offset doubles at each step (Hillis-Steele scan), so the cost is O(n log n).
    Appending to an accumulator would be quadratic on a report with many thousands of hits.
    """

    def add_lagged_values(sums: Column, offset: Column) -> Column:
        return F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - offset), F.lit(0)),
        )

    steps = F.sequence(F.lit(0), F.log2(F.size(values)).cast("int"))
    offsets = F.transform(steps, lambda step: F.pow(F.lit(2), step).cast("int"))
    return F.aggregate(offsets, values, add_lagged_values)
