"""Codegen workarounds for very large expressions.

Whole-stage codegen puts all expressions of a projection or filter into one Java method, and the JVM
doesn't JIT-compile methods over 8 KB. The code for a table's fields or rules exceeds that limit and
runs three to five times slower. Spark excludes operators that contain a lambda from whole-stage
codegen and splits their code into small methods, so these helpers add a lambda.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def apply_with_single_eval(
    function: Callable[[Column], Column], value: Column | str
) -> Column:
    """Return ``function(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda element: function(element))[0]


def force_codegen_split(column: Column | str) -> Column:
    """Wrap a small column in an identity lambda so Spark splits its projection's generated code."""
    return apply_with_single_eval(lambda value: value, column)
