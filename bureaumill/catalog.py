"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bureaumill.analytics import queries as analytics
from bureaumill.audits import queries as audits
from bureaumill.extracts import raw, reports, typed
from bureaumill.models import queries as models
from bureaumill.plans import queries as plans

Query = Callable[[SparkSession, str], DataFrame]


def get_builtin_queries() -> dict[str, Query]:
    """Return the query functions that take exactly ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (plans, reports, typed, raw, audits, analytics, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
