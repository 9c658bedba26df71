"""Streaming version of the typed load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bureaumill.layouts.profiles import get_profile
from bureaumill.plans.changes import append_tables
from bureaumill.sources.stored_table import Step
from bureaumill.sources.warehouse import Warehouse
from bureaumill.streaming.job import StreamJob


class TypedLoadStream(StreamJob):
    """Appends each incoming report exactly once to the typed header and segment tables.

    Each table tracks its committed batches, so replaying a partially written batch writes only to
    the tables that haven't committed it. Layouts that another job adds to the target take effect
    from the next batch.
    """

    name = "typed_load"

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        options: Sequence[str] = (),
        database: str | None = None,
    ):
        super().__init__(spark, target)
        self.warehouse = Warehouse(
            spark, target, get_profile("typed", *options), database
        )

    def store(self, batch: DataFrame, step: Step) -> None:
        self.warehouse = self.warehouse.reopened()
        append_tables(batch, self.warehouse, self.warehouse.profile.table_names, step)
