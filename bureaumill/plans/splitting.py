"""Split concatenated reports into a table that any job can read instead of the original source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bureaumill.functions.months import file_month
from bureaumill.layouts.profiles import PIECE_FIELDS
from bureaumill.operators.frames import rebalance_for_write
from bureaumill.operators.pieces import is_own_piece, split_into_pieces
from bureaumill.sources.inputs import LANDED_SCHEMA
from bureaumill.sources.stored_table import Step, StoredTable

SPLIT_REPORT_SCHEMA = StructType([*LANDED_SCHEMA, *PIECE_FIELDS])


class ReportSplitter:
    """A source table of single reports at ``<target>/single_reports``, and a quarantine."""

    def __init__(self, spark: SparkSession, target: str):
        self.reports = StoredTable(
            spark, f"{target}/single_reports", SPLIT_REPORT_SCHEMA
        )
        self.quarantine = StoredTable(
            spark, f"{target}/quarantined_pieces", SPLIT_REPORT_SCHEMA
        )

    def split(self, deliveries: DataFrame, months: list[str] | None = None) -> None:
        """Split the deliveries for the given months (default: all) and overwrite those partitions.

        Rerunning picks up newly landed deliveries without creating duplicates.
        """
        step = Step.unique("split")
        pieces = split_into_pieces(deliveries.to(LANDED_SCHEMA)).select(
            "*", file_month()
        )
        if months is not None:
            pieces = pieces.filter(F.col("file_month").isin(months))
        for table, condition in (
            (self.quarantine, ~is_own_piece()),
            (self.reports, is_own_piece()),
        ):
            df = rebalance_for_write(pieces.filter(condition), "file_month")
            table.rewrite(table.snapshot(months), df, step)

    def pieces(self) -> DataFrame:
        """Return all stored pieces, including quarantined ones."""
        return self.reports.read().unionByName(self.quarantine.read())
