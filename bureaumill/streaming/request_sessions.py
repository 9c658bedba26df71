"""Sessionization of report requests by partner."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bureaumill.operators.reports import PARTNER
from bureaumill.streaming.job import DeduplicatingJob

MAX_GAP_DAYS = 30


class RequestSessionStream(DeduplicatingJob):
    """Maintains per-partner sessions, in which consecutive requests are at most 30 days apart.

    Each batch writes sessions for its new requests, and sessions within the gap are merged. A late
    request can therefore still bridge two sessions, whereas Spark's session windows would drop it.
    """

    name = "request_sessions"
    key = f"{PARTNER} string, id string, file_date date"
    schema = f"{PARTNER} string, first_date date, last_date date, n_requests bigint"

    def transform(self, deliveries: DataFrame) -> DataFrame:
        return deliveries.select(PARTNER, "id", "file_date").dropna()

    def summarise(self, new_keys: DataFrame) -> DataFrame:
        day = F.col("file_date")
        return new_keys.withColumns(
            {"first_date": day, "last_date": day, "n_requests": F.lit(1)}
        )

    def combine(self, deltas: DataFrame) -> DataFrame:
        # Pre-aggregate to one interval per partner and start date to bound window partition size.
        intervals = deltas.groupBy(PARTNER, "first_date").agg(
            F.max("last_date").alias("last_date"),
            F.sum("n_requests").alias("n_requests"),
        )
        window = Window.partitionBy(PARTNER).orderBy("first_date")
        prev_max_end = F.max("last_date").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_start = F.coalesce(
            F.datediff("first_date", prev_max_end) > MAX_GAP_DAYS, F.lit(True)
        )
        return (
            intervals.withColumn("opens", is_start)
            .withColumn("session", F.count_if("opens").over(window))
            .groupBy(PARTNER, "session")
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                F.sum("n_requests").alias("n_requests"),
            )
            .drop("session")
        )
