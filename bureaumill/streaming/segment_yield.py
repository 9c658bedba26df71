"""Weekly hit counts per segment code, used to detect drift in the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bureaumill.operators.hits import explode_hit_counts, hit_counts
from bureaumill.operators.reports import filter_valid_reports, text_digest
from bureaumill.streaming.job import DeduplicatingJob


class SegmentYieldStream(DeduplicatingJob):
    """Maintains hit count, delivery count and maximum hits per delivery, by week and segment code.

    Reports are deduplicated on id, date and text, however late a duplicate arrives. The job state
    holds a digest of each text rather than the text itself.
    """

    name = "segment_yield"
    key = "id string, file_date date, text_digest binary, hit_counts array<int>"
    schema = "week_start date, segment_code string, n_hits bigint, n_deliveries bigint, max_hits bigint"

    def transform(self, deliveries: DataFrame) -> DataFrame:
        return filter_valid_reports(deliveries).select(
            "id", "file_date", text_digest(), hit_counts()
        )

    def summarise(self, new_keys: DataFrame) -> DataFrame:
        weekly = new_keys.select(
            F.trunc("file_date", "week").alias("week_start"), "hit_counts"
        )
        return explode_hit_counts(weekly).selectExpr(
            "*", "1 AS n_deliveries", "n_hits AS max_hits"
        )

    def combine(self, deltas: DataFrame) -> DataFrame:
        return deltas.groupBy("week_start", "segment_code").agg(
            F.sum("n_hits").alias("n_hits"),
            F.sum("n_deliveries").alias("n_deliveries"),
            F.max("max_hits").alias("max_hits"),
        )
