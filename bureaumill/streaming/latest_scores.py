"""Track each partner's latest and previous score from reports that may arrive out of order."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bureaumill.analytics.scores import with_score
from bureaumill.operators.frames import broadcast_if_small
from bureaumill.operators.reports import (
    DELIVERY_KEY,
    PARTNER,
    TEXT,
    filter_with_partner,
    filter_valid_reports,
    text_digest,
)
from bureaumill.operators.ties import comparable_reports, get_latest_per_group
from bureaumill.sources.files import escape_glob
from bureaumill.sources.inputs import DELIVERY_SCHEMA
from bureaumill.sources.scratch import ScratchSpace
from bureaumill.sources.stored_table import Step
from bureaumill.streaming.job import DeltaJob

SCORE_DROP_THRESHOLD = 50


class LatestScoreStream(DeltaJob):
    """Maintains the scores for each partner's two most recent scored dates.

    Each stored row holds a digest of the report text and the path of its source file. The texts are
    re-read only to break a tie when a report arrives with the same key but different text, so
    landing files must be retained. If the new report wins, it is stored with the next ``revision``.
    """

    name = "partner_latest_score"
    schema = (
        f"{PARTNER} string, file_date date, id string, file_name string, score bigint, "
        "text_digest binary, source_file string, revision int"
    )

    def transform(self, deliveries: DataFrame) -> DataFrame:
        return filter_valid_reports(filter_with_partner(deliveries)).withColumn(
            "source_file", F.col("_metadata.file_path")
        )

    def delta(self, batch: DataFrame, step: Step, scratch: ScratchSpace) -> DataFrame:
        scored = with_score(comparable_reports(batch)).select("*", text_digest())
        daily = get_latest_per_group(scored, PARTNER, "file_date").withColumn(
            "revision", F.lit(0)
        )
        incoming = scratch.stage(
            self.combine(daily).withColumn("key", F.struct(*DELIVERY_KEY))
        )

        stored = self.table.read().withColumn("key", F.struct(*DELIVERY_KEY))
        stored_matches = scratch.stage(
            stored.join(broadcast_if_small(incoming.select("key")), "key", "semi")
            .groupBy("key")
            .agg(
                F.max(F.struct("revision", "text_digest", "source_file")).alias("rival")
            )
        )
        unmatched = incoming.join(stored_matches, "key", "left_anti")
        conflicts = incoming.join(stored_matches, "key").filter(
            "text_digest != rival.text_digest"
        )
        return unmatched.unionByName(
            self._with_greater_text(conflicts).select(*unmatched.columns)
        )

    def combine(self, deltas: DataFrame) -> DataFrame:
        # Pre-aggregate to one row per partner and date to bound the window partition size.
        value_cols = (
            "id",
            "file_name",
            "revision",
            "score",
            "text_digest",
            "source_file",
        )
        newest_first = Window.partitionBy(PARTNER).orderBy(F.desc("file_date"))
        return (
            deltas.groupBy(PARTNER, "file_date")
            .agg(F.max(F.struct(*value_cols)).alias("last"))
            .select(
                PARTNER,
                "file_date",
                "last.*",
                F.row_number().over(newest_first).alias("age"),
            )
            .filter(F.col("age") <= 2)
        )

    def result(self) -> DataFrame:
        """Return one row per partner, with ``sharp_drop`` set if the score fell by 50 or more."""
        latest = F.max_by(F.struct("id", "file_date", "score"), "file_date")
        previous_score = F.max(F.when(F.col("age") == 2, F.col("score")))
        score_drop = F.coalesce(
            F.col("previous_score") - F.col("latest.score"), F.lit(0)
        )
        return (
            self.combine(self.table.read())
            .groupBy(PARTNER)
            .agg(latest.alias("latest"), previous_score.alias("previous_score"))
            .select(
                PARTNER,
                "latest.*",
                "previous_score",
                (score_drop >= SCORE_DROP_THRESHOLD).alias("sharp_drop"),
            )
        )

    def _with_greater_text(self, conflicts: DataFrame) -> DataFrame:
        """Keep the reports whose text sorts after that of the stored report with the same key."""
        files = conflicts.select(
            F.explode(F.array("source_file", "rival.source_file"))
        ).distinct()
        paths = [escape_glob(unquote(uri)) for (uri,) in files.collect()]
        if not paths:
            return conflicts
        digest_pair = F.array("text_digest", "rival.text_digest")
        digests = conflicts.select(F.explode(digest_pair).alias("digest"))
        texts = (
            self.spark.read.schema(DELIVERY_SCHEMA)
            .parquet(*paths)
            .select(text_digest().alias("digest"), TEXT)
            .join(broadcast_if_small(digests), "digest", "semi")
            .distinct()
        )
        is_greater = F.coalesce(
            F.col("own_text") > F.col("rival_text"),
            F.raise_error("a landed file has changed"),
        )
        return (
            conflicts.withColumn("rival_digest", F.col("rival.text_digest"))
            .join(texts.toDF("text_digest", "own_text"), "text_digest", "left")
            .join(texts.toDF("rival_digest", "rival_text"), "rival_digest", "left")
            .filter(is_greater)
            .withColumn("revision", F.col("rival.revision") + 1)
        )
