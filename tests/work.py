"""Helpers for collecting Spark input and shuffle metrics for a block of code."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def without_auto_broadcast(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled; explicit hints still apply."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of rows ``read`` and ``shuffled`` by the block's jobs, populated on exit."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
