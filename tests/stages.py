"""Capture task counts and shuffle metrics for Spark stages."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StageMetrics:
    n_tasks: int
    rows_received: int
    rows_sent: int
    bytes_sent: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in sorted({stage_id for job in jobs for stage_id in job.stageIds}):
        if (info := tracker.getStageInfo(stage_id)) and info.numCompletedTasks:
            attempt = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            shuffle_metrics = (
                attempt.shuffleReadRecords(),
                attempt.shuffleWriteRecords(),
                attempt.shuffleWriteBytes(),
            )
            stages.append(StageMetrics(info.numTasks, *shuffle_metrics))
