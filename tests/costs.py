"""Measure the cost of a block of code using Spark's stage metrics."""

import contextlib
import uuid
from collections.abc import Iterator
from types import SimpleNamespace

from pyspark.sql import SparkSession


@contextlib.contextmanager
def costs_of(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield metrics for the Spark jobs run inside the block, populated when it exits.

    ``shuffled_rows`` is the number of shuffle records written, ``moved_bytes`` is shuffle write plus output bytes,
    and ``task_bytes`` is the average peak execution memory per task in the stage where it is highest.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(n)
        for n in stage_ids
        if tracker.getStageInfo(n)
    ]
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.moved_bytes = sum(
        stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages
    )
    metrics.task_bytes = max(
        stage.peakExecutionMemory() / max(stage.numTasks(), 1) for stage in stages
    )
