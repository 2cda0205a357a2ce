"""Capture Spark metrics for a block of test code."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the record count of each shuffle written inside the block."""
    sc, counts = spark.sparkContext._jsc.sc(), []
    first_stage_id = sc.dagScheduler().nextStageId()
    yield counts
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id) is not None:
            counts.append(
                sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            )
    counts[:] = filter(None, counts)
