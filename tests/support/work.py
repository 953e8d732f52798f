"""Collect Spark task metrics for a block of code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with the block's ``tasks``, ``rows_read`` and ``rows_shuffled``."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def get_next_stage_id() -> int:
        return jvm_context.dagScheduler().nextStageId()

    first_stage_id = get_next_stage_id()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, get_next_stage_id()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                tasks=stage.numCompleteTasks(), rows_read=stage.inputRecords()
            )
            metrics.update(rows_shuffled=stage.shuffleWriteRecords())
