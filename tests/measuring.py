"""Capture Spark stage metrics: result size, peak memory, and shuffle, input and output rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    """Metrics summed over all tasks in a stage."""

    result_bytes: int
    peak_memory_bytes: int
    shuffled_rows: int
    read_rows: int
    written_rows: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = []
    start_stage_id = jvm_context.dagScheduler().nextStageId()
    yield metrics
    end_stage_id = jvm_context.dagScheduler().nextStageId()
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(start_stage_id, end_stage_id):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            totals = (
                stage.resultSize(),
                stage.peakExecutionMemory(),
                stage.shuffleWriteRecords(),
            )
            metrics.append(
                StageMetrics(*totals, stage.inputRecords(), stage.outputRecords())
            )
