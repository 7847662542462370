"""Helpers for capturing Spark task metrics, such as rows read and shuffled."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    jobs: int = 0
    read: int = 0
    shuffled: int = 0
    written: int = 0
    tasks: int = 0


@contextmanager
def capture_task_metrics(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Aggregate the task metrics of all stages that run inside the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = TaskMetrics()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    metrics.jobs = jvm_context.dagScheduler().numTotalJobs() - first_job_id
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, first_job_id + metrics.jobs),
    )
    status_store = jvm_context.statusStore()
    stages = {}
    for job in filter(None, jobs):
        # Long sessions evict skipped stages first. They ran no tasks, but no other stage may be missing.
        job_stages = {}
        for stage_id in job.stageIds:
            with suppress(Py4JJavaError):
                job_stages[stage_id] = status_store.lastStageAttempt(stage_id)
        completed_count = sum(
            stage.status().toString() == "COMPLETE" for stage in job_stages.values()
        )
        assert completed_count >= status_store.job(job.jobId).numCompletedStages()
        stages |= job_stages
    for stage in stages.values():
        metrics.written += stage.outputRecords()
        metrics.tasks += stage.numCompleteTasks()
        metrics.read += stage.inputRecords()
        metrics.shuffled += stage.shuffleWriteRecords()
