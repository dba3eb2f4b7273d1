"""Helpers for collecting Spark job metrics for a block of code."""

from contextlib import contextmanager, suppress
from types import SimpleNamespace
from uuid import uuid4

from py4j.protocol import Py4JJavaError


@contextmanager
def measuring(spark):
    """Yield a metrics object that is populated when the block exits.

    It holds the number of ``jobs`` and the ``read``, ``shuffled`` and ``written`` row counts.
    """
    sc = spark.sparkContext
    metrics = SimpleNamespace(group=uuid4().hex)
    sc.setJobGroup(metrics.group, "measured")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs, stages = _get_jobs_and_stages(sc, metrics.group)
    metrics.jobs = len(jobs)
    metrics.read = sum(stage.inputRecords() for stage in stages)
    metrics.shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.written = sum(stage.outputRecords() for stage in stages)


def max_task_shuffle_read_rows(spark, job_group):
    """Return the maximum number of shuffle rows read by any task in the job group."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    max_rows = 0
    for stage in _get_jobs_and_stages(spark.sparkContext, job_group)[1]:
        tasks = status_store.taskList(
            stage.stageId(), stage.attemptId(), stage.numTasks() + 1
        )
        for task in map(tasks.apply, range(tasks.size())):
            max_rows = max(
                max_rows, task.taskMetrics().get().shuffleReadMetrics().recordsRead()
            )
    return max_rows


def _get_jobs_and_stages(sc, job_group):
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    stages = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In a long session the status store evicts skipped stages first. They did no work,
        # so they are safe to ignore.
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage_id))
    assert stages, "Spark has no record of the block's stages"
    return jobs, stages
