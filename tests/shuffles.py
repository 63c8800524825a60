"""Helpers that measure the input and shuffle record counts of a Spark action."""

from uuid import uuid4


def _capture_stages(spark, action) -> list:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_shuffled_records(spark, action) -> int:
    return sum(stage.shuffleWriteRecords() for stage in _capture_stages(spark, action))


def count_input_records(spark, action) -> int:
    """Count the rows read from files. Reading from a cache adds one record per cached batch."""
    return sum(stage.inputRecords() for stage in _capture_stages(spark, action))
