"""Tests that results are unchanged by repeated loss of shuffle output, which simulates executor failures."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from barwright.llm.jobs import language_model_scores
from corpus_pipeline import run
from tests.compare import assert_same_rows


def run_with_shuffle_loss(spark, action):
    """Run ``action``, dropping all shuffle output once per job. Return its result and the number of retried stages."""
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    status_tracker, affected_job_ids = spark.sparkContext.statusTracker(), set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        # A stage is retried only if the shuffle output is lost before its tasks have fetched their input.
        while wait([future], timeout=0.001).not_done:
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                map_output_tracker.removeOutputsOnExecutor("driver")
                affected_job_ids |= new_job_ids
    stages = [
        status_tracker.getStageInfo(stage_id)
        for job_id in affected_job_ids
        for stage_id in status_tracker.getJobInfo(job_id).stageIds
    ]
    return future.result(), sum(stage.currentAttemptId > 0 for stage in stages if stage)


@pytest.mark.parametrize("job", [language_model_scores, run])
def test_recomputes_lost_shuffle_output_with_same_result(spark, sample_dir, job):
    expected = job(spark, sample_dir).toArrow()
    actual, n_retried_stages = run_with_shuffle_loss(
        spark, lambda: job(spark, sample_dir).toArrow()
    )
    assert n_retried_stages > 0
    assert_same_rows(spark.createDataFrame(actual), expected)
