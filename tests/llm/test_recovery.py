"""Test that results are unchanged after a simulated executor failure loses tasks and shuffle outputs."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from spendstar.llm import queries
from spendstar.session import temporary_settings
from tests.helpers import to_tuples


@contextmanager
def losing_work(spark):
    """Periodically unregister all shuffle outputs and kill the most recent task.

    Each job is disrupted at most once, so none exhausts its retries, even on a slow machine.
    """
    sc = spark._jsc.sc()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event, disrupted_job_ids = Event(), set()

    def inject_failures():
        while not stop_event.wait(0.2):
            active_job_ids = set(status_tracker.getActiveJobsIds())
            if active_job_ids and active_job_ids.isdisjoint(disrupted_job_ids):
                disrupted_job_ids.update(active_job_ids)
                sc.env().mapOutputTracker().removeOutputsOnExecutor(
                    sc.env().executorId()
                )
                sc.killTaskAttempt(
                    sc.taskScheduler().nextTaskId() - 1, True, "lost for the test"
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    assert disrupted_job_ids


@pytest.mark.parametrize(
    "query", [queries.duplicate_groups, queries.shuffled_shards, queries.source_mix]
)
def test_results_are_unchanged_after_executor_failure(spark, corpus_dir, query):
    expected = sorted(to_tuples(query(spark, corpus_dir)))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), losing_work(spark):
        assert sorted(to_tuples(query(spark, corpus_dir))) == expected
