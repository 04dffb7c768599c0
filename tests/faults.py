"""Fault injection that simulates executor loss in a local Spark session."""

import contextlib
import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from tests.plans import executed


@contextlib.contextmanager
def losing_shuffle_output(spark: SparkSession, every_jobs: int = 2) -> Iterator[None]:
    """Unregister all shuffle output while the block's jobs run, and assert that a fetch failure occurred.

    Each job is disrupted at most once, because Spark aborts a stage after a few failed attempts.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()

    def inject_faults() -> None:
        last_disrupted_job_id = -every_jobs
        while not stop_event.wait(0.005):
            if (active_job_ids := status_tracker.getActiveJobsIds()) and min(
                active_job_ids
            ) >= last_disrupted_job_id + every_jobs:
                map_output_tracker.removeOutputsOnExecutor("driver")
                last_disrupted_job_id = max(active_job_ids)

    with executed(spark) as event_log, ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    assert any(
        task["Task End Reason"]["Reason"] == "FetchFailed"
        for task in event_log.of_kind("TaskEnd")
    )
