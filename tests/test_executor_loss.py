"""Jobs return the same rows when shuffle output is lost during execution."""

import threading

import pytest

from roster_analytics.catalog import JOBS
from tests.support.tables import assert_same_rows, run_reference_sql

# Spark aborts a stage after four failed attempts.
NUM_EXECUTOR_LOSSES = 3


@pytest.mark.parametrize("name", ["ballot_slot_history", "incremental_report_refresh"])
def test_lost_shuffle_output_is_recomputed(spark, sample_dir, name):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    job_finished = threading.Event()

    def simulate_executor_loss():
        for _ in range(NUM_EXECUTOR_LOSSES):
            if not job_finished.wait(0.7):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_thread = threading.Thread(target=simulate_executor_loss)
    fault_thread.start()
    try:
        actual = JOBS[name](spark, sample_dir).toArrow()
    finally:
        job_finished.set()
        fault_thread.join()
    assert_same_rows(actual, run_reference_sql(name, sample_dir))
