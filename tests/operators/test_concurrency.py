import threading

import pytest

from roster_analytics.operators.concurrency import run_concurrently


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def action():
        barrier.wait()
        return sc.getLocalProperty("spark.scheduler.pool")

    sc.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        assert run_concurrently(spark, action, action) == ["nightly", "nightly"]
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)


def test_exception_propagates_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
