import threading

import pytest

from firmlake.session import run_concurrently


def test_jobs_run_concurrently_and_inherit_job_group(spark):
    start_barrier = threading.Barrier(2, timeout=30)
    job_groups = []

    def record_job_group(_):
        start_barrier.wait()
        job_groups.append(spark.sparkContext.getLocalProperty("spark.jobGroup.id"))

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "monthly")
    run_concurrently(spark, record_job_group, ["one", "other"])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["monthly", "monthly"]


def test_error_is_raised_after_other_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda n: results.append(spark.range(4 // n).count()), [0, 2]
        )
    assert results == [2]
