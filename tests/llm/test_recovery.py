"""Results must not change when shuffle output is lost, e.g. after an executor failure."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from firmlake.llm import language_model, line_dedup, mixing, packing, queries, simhash
from tests.llm.corpus import DOCUMENTS_SCHEMA, TextGenerator, with_edge_case_rows
from tests.support.tables import assert_same_rows

OPERATORS = {
    "line_dedup": line_dedup.without_repeated_lines,
    "simhash": simhash.near_duplicates,
    "packing": lambda df: packing.pack(df).drop("ids"),
    "backoff": lambda df: language_model.score_documents(df).drop("n_matched"),
    "mixing": lambda df: mixing.mix(df, queries.MIX),
}


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all shuffle output once per job and assert that Spark recomputed a stage."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = threading.Event()
    affected_jobs = set()

    def inject_shuffle_loss():
        while not stop_event.wait(0.005):
            if new_jobs := set(status_tracker.getActiveJobsIds()) - affected_jobs:
                affected_jobs.update(new_jobs)
                map_output_tracker.removeOutputsOnExecutor("driver")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()

    def count_executed_stages(job_id):
        stages = map(
            status_tracker.getStageInfo, status_tracker.getJobInfo(job_id).stageIds
        )
        return sum(bool(stage and stage.numCompletedTasks) for stage in stages)

    # AQE submits each stage as its own job, so a job that ran two stages recomputed one.
    assert max(map(count_executed_stages, affected_jobs)) > 1


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, table, settings, operator
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    generator = TextGenerator(1)
    originals = [generator.prose(200) for _ in range(40)]
    texts = [generator.mistyped(text, generator.randrange(3)) for text in originals * 3]
    rows = [
        (*row, ["a", "b", None][n % 3])
        for n, row in enumerate(with_edge_case_rows(texts))
    ]
    documents_df = table(rows, f"{DOCUMENTS_SCHEMA}, source string")
    with losing_shuffle_output(spark):
        recovered_rows = operator(documents_df).collect()
    assert_same_rows(operator(documents_df), recovered_rows)
