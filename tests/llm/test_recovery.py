"""Test that operators which reuse a shuffle return the same rows when shuffle files are lost between reads."""

import threading
from contextlib import contextmanager

import pytest

from tablehaul import llm
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    generate_overlapping_texts,
)
from tests.support import assert_same_rows

TEXTS = [
    *generate_overlapping_texts(1),
    *EDGE_CASE_TEXTS,
    *(f"{prose(80, i % 5)} ending{i}" for i in range(20)),
]


def leaks(docs):
    benchmark_df = documents(
        docs.sparkSession, [prose(30, 1), prose(30, 99)]
    ).withColumnRenamed("doc_id", "item_id")
    return llm.contamination_report(docs, benchmark_df)


def mixture(docs):
    return llm.mix_sources(
        docs.selectExpr("*", "doc_id % 3 AS source"),
        [llm.Level("source", {"0": 3})],
        slice_rows=4,
    )


OPERATORS = {
    "passages": lambda docs: llm.remove_repeated_passages(docs, block_bytes=20_000),
    "bytes": lambda docs: llm.remove_repeated_bytes(docs, block_bytes=20_000),
    "groups": lambda docs: llm.near_duplicate_groups(docs, block_bytes=20_000),
    "leaks": leaks,
    "mixture": mixture,
}


@contextmanager
def losing_shuffle_files(spark, during_jobs):
    """Simulate shuffle file loss by telling the scheduler that the worker hosting all shuffle files was removed.

    A failure is injected during each job in ``during_jobs`` (1-based). Yields a list of the jobs affected so far.
    """
    sc = spark.sparkContext._jsc.sc()
    scheduler = sc.dagScheduler()
    host = sc.env().blockManager().blockManagerId().host()
    initial_job_count = scheduler.numTotalJobs()
    stop_event = threading.Event()
    affected_jobs = []

    def inject_failures():
        for job in during_jobs:
            while scheduler.numTotalJobs() < initial_job_count + job:
                if stop_event.wait(0.01):
                    return
            scheduler.workerRemoved("worker", host, "lost for the test")
            affected_jobs.append(job)

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield affected_jobs
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_shuffle_file_loss_does_not_change_results(spark, operator):
    expected = operator(documents(spark, TEXTS)).collect()
    with losing_shuffle_files(spark, during_jobs=(4, 7, 9, 14, 22)) as affected_jobs:
        recovered = operator(documents(spark, TEXTS)).collect()
    assert len(affected_jobs) > 1 and recovered
    assert_same_rows(recovered, expected)
