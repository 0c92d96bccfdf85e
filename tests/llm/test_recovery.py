"""Verify that operators that materialize intermediate results return the same rows after task retries."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from playtally.llm import queries


def kill_tasks(spark, done, every=4):
    """Kill about one in `every` task attempts until `done` is set, and return how many were killed while running."""
    sc = spark.sparkContext._jsc.sc()
    next_kill_id = 0
    num_killed = 0
    while not done.wait(0.05):
        if (latest_task_id := sc.taskScheduler().nextTaskId() - 1) >= next_kill_id:
            num_killed += sc.killTaskAttempt(latest_task_id, False, "lost on purpose")
            next_kill_id = latest_task_id + every
    return num_killed


@pytest.mark.parametrize(
    "query",
    [
        queries.token_file_round_trip,
        queries.near_duplicate_documents,
        queries.benchmark_leaks,
    ],
)
def test_results_are_unchanged_after_task_retries(spark, data_root, query):
    data_dir = f"{data_root}/sf0.01"
    done = threading.Event()
    expected = sorted(query(spark, data_dir).collect())
    with ThreadPoolExecutor(1) as pool:
        kill_future = pool.submit(kill_tasks, spark, done)
        try:
            actual = sorted(query(spark, data_dir).collect())
        finally:
            done.set()
    assert kill_future.result() > 0 and expected and actual == expected
