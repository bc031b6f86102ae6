"""Helpers for configuring Spark sessions, running tests concurrently and reading task metrics."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark import TaskContext

from tickloom.operators.skew import BROADCAST_BYTES_SETTING, CHUNK_ROWS_SETTING

SMALL_CHUNK_NO_BROADCAST_CONF = {CHUNK_ROWS_SETTING: "12", BROADCAST_BYTES_SETTING: "0"}


def session_with(spark, conf):
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def run_cases_concurrently(request, run_case):
    """Call ``run_case(case)`` for each selected test using the calling module-scoped fixture.

    Cases run concurrently because small Spark jobs leave most cores idle.
    Returns a dict mapping each case to its future.
    """
    cases = {
        item.callspec.params["case"]: None
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_case, case) for case in cases}


@contextmanager
def measured_work(spark):
    """Collect row counts for the Spark tasks run inside the ``with`` block.

    On exit, ``read`` and ``wrote`` hold the total input and output rows, and ``most_shuffled``
    holds the maximum number of shuffle rows read by a single task.
    """
    scala_context = spark.sparkContext._jsc.sc()
    stats = SimpleNamespace(read=0, wrote=0, most_shuffled=0)

    def create_stage_id_rdd():
        return spark.sparkContext.range(1, numSlices=1).map(
            lambda _: TaskContext.get().stageId()
        )

    start_stage_id = create_stage_id_rdd().first()
    yield stats
    end_stage_id = create_stage_id_rdd().first()
    scala_context.listenerBus().waitUntilEmpty()
    for stage_id in range(start_stage_id + 1, end_stage_id):
        tasks = scala_context.statusStore().taskList(stage_id, 0, 10_000)
        for index in range(tasks.size()):
            if (metrics_option := tasks.apply(index).taskMetrics()).isDefined():
                metrics = metrics_option.get()
                stats.read += metrics.inputMetrics().recordsRead()
                stats.wrote += metrics.outputMetrics().recordsWritten()
                shuffle_rows = metrics.shuffleReadMetrics().recordsRead()
                stats.most_shuffled = max(stats.most_shuffled, shuffle_rows)
