"""Spark session setup, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import contextvars
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.files import FileSystem, unique_name

Result = TypeVar("Result")

# None of these settings affect results. The startup settings reduce per-job overhead, since one
# application runs many small plans and does not need per-session class loaders.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied unless already set. These optimize skewed joins, list a year of daily partitions without
# launching a Spark job, and keep streaming state off-heap.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_scope_folder: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scope", default=None
)


def get_spark(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings.

    If ``master`` is omitted, the value from spark-submit is used.
    """
    builder = SparkSession.builder.appName("tickloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session, which has no other machines, may leave it unset.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for output that persists after the session ends."""
    return f"{get_shared_folder(spark)}/{prefix}-{unique_name()}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data that :func:`materialize` wrote within this context."""
    shared_folder = get_shared_folder(spark)
    folder, cleanup = FileSystem(spark, shared_folder).temporary_folder(shared_folder)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        cleanup()


def _new_scratch_path(spark: SparkSession) -> str:
    folder = _scope_folder.get()
    if folder is None:
        shared_folder = get_shared_folder(spark)
        folder, _ = FileSystem(spark, shared_folder).temporary_folder(shared_folder)
    return f"{folder}/{unique_name()}"


def _write_and_read_back(df: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and return a DataFrame backed by those files.

    Unlike caching, this survives executor loss, truncates lineage and gives the planner accurate
    size statistics. The files are kept until the enclosing :func:`scratch_scope` ends, or until
    Spark exits if there is none. The result is bound to ``spark``, by default ``df.sparkSession``.
    """
    spark = spark or df.sparkSession
    return _write_and_read_back(df, _new_scratch_path(spark), spark)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate tables."""
    path = _new_scratch_path(spark)
    with scratch_scope(spark):
        return _write_and_read_back(build_df(), path, spark)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit_properties(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
