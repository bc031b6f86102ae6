"""Data skew detection and skew-tolerant joins.

A *chunk* is the number of rows from one group that a single task should process: a quarter of an
average shuffle partition. Groups of two or more chunks are *hot*. They are detected by sampling,
which affects only the partitioning and never the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Spark config keys that override the chunk size, the rows per task and the broadcast threshold.
CHUNK_ROWS_SETTING = "spark.tickloom.chunkRows"
TASK_ROWS_SETTING = "spark.tickloom.taskRows"
BROADCAST_BYTES_SETTING = "spark.tickloom.broadcastBytes"

# Maximum chunks per input, which bounds the size of any table with one row per hot chunk.
MAX_CHUNKS = 500_000

GLOBAL_GROUP_KEY = "_only_group"

_MIN_CHUNK_ROWS = 20_000
_MAX_CHUNK_ROWS = 2_000_000
_TASK_ROWS = 250_000
_CHUNKS_PER_PARTITION = 4
_SAMPLED_PER_CHUNK = 20
_BROADCAST_BYTES = 128 * 2**20
_BYTES_PER_VALUE = 24


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_chunk_size(spark: SparkSession, row_count: int) -> int:
    """Return the number of rows per chunk for an input of ``row_count`` rows."""
    target_size = row_count // (_CHUNKS_PER_PARTITION * get_shuffle_partitions(spark))
    default_size = min(max(target_size, _MIN_CHUNK_ROWS), _MAX_CHUNK_ROWS)
    configured_size = int(spark.conf.get(CHUNK_ROWS_SETTING, str(default_size)))
    return max(configured_size, row_count // MAX_CHUNKS + 1)


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to split ``row_count`` rows into bounded partitions."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_TASK_ROWS)))
    return min(row_count // rows_per_task + 1, MAX_CHUNKS)


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition by ``keys``, scaling the partition count to the estimated ``row_count``.

    Sorts and aggregations on those keys then use more tasks as the input grows, not larger ones.
    An input that fits in one task is returned unchanged.
    """
    task_count = get_task_count(rows.sparkSession, row_count)
    if task_count == 1:
        return rows
    return rows.repartition(
        max(task_count, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def as_one_group(rows: DataFrame) -> DataFrame:
    """Add a constant ``GLOBAL_GROUP_KEY`` column so that all rows form a single group."""
    # Spark would constant-fold a plain literal and plan joins on it as nested loop joins.
    return rows.withColumn(GLOBAL_GROUP_KEY, explode(lit([0])))


def broadcast_per_chunk(rows: DataFrame) -> DataFrame:
    """Eagerly collect a table of at most one narrow row per hot chunk and mark it for broadcast."""
    return broadcast(rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema))


def sample_chunks(
    rows: DataFrame, chunk_size: int, input_fraction: float = 1.0
) -> tuple[DataFrame, int]:
    """Return a small random sample and the number of sampled rows that represent one chunk.

    If ``rows`` is already a sample, ``input_fraction`` is its fraction of the full input.
    """
    samples_per_chunk = min(_SAMPLED_PER_CHUNK, chunk_size)
    return (
        rows.sample(
            min(samples_per_chunk / chunk_size / input_fraction, 1.0), seed=chunk_size
        ),
        samples_per_chunk,
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    row_bytes = lit(_BYTES_PER_VALUE * len(rows.columns))
    for field in rows.schema:
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_bytes += coalesce(octet_length(to_json(field.name)), lit(0))
        elif isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += coalesce(octet_length(field.name), lit(0))
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run a sort-merge join that salts each hot key with one salt value per chunk."""
    row_count = rows.count()
    chunk_size = get_chunk_size(rows.sparkSession, row_count)
    sample, samples_per_chunk = sample_chunks(rows.select(*keys), chunk_size)
    chunk_counts = sample.groupBy(*keys).agg(
        floor(count("*") / samples_per_chunk).alias("_salts")
    )
    hot_keys = broadcast_per_chunk(chunk_counts.where(col("_salts") >= 2))
    salt_count = coalesce("_salts", lit(1))
    hashable_cols = (
        to_json(name) if "map<" in dtype else name for name, dtype in rows.dtypes
    )
    salt = pmod(xxhash64(*hashable_cols), salt_count)
    all_salts = explode(sequence(lit(0), salt_count - 1))
    salted = rows.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_salts")
    replicated = (
        lookup.join(hot_keys, keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    salted, replicated = (
        repartition_by_keys(side, [*keys, "_salt"], row_count)
        for side in (salted, replicated)
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per join key, handling key skew in ``rows``.

    The lookup is scanned first to estimate its size, so it should be stored or materialized. It is
    broadcast if small enough; otherwise both sides are shuffled with the hot keys salted.
    """
    if not keys:
        return lookup_join(
            *map(as_one_group, (rows, lookup)), [GLOBAL_GROUP_KEY], how
        ).drop(GLOBAL_GROUP_KEY)
    broadcast_threshold = int(
        rows.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES))
    )
    if _estimate_size_bytes(lookup) <= broadcast_threshold:
        return rows.join(broadcast(lookup), list(keys), how)
    return _salted_join(rows, lookup, list(keys), how)
