"""Distributed I/O for large numbers of small files on a file system mounted on every node.

Spark's file sources list and commit each file on the driver, and without Hadoop's native library
they spawn several processes per file written. Here, tasks list, read and write the files
directly, and the file listing is itself a DataFrame.

Task functions are nested so they are pickled by value and run on executors without this package.
"""

from __future__ import annotations

import os
import re
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    lit,
    struct,
    timestamp_millis,
)

from tickloom.session import materialize

FILES_PER_TASK = 20_000

_BYTES_PER_BATCH = 8 * 2**20

# Mirror Spark's readers: the names they skip, suffixes they decompress and characters they escape.
_HIDDEN_NAME_PATTERN = re.compile(r"\A\.|\A_[^=]*\Z|\._COPYING_\Z")
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"
_URI_ESCAPE_PATTERN = re.compile(r"[^\w!.~'()*,;:$&+=/@\-\xa0-\U0010ffff]|\s")


def _task_count(spark: SparkSession, file_count: int) -> int:
    min_tasks = file_count // FILES_PER_TASK + 1
    return max(min_tasks, min(file_count, spark.sparkContext.defaultParallelism))


def write_whole_files(files: DataFrame, root: str, file_count: int) -> None:
    """Create ``root`` and write each row's ``text`` plus a newline to ``folder``/part=N/``name``.

    N is the task's partition ID, which bounds folder size. Rows with the same path share a file.
    """

    def write_partition(batches):
        part_dir = f"part={TaskContext.get().partitionId()}"
        current_folder = None
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (folder, name), file_rows in groupby(rows, itemgetter(0, 1)):
            if folder != current_folder:
                os.makedirs(f"{root}/{folder}/{part_dir}", exist_ok=True)
                current_folder = folder
            # No O_TRUNC: task attempts write identical bytes and must not truncate each other's file.
            fd = os.open(
                f"{root}/{folder}/{part_dir}/{name}", os.O_WRONLY | os.O_CREAT, 0o666
            )
            with open(fd, "wb") as file:
                file.writelines(text + b"\n" for _, _, text in file_rows)
        yield from ()

    os.makedirs(root)
    files = files.select("folder", "name", col("text").cast("binary"))
    files = files.repartitionByRange(
        _task_count(files.sparkSession, file_count), "folder", "name"
    )
    files.sortWithinPartitions(*files.columns).mapInArrow(
        write_partition, "nothing int"
    ).collect()


def _list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``path`` of every non-hidden file under ``root``, one directory level per job."""

    def scan_entries(batches):
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            with os.scandir(folder) as entries:
                for entry in entries:
                    if not _HIDDEN_NAME_PATTERN.search(entry.name) and (
                        entry.is_dir() or entry.is_file()
                    ):
                        yield {"path": entry.path, "is_folder": entry.is_dir()}

    def list_children(batches):
        entries = scan_entries(batches)
        while chunk := list(islice(entries, FILES_PER_TASK)):
            yield pa.RecordBatch.from_pylist(chunk)

    folders = spark.range(1, numPartitions=1).select(lit(root).alias("path"))
    levels = []
    while True:
        level = materialize(
            folders.mapInArrow(list_children, "path string, is_folder boolean")
        )
        levels.append(level.where("NOT is_folder").select("path"))
        folders = level.where("is_folder").select("path")
        if not (folder_count := folders.count()):
            return reduce(DataFrame.union, levels)
        folders = folders.repartition(_task_count(spark, folder_count))


def read_whole_files(spark: SparkSession, root: str) -> DataFrame | None:
    """Read files under ``root`` as ``value`` and ``_metadata``, like Spark's wholetext reader.

    Return None if any file is compressed, since only Spark's reader can decompress it.
    """

    def read_partition(batches):
        rows, batch_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open(path, "rb", buffering=0) as file:
                mtime_ms, data = (
                    os.fstat(file.fileno()).st_mtime_ns // 10**6,
                    file.read(),
                )
            uri = "file:" + _URI_ESCAPE_PATTERN.sub(lambda match: quote(match[0]), path)
            rows.append({"address": uri, "millis": mtime_ms, "data": data})
            batch_bytes += len(uri) + len(data)
            if batch_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    paths = _list_files(spark, root)
    is_compressed = col("path").rlike(_COMPRESSED_SUFFIX_PATTERN)
    file_count, compressed_count = paths.agg(
        count("*"), count_if(is_compressed)
    ).first()
    if compressed_count:
        return None
    paths = paths.repartition(_task_count(spark, file_count), "path")
    files = paths.mapInArrow(
        read_partition, "address string, millis bigint, data binary"
    )
    metadata = struct(
        col("address").alias("file_path"),
        timestamp_millis("millis").alias("file_modification_time"),
        length("data").cast("long").alias("file_size"),
        lit(0).cast("long").alias("file_block_start"),
    )
    return files.where(length("data") > 0).select(
        col("data").cast("string").alias("value"), metadata.alias("_metadata")
    )
