"""Watch a folder for new or modified text files, such as pages overwritten by each fetch.

Spark's file source processes each path only once and would miss later versions. Instead, each
trigger lists the folder and loads the file versions not yet recorded in a tracking table.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import from_epoch_seconds
from tickloom.schemas import TIMESTAMP, TableSpec
from tickloom.session import materialize
from tickloom.sources.files import require_input
from tickloom.sources.store import Store
from tickloom.sources.symbol_files import file_id
from tickloom.streaming.runner import start_stream

FILES_PER_LOAD = 100_000


def _escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that Spark reads it as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def watch_folder(
    store: Store,
    name: str,
    folder: str,
    load_files: Callable[[list[str]], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``load_files`` with the paths of new or modified files.

    ``load_files`` must be idempotent, as it may receive the same files again after a restart. A
    version that is overwritten before the next trigger is never loaded.
    """
    spark = store.spark
    require_input(spark, folder, name.replace("_", " "))
    tracking_spec = TableSpec(
        name=f"loaded_{name}",
        columns={"file_id": "bigint", "path": "string", "modified": TIMESTAMP},
        key=("file_id",),
        time_column="modified",
    )

    def poll_folder(_: DataFrame, __: int) -> None:
        table = store.open(tracking_spec)
        files = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
        modified_at = from_epoch_seconds(unix_seconds("modificationTime"))
        current_files = files.select(
            file_id(), "_metadata.file_path", modified_at
        ).toDF(*tracking_spec.columns)
        loaded_files = table.read(table.partitions_of(current_files))
        new_files = materialize(
            current_files.join(loaded_files, "file_id", "left_anti")
        )
        if not new_files.isEmpty():
            paths = (
                _escape_glob_path(row.path)
                for row in new_files.orderBy("path").toLocalIterator()
            )
            while chunk := list(islice(paths, FILES_PER_LOAD)):
                load_files(chunk)
            table.append(new_files)

    trigger_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start_stream(store, name, trigger_stream, poll_folder, every)
