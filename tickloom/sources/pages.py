"""Read and write page snapshots, stored as one UTF-8 file per page under ``symbol=NAME``.

A file or subfolder named ``fetched=UNIX_TIME`` or ``fetched=UNIX_TIME_ID`` encodes the fetch time
and optional snapshot ID.
"""

from __future__ import annotations

from datetime import tzinfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    unix_seconds,
)

from tickloom.functions.clock import (
    COLLECTOR_ZONE,
    HOUR,
    epoch_seconds,
    from_epoch_seconds,
)
from tickloom.sources.symbol_files import read_symbol_files, write_file_per_row


def save_pages(
    snapshots: DataFrame, folder: str, zone: tzinfo = COLLECTOR_ZONE
) -> None:
    """Overwrite ``folder`` with one file per page, containing its HTML and a trailing newline."""
    fetch_label = concat_ws("_", epoch_seconds("fetched_at", zone), "snapshot_id")
    text = coalesce("html", lit(""))
    write_file_per_row(
        snapshots.withColumn("fetched", fetch_label), folder, text, "fetched"
    )


def save_latest_pages(
    snapshots: DataFrame, folder: str, zone: tzinfo = COLLECTOR_ZONE
) -> None:
    """Save only the latest page for each symbol, using :func:`save_pages`."""
    latest_page = F.max(struct("fetched_at", "snapshot_id", "html")).alias("page")
    save_pages(
        snapshots.groupBy("symbol").agg(latest_page).select("symbol", "page.*"),
        folder,
        zone,
    )


def read_pages(
    spark: SparkSession,
    source: str | list[str],
    symbol: str | None = None,
    zone: tzinfo = COLLECTOR_ZONE,
) -> DataFrame:
    """Read one row per page file, with the ``page_snapshots`` schema plus ``file_id``.

    The fetch time and snapshot ID are parsed from the path, falling back to the file's
    modification time and ID. ``source_url`` is the file's URI, and each clock hour is one run.
    """
    path_pattern = r".*/fetched=(-?[0-9]+)(?:_(-?[0-9]+))?(?:/|\z)"
    fetch_time, snapshot_id = (
        regexp_extract("path", path_pattern, group).try_cast("long") for group in (1, 2)
    )
    files = read_symbol_files(spark, source, "saved pages", symbol, whole=True)
    return files.withColumn(
        "fetched", coalesce(fetch_time, unix_seconds("modified"))
    ).select(
        coalesce(snapshot_id, "file_id").alias("snapshot_id"),
        floor(col("fetched") / HOUR).alias("run_id"),
        "symbol",
        col("path").alias("source_url"),
        from_epoch_seconds("fetched", zone).alias("fetched_at"),
        regexp_replace("text", r"\n\z", "").alias("html"),
        "file_id",
    )
