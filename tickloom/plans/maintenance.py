"""Maintenance jobs: purge expired run logs, compact ticks and list superseded files."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tickloom.functions.clock import moment, wall_clock_now
from tickloom.operators.quality import deduplicate_quotes
from tickloom.schemas import COLLECTION_LOGS, PRICE_TICKS
from tickloom.session import materialize
from tickloom.sources.files import FileSystem
from tickloom.sources.store import Store

COMPACT_TICKS = replace(
    PRICE_TICKS,
    name="compact_ticks",
    columns={**PRICE_TICKS.columns, "copies": "bigint"},
    lineage={},
)


def purge_logs(
    store: Store, now: datetime | None = None, retention_days: int = 30
) -> DataFrame:
    """Delete run logs whose age in whole days exceeds ``retention_days``.

    Only the weekly partition containing the cutoff is rewritten. Returns ``removed_rows``,
    ``kept_rows`` and the ``oldest_kept`` timestamp per collector.
    """
    cutoff = (now or wall_clock_now()) - timedelta(days=retention_days + 1)
    is_expired = col("collection_time") <= moment(cutoff)
    table = store.open(COLLECTION_LOGS)
    old_partitions = table.partitions(last=cutoff.date())
    expired = table.read(old_partitions).where(is_expired)
    removed_counts = materialize(
        expired.groupBy("collector_id").agg(count("*").alias("removed_rows"))
    )
    if not removed_counts.isEmpty():
        cutoff_week_logs = table.read([table.partition_of(cutoff.date())])
        table.replace(
            cutoff_week_logs.where(~is_expired), old_partitions, table.last_id()
        )
    retained_stats = (
        table.read()
        .groupBy("collector_id")
        .agg(
            count("*").alias("kept_rows"), F.min("collection_time").alias("oldest_kept")
        )
    )
    return removed_counts.join(retained_stats, "collector_id", "full").fillna(
        0, ["removed_rows", "kept_rows"]
    )


def compact_tick_table(store: Store) -> DataFrame:
    """Overwrite the ``compact_ticks`` table with deduplicated quotes, and return it."""
    table = store.open(COMPACT_TICKS)
    table.replace(deduplicate_quotes(store.read(PRICE_TICKS)))
    return table.read()


def list_superseded_folders(store: Store) -> DataFrame:
    """Return each ``folder`` of superseded files with its size in ``bytes``, largest first.

    These folders are never read again, so the store's operator can delete them at any time.
    """
    fs = FileSystem(store.spark, store.root)
    patterns = ("_writes/*/{latest,[0-9]*}/old", "{extracts,staging}/_superseded/*")
    folder_sizes = [
        entry for pattern in patterns for entry in fs.sizes(f"{store.root}/{pattern}")
    ]
    return store.spark.createDataFrame(
        folder_sizes, "folder string, bytes long"
    ).orderBy(desc("bytes"))
