"""Ingest quotes into the tick table from saved pages and staging lines.

Every tick records its source page or line as lineage. This makes each job idempotent after an
interruption, while preserving identical quotes from different pages or lines. Every run (the
pages of one ``run_id`` or the lines of one file) is recorded in ``collection_logs``.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, when, xxhash64

from tickloom.operators.constraints import filter_accepted, filter_rejected
from tickloom.operators.quotes import parse_lines, parse_pages, compute_run_outcomes
from tickloom.plans.writes import insert_if_absent, insert_with_new_ids
from tickloom.schemas import (
    COLLECTION_LOGS,
    PAGE_SNAPSHOTS,
    PRICE_TICKS,
    QUOTE_COLUMNS,
    QUOTE_LINES,
    TableSpec,
)
from tickloom.session import materialize, run_concurrently
from tickloom.sources.files import FileSystem
from tickloom.sources.pages import read_pages
from tickloom.sources.staging import read_staging_files, write_staging_files
from tickloom.sources.store import Store

PAGE_QUARANTINE = TableSpec(
    name="page_quarantine",
    columns={**PAGE_SNAPSHOTS, "price_text": "string", "reject_reason": "string"},
    key=("snapshot_id", "file_id"),
    lineage={"file_id": "bigint"},
    time_column="fetched_at",
    period="month",
)

LINE_QUARANTINE = TableSpec(
    name="line_quarantine",
    columns={**QUOTE_LINES, "reject_reason": "string"},
    key=("file_id", "line_no"),
    time_column="received_at",
    period="month",
)

# Per run kind, maps the run id, input id and timestamp columns to their common names.
_RUN_COLUMNS = {
    "pages": {"run_id": "source_id", "snapshot_id": "input_id", "fetched_at": "time"},
    "lines": {"file_id": "source_id", "line_no": "input_id", "received_at": "time"},
}


def validate_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into a quote or a reject reason. Only rejected pages retain their HTML.

    Pages read from a table rather than from individual files get ``file_id`` 0.
    """
    if "file_id" not in pages.columns:
        pages = pages.withColumn("file_id", lit(0).cast("long"))
    parsed = parse_pages(pages).select(*PAGE_QUARANTINE.stored_columns, *QUOTE_COLUMNS)
    return parsed.withColumn(
        "html", when(col("reject_reason").isNotNull(), col("html"))
    )


def summarize_runs(verdicts: DataFrame, kind: str) -> DataFrame:
    """Aggregate validated 'pages' or 'lines' into one outcome per run, and materialize it."""
    aliased_columns = (
        col(name).alias(alias) for name, alias in _RUN_COLUMNS[kind].items()
    )
    runs = compute_run_outcomes(
        verdicts.select(*aliased_columns, "file_id", "reject_reason")
    )
    return materialize(runs.withColumn("run_kind", lit(kind)))


def log_runs(
    store: Store, runs: DataFrame, duration_seconds: float, collector_id: int = 0
) -> None:
    """Append the runs that aren't logged yet. A run spanning batches gets one row per batch."""
    run_metadata = {
        "collector_id": lit(collector_id),
        "execution_time_seconds": lit(duration_seconds),
    }
    key = ["source_id", "run_kind", "input_digest"]
    table = store.open(COLLECTION_LOGS)
    insert_if_absent(
        table, runs.withColumns(run_metadata), key, number_by=["collection_time", *key]
    )


def _stage_accepted_quotes(store: Store, verdicts: DataFrame) -> None:
    digest = verdicts.agg(F.hex(bit_xor(xxhash64(*PAGE_QUARANTINE.key)))).first()[0]
    folder = store.staging_path(f"pages-{digest or 0}")
    if not FileSystem(store.spark, folder).exists(folder):
        write_staging_files(filter_accepted(verdicts), folder, "snapshot_id")


def store_pages(store: Store, verdicts: DataFrame, collector_id: int = 0) -> DataFrame:
    """Stage and append accepted quotes, quarantine rejected pages, and log the runs.

    ``verdicts`` is the materialized output of :func:`validate_pages`.
    """
    start_time = time.monotonic()
    key = PAGE_QUARANTINE.key
    quotes = filter_accepted(verdicts).select(*key, "symbol", *QUOTE_COLUMNS)
    inserted_ticks, runs, _, _ = run_concurrently(
        store.spark,
        [
            lambda: insert_with_new_ids(
                store.open(PRICE_TICKS), quotes, key, ["tick_time", *key]
            ),
            lambda: summarize_runs(verdicts, "pages"),
            lambda: _stage_accepted_quotes(store, verdicts),
            lambda: insert_if_absent(
                store.open(PAGE_QUARANTINE), filter_rejected(verdicts)
            ),
        ],
    )
    log_runs(store, runs, time.monotonic() - start_time, collector_id)
    return inserted_ticks


def collect(store: Store, pages: DataFrame, collector_id: int = 0) -> DataFrame:
    """Ingest saved pages and return the inserted ticks. Invalid pages don't fail the job.

    The accepted quotes are also written as staging files for other stores to load, in a folder
    named after a hash of the page keys.
    """
    return store_pages(store, materialize(validate_pages(pages)), collector_id)


def collect_files(store: Store, folder: str, collector_id: int = 0) -> DataFrame:
    """Run :func:`collect` on a folder of page files. An overwritten file counts as a new page."""
    return collect(store, read_pages(store.spark, folder), collector_id)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a quote or a reject reason. Only rejected lines retain their text."""
    parsed = parse_lines(lines.drop("path") if "split_no" in lines.columns else lines)
    is_rejected = col("reject_reason").isNotNull()
    return parsed.withColumn("raw_line", when(is_rejected, col("raw_line")))


def quarantine_lines(store: Store, verdicts: DataFrame) -> None:
    """Write rejected lines to the quarantine table with their raw text and reject reason."""
    insert_if_absent(store.open(LINE_QUARANTINE), filter_rejected(verdicts))


def store_lines(store: Store, verdicts: DataFrame, collector_id: int = 0) -> DataFrame:
    """Append accepted quotes, quarantine rejected lines, and log each file as a run.

    ``verdicts`` holds materialized parsed lines. Ticks with the same timestamp are assigned ids
    in order of file path, if known, and line number.
    """
    start_time = time.monotonic()
    key = LINE_QUARANTINE.key
    file_order_column = "split_no" if "split_no" in verdicts.columns else "path"
    tiebreakers = [
        name for name in (file_order_column, *key) if name in verdicts.columns
    ]
    quotes = filter_accepted(verdicts).select(*tiebreakers, "symbol", *QUOTE_COLUMNS)
    inserted_ticks, runs, _ = run_concurrently(
        store.spark,
        [
            lambda: insert_with_new_ids(
                store.open(PRICE_TICKS), quotes, key, ["tick_time", *tiebreakers]
            ),
            lambda: summarize_runs(verdicts, "lines"),
            lambda: quarantine_lines(store, verdicts),
        ],
    )
    log_runs(store, runs, time.monotonic() - start_time, collector_id)
    return inserted_ticks


def load_lines(store: Store, lines: DataFrame, collector_id: int = 0) -> DataFrame:
    """Ingest staging lines and return the inserted ticks."""
    return store_lines(store, materialize(validate_lines(lines)), collector_id)


def load_files(
    store: Store, path: str, symbol: str | None = None, collector_id: int = 0
) -> DataFrame:
    """Run :func:`load_lines` on a folder of staging files, or on any file of a given ``symbol``."""
    return load_lines(
        store, read_staging_files(store.spark, path, symbol), collector_id
    )
