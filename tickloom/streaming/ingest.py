"""Stateless streaming ingestion jobs, which deduplicate their input against the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.quotes import parse_lines
from tickloom.plans.collection import validate_pages, store_lines, store_pages
from tickloom.plans.exchanges import load_feed
from tickloom.sources.store import Store
from tickloom.streaming.runner import start_stream


def start_page_collection(
    store: Store, pages: DataFrame, every: str | None = None, collector_id: int = 0
) -> StreamingQuery:
    """Ingest each page as one tick or one quarantined row, and log each batch's runs."""

    def write_batch(validated_pages: DataFrame, _: int) -> None:
        store_pages(store, validated_pages, collector_id)

    return start_stream(store, "pages", validate_pages(pages), write_batch, every)


def start_line_loading(
    store: Store, lines: DataFrame, every: str | None = None, collector_id: int = 0
) -> StreamingQuery:
    """Ingest each line as one tick or one quarantined row, and log each batch's runs."""

    def write_batch(parsed_lines: DataFrame, _: int) -> None:
        store_lines(store, parsed_lines, collector_id)

    return start_stream(store, "lines", parse_lines(lines), write_batch, every)


def start_feed_loading(
    store: Store, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest exchange quotes, deduplicating redeliveries no matter how late they arrive."""
    return start_stream(
        store, "feed", feed, lambda batch, _: load_feed(store, batch), every
    )
