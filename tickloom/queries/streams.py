"""Queries that run each streaming job over all dataset files and return its final table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.operators.exchanges import with_exchange_name
from tickloom.queries.common import null_if_new_row, create_scratch_store
from tickloom.schemas import (
    BAR_COLUMNS,
    DAILY_SUMMARIES,
    EXCHANGE_PRICES,
    EXCHANGES,
    PRICE_TICKS,
    QUOTE_COLUMNS,
)
from tickloom.sources.datasets import read_delivered, stream_table
from tickloom.streaming import (
    alerts,
    bursts,
    divergence,
    ingest,
    jumps,
    sliding,
    summaries,
)

_BAR_OUTPUT_COLUMNS = (*DAILY_SUMMARIES.key, *BAR_COLUMNS)


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "price_ticks")


def stream_collect_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming page snapshots into ticks and store each exactly once."""
    store = create_scratch_store(spark, data_dir)
    pages = stream_table(spark, data_dir, "page_snapshots")
    ingest.start_page_collection(store, pages).awaitTermination()
    return store.read(PRICE_TICKS).select("snapshot_id", "id", "symbol", *QUOTE_COLUMNS)


def stream_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming staging CSV lines into ticks and store each exactly once."""
    store = create_scratch_store(spark, data_dir)
    lines = stream_table(spark, data_dir, "quote_lines")
    ingest.start_line_loading(store, lines).awaitTermination()
    return store.read(PRICE_TICKS).select(
        "file_id", col("line_no").cast("int"), "symbol", *QUOTE_COLUMNS
    )


def stream_exchange_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, deduplicate and store quotes from the streaming exchange feed."""
    store = create_scratch_store(spark, data_dir, "exchanges")
    feed = stream_table(spark, data_dir, "exchange_prices")
    ingest.start_feed_loading(store, feed).awaitTermination()
    return with_exchange_name(
        store.read(EXCHANGE_PRICES), store.read(EXCHANGES)
    ).select(
        "id",
        "exchange_id",
        "exchange_name",
        "symbol",
        "tick_time",
        "price_usd",
        "volume_24h",
    )


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars from the ticks that arrived before each date's 23:55 cutoff."""
    store = create_scratch_store(spark, data_dir)
    read_source_ticks = partial(
        read_delivered, spark, f"{data_dir}/price_ticks.parquet", "price_ticks"
    )
    summaries.start_nightly_summary(
        store, _ticks(spark, data_dir), read_source_ticks
    ).awaitTermination()
    summaries.flush_open_dates(store)
    return store.read(DAILY_SUMMARIES).select(*_BAR_OUTPUT_COLUMNS)


def stream_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert daily bars, updating earlier dates when late ticks arrive."""
    store = create_scratch_store(spark, data_dir, "daily_summaries")
    last_id = store.open(DAILY_SUMMARIES).last_id()
    summaries.start_summary_upkeep(store, _ticks(spark, data_dir)).awaitTermination()
    return store.read(DAILY_SUMMARIES).select(
        *_BAR_OUTPUT_COLUMNS, null_if_new_row("id", last_id)
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate alert rules after each micro-batch and return the final check's triggered alerts."""
    store = create_scratch_store(spark, data_dir, "price_alerts")
    alerts.start_alert_checks(store, _ticks(spark, data_dir)).awaitTermination()
    return alerts.latest_firings(store).drop("check_id", "checked_at")


def stream_sliding_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain bars per symbol over 24-hour windows that slide on the hour."""
    store = create_scratch_store(spark, data_dir)
    sliding.start_sliding_bars(store, _ticks(spark, data_dir)).awaitTermination()
    return store.read(sliding.SLIDING_BARS).drop("start_date")


def stream_tick_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of ticks seconds apart, which indicate repeated or runaway collection."""
    store = create_scratch_store(spark, data_dir)
    bursts.start_burst_detection(store, _ticks(spark, data_dir)).awaitTermination()
    return store.read(bursts.TICK_BURSTS).drop("price_date")


def stream_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect tick-to-tick price changes of 2% or more, correcting for late-arriving ticks."""
    store = create_scratch_store(spark, data_dir)
    jumps.start_jump_detection(store, _ticks(spark, data_dir)).awaitTermination()
    return store.read(jumps.PRICE_JUMPS).drop("price_date")


def stream_exchange_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which an exchange's price diverges from the collected price by more than 1%."""
    store = create_scratch_store(spark, data_dir)
    feed = stream_table(spark, data_dir, "exchange_prices")
    divergence.start_divergence_flags(
        store, feed, _ticks(spark, data_dir)
    ).awaitTermination()
    return store.read(divergence.DIVERGENCES)
