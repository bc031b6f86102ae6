"""Queries that maintain and reconcile daily bars and build bars at other time granularities."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tickloom.operators import bars
from tickloom.plans import summaries
from tickloom.queries.common import AS_OF, null_if_new_row, create_scratch_store
from tickloom.schemas import BAR_COLUMNS, DAILY_SUMMARIES, OHLC_COLUMNS
from tickloom.sources.datasets import read_table

TODAY = AS_OF.date()
YESTERDAY = TODAY - timedelta(days=1)
TWO_DAYS_AGO = TODAY - timedelta(days=2)

_BAR_OUTPUT_COLUMNS = (*DAILY_SUMMARIES.key, *BAR_COLUMNS)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into OHLC, mean price, volume and price change per symbol and date."""
    return bars.daily_bars(read_table(spark, data_dir, "price_ticks"))


def daily_summary_upsert(
    spark: SparkSession, data_dir: str, day: date = YESTERDAY
) -> DataFrame:
    """Upsert one date's bars into the stored summaries, and return that date's stored rows."""
    store = create_scratch_store(spark, data_dir, "price_ticks", "daily_summaries")
    last_id = store.open(DAILY_SUMMARIES).last_id()
    stored_bars = summaries.summarize_day(store, day)
    return stored_bars.select(
        *_BAR_OUTPUT_COLUMNS,
        null_if_new_row("id", last_id),
        null_if_new_row("created_at", last_id),
    )


def weekly_summary_report(
    spark: SparkSession, data_dir: str, start: date | None = None, end: date = TODAY
) -> DataFrame:
    """Export a report of the stored bars in a date range, by default the last eight dates."""
    return summaries.export_summary_range(
        create_scratch_store(spark, data_dir, "daily_summaries"), start, end
    )


def summarize_and_alert(
    spark: SparkSession, data_dir: str, day: date = TWO_DAYS_AGO
) -> DataFrame:
    """Upsert one date's bars and evaluate all alerts.

    Return each symbol's bar, current price and triggered alert counts.
    """
    store = create_scratch_store(
        spark, data_dir, "price_ticks", "daily_summaries", "price_alerts"
    )
    results = summaries.run_summary_action(store, "all", day)
    alert_counts = (
        results["fired"]
        .groupBy("symbol")
        .agg(
            count_if(col("alert_type") == "ABOVE").alias("above_fired"),
            count_if(col("alert_type") == "BELOW").alias("below_fired"),
        )
    )
    prices = results["prices"].select("symbol", col("price_usd").alias("current_price"))
    return (
        results["bars"]
        .join(alert_counts, "symbol", "full")
        .join(prices, "symbol", "left")
        .select("symbol", *OHLC_COLUMNS, "current_price", "above_fired", "below_fired")
        .fillna(0, ["above_fired", "below_fired"])
    )


def scheduled_collect_and_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all pages into an empty store and build daily bars as of each date's 23:55 cutoff."""
    pages = read_table(spark, data_dir, "page_snapshots")
    return summaries.collect_and_summarize(
        create_scratch_store(spark, data_dir), pages
    ).select(
        *DAILY_SUMMARIES.key,
        "summarized_ticks",
        "missed_ticks",
        *OHLC_COLUMNS,
        "average_price",
    )


def backfill_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily bars for every date with ticks and return the full stored table."""
    store = create_scratch_store(spark, data_dir, "price_ticks", "daily_summaries")
    last_id = store.open(DAILY_SUMMARIES).last_id()
    summaries.backfill(store)
    stored_bars = store.read(DAILY_SUMMARIES)
    return stored_bars.select(
        *_BAR_OUTPUT_COLUMNS,
        null_if_new_row("id", last_id),
        null_if_new_row("created_at", last_id),
    )


def refresh_late_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and return the bars with ticks that arrived after the nightly summary."""
    store = create_scratch_store(spark, data_dir, "price_ticks", "daily_summaries")
    last_id = store.open(DAILY_SUMMARIES).last_id()
    return summaries.refresh_late_bars(store).select(
        *_BAR_OUTPUT_COLUMNS, "late_ticks", null_if_new_row("id", last_id)
    )


def reconcile_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored bars against ticks to find missing, stale and orphaned bars."""
    return bars.reconcile(
        read_table(spark, data_dir, "price_ticks"),
        read_table(spark, data_dir, "daily_summaries"),
    )


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored daily bars into weekly and monthly bars."""
    return bars.build_period_bars(read_table(spark, data_dir, "daily_summaries"))


def intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 15-minute, 1-hour and 4-hour bars for chart zoom levels."""
    return bars.intraday_bars(read_table(spark, data_dir, "price_ticks"))
