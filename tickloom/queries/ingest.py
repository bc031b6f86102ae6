"""Ingestion queries for page collection, staging loads and intermediate file formats."""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tickloom.functions.clock import epoch_seconds, from_epoch_seconds, start_of_day
from tickloom.operators.constraints import find_violations
from tickloom.operators.ordered import OrderedRows, sum_fold
from tickloom.operators.quotes import extract_raw_fields, parse_lines
from tickloom.plans import collection
from tickloom.queries.common import create_scratch_store
from tickloom.schemas import (
    COLLECTION_LOGS,
    EXCHANGE_PRICES,
    EXCHANGES,
    PRICE_ALERTS,
    PRICE_TICKS,
    QUOTE_COLUMNS,
)
from tickloom.session import materialize, new_output_path
from tickloom.sources import pages, staging
from tickloom.sources.datasets import read_table
from tickloom.sources.extracts import read_extract, write_extract


def collect_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one tick per page snapshot with a valid price, and return the new ticks."""
    store = create_scratch_store(spark, data_dir, "price_ticks")
    ticks = collection.collect(store, read_table(spark, data_dir, "page_snapshots"))
    return ticks.select("snapshot_id", "id", "symbol", *QUOTE_COLUMNS)


def collect_saved_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page to a file, ingest the directory, and return the new ticks."""
    pages_dir = new_output_path(spark, "pages")
    pages.save_pages(read_table(spark, data_dir, "page_snapshots"), pages_dir)
    ticks = collection.collect_files(
        create_scratch_store(spark, data_dir, "price_ticks"), pages_dir
    )
    return ticks.select("snapshot_id", "id", "symbol", *QUOTE_COLUMNS)


def transfer_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all ticks into an empty store through five-field staging files.

    ``tie_no`` ranks ticks with the same symbol and timestamp by their new ids, which preserve the
    original order.
    """
    store = create_scratch_store(spark, data_dir)
    staging_dir = new_output_path(spark, "staging")
    staging.write_staging_files(read_table(spark, data_dir, "price_ticks"), staging_dir)
    ticks = collection.load_files(store, staging_dir).select(
        "id", "symbol", *QUOTE_COLUMNS
    )
    # Tied ticks fall in the same hour, so the load's maximum hourly count bounds the group size.
    load_stats = store.open(PRICE_TICKS).note()
    ranked_ticks = OrderedRows.of(
        ticks,
        ["symbol", "tick_time"],
        ["id"],
        load_stats.get("row_count"),
        load_stats.get("most_per_hour"),
    ).through(tie_no=sum_fold(lit(1)))
    time_column, *value_columns = QUOTE_COLUMNS
    return ranked_ticks.frame().select(
        "id", "symbol", time_column, "tie_no", *value_columns
    )


def ingest_and_log_runs(
    spark: SparkSession, data_dir: str, collector_id: int = 0
) -> DataFrame:
    """Ingest all pending pages and staging lines, and return the full run log."""
    store = create_scratch_store(spark, data_dir, "collection_logs")
    collection.collect(
        store, read_table(spark, data_dir, "page_snapshots"), collector_id
    )
    collection.load_lines(
        store, read_table(spark, data_dir, "quote_lines"), collector_id
    )
    logs = store.open(COLLECTION_LOGS).read()
    return logs.select(
        coalesce("run_kind", lit("earlier")).alias("run_kind"),
        coalesce("source_id", "id").alias("source_id"),
        "id",
        "collector_id",
        "collection_time",
        "status",
        "records_processed",
        "error_message",
    )


def load_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle the received staging lines into files, load them, and return the new ticks."""
    store = create_scratch_store(spark, data_dir, "price_ticks")
    bundle_path = store.staging_path("received")
    staging.write_line_bundle(read_table(spark, data_dir, "quote_lines"), bundle_path)
    ticks = collection.load_lines(store, staging.read_line_bundle(spark, bundle_path))
    return ticks.select("file_id", "line_no", "id", "symbol", *QUOTE_COLUMNS)


def extract_page_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page snapshot's raw fields, matched price pattern and reject reason, if any."""
    return extract_raw_fields(read_table(spark, data_dir, "page_snapshots")).select(
        "snapshot_id",
        "price_text",
        "price_source",
        "change_text",
        "market_cap_text",
        "volume_text",
        "reject_reason",
    )


def quarantine_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid staging lines, and return them with their reject reasons."""
    store = create_scratch_store(spark, data_dir)
    parsed_lines = parse_lines(read_table(spark, data_dir, "quote_lines"))
    collection.quarantine_lines(
        store, materialize(parsed_lines.select(*collection.LINE_QUARANTINE.columns))
    )
    return store.read(collection.LINE_QUARANTINE).drop("received_at")


def collection_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log whether all, some or none of each run's pages had a valid price, and return the log.

    The logged duration is the time spent validating the pages.
    """
    store = create_scratch_store(spark, data_dir)
    start_time = time.monotonic()
    validation_results = collection.validate_pages(
        read_table(spark, data_dir, "page_snapshots")
    )
    runs = collection.summarize_runs(validation_results, "pages")
    collection.log_runs(store, runs, time.monotonic() - start_time)
    return store.read(COLLECTION_LOGS).select(
        col("source_id").alias("run_id"),
        "collection_time",
        "status",
        "records_processed",
        "first_rejected_id",
        "error_message",
    )


def read_saved_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each symbol's latest page to a file, and read the files back as one row per page."""
    pages_dir = new_output_path(spark, "pages")
    pages.save_latest_pages(read_table(spark, data_dir, "page_snapshots"), pages_dir)
    return pages.read_pages(spark, pages_dir).select("symbol", "fetched_at", "html")


def write_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every tick as a staging CSV line, then read the lines back and return them."""
    staging_dir = new_output_path(spark, "staging")
    staging.write_staging_files(read_table(spark, data_dir, "price_ticks"), staging_dir)
    lines = staging.read_staging_lines(spark, staging_dir)
    return lines.select("symbol", col("text").alias("csv_line"))


def read_price_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one extract by Unix time and one by date, and read both back as typed data points."""
    extracts_dir = new_output_path(spark, "extracts")

    def round_trip(name: str, df: DataFrame) -> DataFrame:
        write_extract(df, f"{extracts_dir}/{name}")
        extract = read_extract(spark, f"{extracts_dir}/{name}", dict(df.dtypes))
        return extract.withColumn("extract_name", lit(name))

    ticks = read_table(spark, data_dir, "price_ticks").select(
        "symbol", epoch_seconds("tick_time").alias("epoch"), "price_usd"
    )
    bars = read_table(spark, data_dir, "daily_summaries").select(
        "symbol",
        "price_date",
        col("closing_price").alias("price_usd"),
        col("price_change_percent").alias("change_percent"),
    )
    tick_points = round_trip("ticks", ticks).withColumn(
        "point_time", from_epoch_seconds("epoch")
    )
    daily_points = round_trip("daily", bars).withColumn(
        "point_time", start_of_day("price_date")
    )
    return tick_points.unionByName(daily_points, allowMissingColumns=True).select(
        "extract_name", "symbol", "point_time", "price_usd", "change_percent"
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every constraint violation that inserting the three raw feeds as is would cause."""
    feeds = (
        ("alert_imports", PRICE_ALERTS, "id"),
        ("exchange_prices", EXCHANGE_PRICES, "id"),
        ("exchange_updates", EXCHANGES, "update_id"),
    )
    violations = (
        find_violations(
            read_table(spark, data_dir, feed_name), target_table, id_column
        ).select(lit(feed_name).alias("table_name"), "*")
        for feed_name, target_table, id_column in feeds
    )
    return reduce(DataFrame.union, violations)
