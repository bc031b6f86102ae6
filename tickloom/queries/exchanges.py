"""Queries over the exchanges table and the exchange price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tickloom.operators import exchanges
from tickloom.operators.ticks import hour_start
from tickloom.plans.exchanges import (
    FEED_QUARANTINE,
    load_feed,
    merge_listings,
    repair_gaps,
)
from tickloom.queries.common import null_if_new_row, create_scratch_store
from tickloom.schemas import EXCHANGE_PRICES, EXCHANGES
from tickloom.sources.datasets import read_table


def _read_exchange_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "exchange_prices"), read_table(
        spark, data_dir, "exchanges"
    )


def upsert_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert listing updates into the exchanges table and return each row with its outcome."""
    store = create_scratch_store(spark, data_dir, "exchanges")
    last_id = store.open(EXCHANGES).last_id()
    changes = merge_listings(store, read_table(spark, data_dir, "exchange_updates"))
    merged = store.read(EXCHANGES).join(
        changes.select("name", "outcome"), "name", "left"
    )
    return merged.select(
        "name",
        null_if_new_row("id", last_id),
        *exchanges.LISTING_COLUMNS,
        "updated_at",
        "outcome",
    ).fillna({"outcome": "unchanged"})


def load_exchange_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exchange feed, and return every stored or quarantined quote with its outcome."""
    store = create_scratch_store(spark, data_dir, "exchanges")
    load_feed(store, read_table(spark, data_dir, "exchange_prices"))
    all_quotes = store.read(EXCHANGE_PRICES).unionByName(
        store.read(FEED_QUARANTINE), allowMissingColumns=True
    )
    return exchanges.with_exchange_name(all_quotes, store.read(EXCHANGES)).select(
        "id",
        "exchange_id",
        "exchange_name",
        "symbol",
        "tick_time",
        "price_usd",
        "deliveries",
        coalesce("reject_reason", lit("loaded")).alias("outcome"),
    )


def repair_collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each symbol's missing hours with the lower median quote across exchanges."""
    store = create_scratch_store(spark, data_dir, "price_ticks", "exchanges")
    ticks = repair_gaps(store, read_table(spark, data_dir, "exchange_prices"))
    lineage_columns = ("quote_id", "exchange_id", "exchange_count")
    return ticks.select(
        "symbol", hour_start(), "id", "tick_time", "price_usd", *lineage_columns
    )


def exchange_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily OHLCV bars per exchange and symbol."""
    return exchanges.build_exchange_daily_bars(*_read_exchange_tables(spark, data_dir))


def cross_exchange_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest- and highest-priced active exchanges and their spread per symbol and hour."""
    return exchanges.compute_cross_exchange_spread(
        *_read_exchange_tables(spark, data_dir)
    )


def consolidated_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's hourly median and volume-weighted prices across active exchanges."""
    return exchanges.compute_consolidated_price(*_read_exchange_tables(spark, data_dir))


def exchange_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exchange's premium or discount to the collected price as of each quote."""
    ticks = read_table(spark, data_dir, "price_ticks")
    return exchanges.compute_exchange_premium(
        *_read_exchange_tables(spark, data_dir), ticks
    )
