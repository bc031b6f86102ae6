"""Detect exchange prices that diverge from the collected price by comparing two streams hourly.

A stream-stream join would need unbounded state, as there is no watermark. Instead, both streams are
aggregated to the last price per source, symbol and hour, and each batch's hours are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.decimals import PRICE_TYPE, percent_change
from tickloom.operators.ticks import hour_start, filter_positive_prices, priced_tick
from tickloom.plans.writes import replace_groups
from tickloom.schemas import SERIES_KEY, TIMESTAMP, TableSpec
from tickloom.session import materialize
from tickloom.sources.store import Store
from tickloom.streaming.history import TICK_COLUMNS, read_pruned_partitions
from tickloom.streaming.runner import start_stream

# The collected price is stored with ``is_collected`` set and an ``exchange_id`` of 0.
HOURLY_LAST_PRICES = TableSpec(
    name="hourly_last_prices",
    columns={
        "symbol": "string",
        "hour_start": TIMESTAMP,
        "is_collected": "boolean",
        "exchange_id": "bigint",
        "price_usd": PRICE_TYPE,
    },
    key=("symbol", "hour_start", "is_collected", "exchange_id"),
    time_column="hour_start",
    sort_by=SERIES_KEY,
)

DIVERGENCES = TableSpec(
    name="exchange_divergences",
    columns={
        "exchange_id": "bigint",
        "symbol": "string",
        "hour_start": TIMESTAMP,
        "exchange_price": PRICE_TYPE,
        "tick_price": PRICE_TYPE,
        "divergence_percent": "double",
    },
    key=("exchange_id", "symbol", "hour_start"),
    time_column="hour_start",
    sort_by=SERIES_KEY,
)

_SYMBOL_HOUR_KEY = ["symbol", "hour_start"]


def _detect_divergences(
    prices: DataFrame, affected_hours: DataFrame, percent: int
) -> DataFrame:
    exchange_prices = prices.where("NOT is_collected").withColumnRenamed(
        "price_usd", "exchange_price"
    )
    collected_prices = prices.where("is_collected").select(
        *_SYMBOL_HOUR_KEY, col("price_usd").alias("tick_price")
    )
    tick_price = col("tick_price")
    exchange_price = col("exchange_price")
    return (
        exchange_prices.join(collected_prices, _SYMBOL_HOUR_KEY)
        .where(F.abs(exchange_price - tick_price) * 100 > tick_price * percent)
        .join(affected_hours, _SYMBOL_HOUR_KEY, "left_semi")
        .withColumn("divergence_percent", percent_change(tick_price, exchange_price))
    )


def start_divergence_flags(
    store: Store,
    feed: DataFrame,
    ticks: DataFrame,
    every: str | None = None,
    percent: int = 1,
) -> StreamingQuery:
    """Incrementally update ``exchange_divergences``, regardless of which stream is ahead.

    An exchange is flagged for a symbol and hour while its last positive price in that hour differs
    from the last positive collected price by more than ``percent``.
    """
    quotes = feed.dropna(subset=["exchange_id", "tick_time"]).select(
        *TICK_COLUMNS, "exchange_id", lit(False).alias("is_collected")
    )
    collected_ticks = ticks.select(*TICK_COLUMNS, lit(0), lit(True))
    last_prices = (
        filter_positive_prices(quotes.union(collected_ticks))
        .groupBy("symbol", hour_start(), "is_collected", "exchange_id")
        .agg(F.max(priced_tick())["price_usd"].alias("price_usd"))
    )

    def write_batch(updates: DataFrame, _: int) -> None:
        prices_table = store.open(HOURLY_LAST_PRICES)
        divergences_table = store.open(DIVERGENCES)
        partitions = prices_table.partitions_of(updates)
        replace_groups(
            prices_table, updates, updates.select(*HOURLY_LAST_PRICES.key), partitions
        )
        hour_keys = materialize(updates.select(*_SYMBOL_HOUR_KEY).distinct())
        replace_groups(
            divergences_table,
            _detect_divergences(
                read_pruned_partitions(prices_table, partitions, hour_keys),
                hour_keys,
                percent,
            ),
            hour_keys,
            partitions,
        )

    return start_stream(store, "divergence", last_prices, write_batch, every, "update")
