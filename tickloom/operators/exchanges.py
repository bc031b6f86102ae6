"""Operators for exchange listings and per-exchange quotes.

The feed can deliver duplicate quotes; rows with the same id are identical in every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    get,
    greatest,
    least,
    max_by,
    median,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.functions.clock import HOUR, moment, interval_seconds
from tickloom.functions.decimals import percent_change
from tickloom.operators.bars import daily_bars
from tickloom.operators.skew import lookup_join
from tickloom.operators.temporal import as_of_join
from tickloom.operators.ticks import hour_start, filter_positive_prices
from tickloom.schemas import BAR_COLUMNS, EXCHANGE_PRICES, TICK_ORDER
from tickloom.session import materialize

LISTING_COLUMNS = ("website_url", "api_endpoint", "is_active")

_QUOTE_COLUMNS = ("id", "exchange_id", "symbol", "tick_time", "price_usd")


def get_latest_listings(updates: DataFrame) -> DataFrame:
    """Return the latest listing per exchange name, with ``seen_at`` renamed to ``updated_at``."""
    listing = struct(*LISTING_COLUMNS, col("seen_at").alias("updated_at"))
    latest_listing = max_by(listing, struct("seen_at", "update_id"))
    return (
        updates.groupBy("name")
        .agg(latest_listing.alias("listing"))
        .select("name", "listing.*")
    )


def with_exchange_name(
    quotes: DataFrame, exchanges: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``exchange_name``; with ``how="inner"``, drop quotes from unknown exchanges."""
    names = exchanges.select(
        col("id").alias("exchange_id"), col("name").alias("exchange_name")
    )
    return lookup_join(quotes, names, ["exchange_id"], how)


def validate_feed(feed: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Deduplicate quotes, count their ``deliveries`` and set ``reject_reason`` on invalid ones."""
    quotes = feed.groupBy(*EXCHANGE_PRICES.columns).agg(count("*").alias("deliveries"))
    is_incomplete = greatest(*(col(name).isNull() for name in EXCHANGE_PRICES.required))
    reason = when(is_incomplete, "missing_value").when(
        col("exchange_name").isNull(), "unknown_exchange"
    )
    return with_exchange_name(quotes, exchanges).withColumn("reject_reason", reason)


def _filter_valid_deliveries(feed: DataFrame, exchanges: DataFrame) -> DataFrame:
    exchange_ids = exchanges.select(col("id").alias("exchange_id"))
    quotes = filter_positive_prices(feed).where(col("tick_time").isNotNull())
    return lookup_join(quotes, exchange_ids, ["exchange_id"], "left_semi")


def get_valid_quotes(feed: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Return deduplicated quotes with a timestamp, a positive price and a known exchange."""
    return _filter_valid_deliveries(feed, exchanges).select(*_QUOTE_COLUMNS).distinct()


def build_exchange_daily_bars(feed: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Build one bar per known exchange, symbol and date. Zero prices are included."""
    quotes = (
        feed.dropna(subset=list(_QUOTE_COLUMNS))
        .select(*_QUOTE_COLUMNS, "volume_24h")
        .distinct()
    )
    bars = daily_bars(quotes, keys=["exchange_id", "symbol"])
    return with_exchange_name(bars, exchanges, "inner").select(
        "exchange_id", "symbol", "price_date", "exchange_name", *BAR_COLUMNS
    )


def _get_last_hourly_quotes(feed: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Return the last valid quote per active exchange, symbol and hour; duplicates have no effect."""
    return (
        _filter_valid_deliveries(feed, exchanges.where("is_active"))
        .groupBy("symbol", hour_start(), "exchange_id")
        .agg(F.max(struct(*TICK_ORDER, "price_usd", "volume_24h")).alias("quote"))
        .select("symbol", "hour_start", "exchange_id", "quote.*")
    )


def select_gap_fill_quotes(
    ticks: DataFrame, feed: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Select a quote to fill each clock hour without ticks between a symbol's first and last tick.

    Takes each active exchange's last valid quote of the hour and picks the lower median by price
    and id. Candidate hours come from the quotes, so hours without quotes are never generated.
    """
    candidate = struct(
        "price_usd", col("id").alias("quote_id"), "exchange_id", "tick_time"
    )
    covered_hours = materialize(ticks.select("symbol", hour_start()).distinct())
    hour_ranges = covered_hours.groupBy("symbol").agg(
        F.min("hour_start").alias("first_hour"), F.max("hour_start").alias("last_hour")
    )
    exchange_count = size("offers")
    return (
        _get_last_hourly_quotes(feed, exchanges)
        .groupBy("symbol", "hour_start")
        .agg(sort_array(collect_list(candidate)).alias("offers"))
        .join(covered_hours, covered_hours.columns, "left_anti")
        .join(hour_ranges, "symbol")
        .where(col("hour_start").between(col("first_hour"), col("last_hour")))
        .withColumn("chosen", get("offers", shiftright(exchange_count - 1, 1)))
        .select("symbol", "chosen.*", exchange_count.alias("exchange_count"))
    )


def compute_cross_exchange_spread(feed: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Compute the low, high and spread per symbol and hour quoted by at least two active exchanges."""
    price = col("price_usd")
    return (
        _get_last_hourly_quotes(feed, exchanges)
        .groupBy("symbol", "hour_start")
        .agg(
            count("*").cast("int").alias("exchange_count"),
            F.min(price).alias("low_price"),
            F.min(struct(price, "exchange_id"))["exchange_id"].alias("low_exchange_id"),
            F.max(price).alias("high_price"),
            F.min(struct(-price, "exchange_id"))["exchange_id"].alias(
                "high_exchange_id"
            ),
            percent_change(F.min(price), F.max(price)).alias("spread_percent"),
        )
        .where(col("exchange_count") >= 2)
    )


def compute_consolidated_price(feed: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Compute the median and volume-weighted price per symbol and hour across active exchanges.

    Each group has one quote per exchange, so the exact median is cheap.
    """
    price = col("price_usd").cast("double")
    volume = when(col("volume_24h") > 0, col("volume_24h").cast("double"))
    weighted_price = F.sum(price * volume) / F.sum(volume)
    clamped_price = least(greatest(weighted_price, F.min(price)), F.max(price))
    return (
        _get_last_hourly_quotes(feed, exchanges)
        .groupBy("symbol", "hour_start")
        .agg(
            count("*").cast("int").alias("exchange_count"),
            median(price).alias("median_price"),
            when(weighted_price.isNotNull(), clamped_price).alias("weighted_price"),
        )
    )


def compute_exchange_premium(
    feed: DataFrame, exchanges: DataFrame, ticks: DataFrame, max_age: int = 2 * HOUR
) -> DataFrame:
    """Compute the percentage premium of quotes over the collected price, per exchange and symbol.

    Each quote is as-of joined to the latest positive-price tick at most ``max_age`` seconds older.
    """
    quotes = materialize(get_valid_quotes(feed, exchanges))
    # The feed covers a much shorter time range, so filtering to it avoids scanning most ticks.
    min_time, max_time = quotes.agg(F.min("tick_time"), F.max("tick_time")).first()
    if min_time is not None:
        in_range = col("tick_time").between(
            moment(min_time) - interval_seconds(max_age), moment(max_time)
        )
        ticks = ticks.where(in_range)
    joined = as_of_join(
        quotes, filter_positive_prices(ticks), col("tick_time"), max_age
    )
    premium = percent_change(col("base.price_usd"), col("price_usd"))
    return (
        joined.withColumn("premium", premium)
        .groupBy("exchange_id", "symbol")
        .agg(
            count("*").alias("quote_count"),
            count("premium").alias("matched_count"),
            avg("premium").alias("mean_premium"),
            F.max(F.abs("premium")).alias("max_abs_premium"),
        )
    )
