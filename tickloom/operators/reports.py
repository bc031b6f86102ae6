"""Datasets for the ten standard charts.

Each report covers ticks starting ``days`` days before ``now`` and weights them equally. Reports
that need only min, max and sum aggregates also accept the output of :func:`preaggregate_ticks`, so
they can share a single scan.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta, tzinfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofweek, hour, lit, max_by, struct, when

from tickloom.functions.clock import COLLECTOR_ZONE, epoch_seconds, start_of_day, moment
from tickloom.functions.decimals import precise_mean_price, mean_market_value
from tickloom.operators.bars import bar_partial_aggs
from tickloom.operators.spread import aggregate_dispersion, population_stddev
from tickloom.operators.ticks import (
    price_date,
    priced_tick,
    filter_trailing_days,
    with_changes,
)
from tickloom.schemas import SERIES_KEY

# Coin supply used to derive market cap from price.
FIXED_SUPPLY = 19_000_000


def _ensure_partials(df: DataFrame) -> DataFrame:
    """Convert raw ticks to single-tick partial aggregates; return pre-aggregated input as is."""
    if "price_sum" in df.columns:
        return df
    prices = dict.fromkeys(
        ("highest_price", "lowest_price", "price_sum"), col("price_usd")
    )
    endpoints = dict.fromkeys(("first_tick", "last_tick"), priced_tick())
    return df.withColumns({**prices, **endpoints, "tick_count": lit(1)})


def preaggregate_ticks(
    ticks: DataFrame,
    now: datetime,
    lookbacks: Collection[int],
    hourly_days: int = 7,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Compute partial bars per date, split at lookback cutoffs and hourly within ``hourly_days``."""

    def in_lookback(days: int) -> Column:
        return col("tick_time") >= moment(now - timedelta(days=days))

    splits = (
        *map(in_lookback, set(lookbacks)),
        when(in_lookback(hourly_days), hour("tick_time")),
    )
    start_time = start_of_day(moment(now - timedelta(days=max(lookbacks))))
    grouped = ticks.where(col("tick_time") >= start_time).groupBy(
        *keys, price_date(), *splits
    )
    partials = grouped.agg(struct(*bar_partial_aggs()).alias("parts")).select(
        *keys, "parts.*"
    )
    return partials.withColumn("tick_time", col("first_tick.tick_time")).drop(
        "volume_sum"
    )


def _mean(
    total: Column | str = "price_sum", count: Column | str = "tick_count"
) -> Column:
    return precise_mean_price(F.sum(total), F.sum(count))


def price_series(
    ticks: DataFrame,
    now: datetime,
    days: int,
    keys: Sequence[str] = SERIES_KEY,
    zone: tzinfo = COLLECTOR_ZONE,
) -> DataFrame:
    """Return each tick's price and Unix timestamp."""
    epoch = epoch_seconds("tick_time", zone).alias("epoch_seconds")
    return filter_trailing_days(ticks, now, days).select(
        "id", *keys, epoch, "price_usd"
    )


def price_time_scatter(
    series: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Swap the axes of a :func:`price_series`. Volume is not used because many sources lack it."""
    return series.select(
        "id", *keys, "price_usd", col("epoch_seconds").alias("time_indicator")
    )


def daily_candles(
    ticks: DataFrame, now: datetime, days: int = 30, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute daily OHLC and mean prices, with the series' latest price as ``newest_price``.

    Open and close cover the whole date, so the first date's open may precede the cutoff and
    fall outside the low-high range.
    """
    cutoff = moment(now - timedelta(days=days))

    def since_cutoff(name: str) -> Column:
        return when(col("tick_time") >= cutoff, col(name))

    candles = (
        _ensure_partials(ticks)
        .where(col("tick_time") >= start_of_day(cutoff))
        .groupBy(*keys, price_date())
        .agg(
            F.min(since_cutoff("lowest_price")).alias("lowest_price"),
            F.max(since_cutoff("highest_price")).alias("highest_price"),
            F.min("first_tick")["price_usd"].alias("opening_price"),
            F.max("last_tick")["price_usd"].alias("closing_price"),
            _mean(since_cutoff("price_sum"), since_cutoff("tick_count")).alias(
                "average_price"
            ),
        )
        .where(col("lowest_price").isNotNull())
    )
    latest_price = max_by("closing_price", "price_date").over(Window.partitionBy(*keys))
    return candles.withColumn("newest_price", latest_price)


def compute_hourly_changes(
    ticks: DataFrame, now: datetime, days: int = 30, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute the sum and count of tick-to-tick percent changes per date and hour of day.

    A change is assigned to the later tick. The first tick in range and ticks after a zero price
    are excluded.
    """
    return (
        with_changes(filter_trailing_days(ticks, now, days), keys)
        .where(col("previous_price") != 0)
        .groupBy(*keys, price_date(), hour("tick_time").alias("hour_of_day"))
        .agg(
            F.sum("price_change").alias("change_sum"),
            F.count("*").alias("change_count"),
        )
    )


def _mean_change() -> Column:
    return (F.sum("change_sum") / F.sum("change_count")).alias("avg_change")


def daily_avg_change(changes: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Average the changes from :func:`compute_hourly_changes` by date."""
    return changes.groupBy(*keys, "price_date").agg(_mean_change())


def change_heatmap(changes: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Average the changes from :func:`compute_hourly_changes` by weekday (Sunday is 1) and hour."""
    weekday = dayofweek("price_date").alias("day_of_week")
    return changes.groupBy(*keys, weekday, "hour_of_day").agg(_mean_change())


def daily_high_low(
    ticks: DataFrame, now: datetime, days: int = 84, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the highest and lowest price for each date."""
    return (
        _ensure_partials(filter_trailing_days(ticks, now, days))
        .groupBy(*keys, price_date())
        .agg(
            F.max("highest_price").alias("highest_price"),
            F.min("lowest_price").alias("lowest_price"),
        )
    )


def daily_market_cap(
    ticks: DataFrame,
    now: datetime,
    days: int = 7,
    keys: Sequence[str] = SERIES_KEY,
    supply: int = FIXED_SUPPLY,
) -> DataFrame:
    """Compute the daily mean price times a fixed supply, ignoring the reported ``market_cap``."""
    avg_market_cap = mean_market_value(F.sum("price_sum"), F.sum("tick_count"), supply)
    grouped = _ensure_partials(filter_trailing_days(ticks, now, days)).groupBy(
        *keys, price_date()
    )
    return grouped.agg(avg_market_cap.alias("daily_avg_market_cap"))


def daily_volatility(
    ticks: DataFrame, now: datetime, days: int = 30, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute the daily population standard deviation and mean of prices (not returns)."""
    return aggregate_dispersion(
        filter_trailing_days(ticks, now, days).select(
            "id", *keys, price_date(), "price_usd"
        ),
        [*keys, "price_date"],
        ["price_usd"],
        population_stddev("price_usd").alias("volatility"),
        _mean("price_usd", lit(1)).alias("avg_price"),
        shared_digits=9,
    )


def hourly_profile(
    ticks: DataFrame, now: datetime, days: int = 7, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute the mean price and tick count per hour of day, pooled across dates."""
    return (
        _ensure_partials(filter_trailing_days(ticks, now, days))
        .groupBy(*keys, hour("tick_time").alias("hour_of_day"))
        .agg(_mean().alias("avg_price"), F.sum("tick_count").alias("tick_count"))
    )
