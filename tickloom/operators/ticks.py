"""Tick filters, column expressions and lag operations.

Ticks within a series are ordered by ``tick_time``, with ``id`` breaking timestamp ties.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tickloom.functions.clock import HOUR, closing_time, date_of, floor_time, moment
from tickloom.functions.decimals import percent_change
from tickloom.operators.ordered import OrderedRows
from tickloom.schemas import SERIES_KEY, TICK_ORDER


def tick_order() -> Column:
    """Return a tick's sort key within its series, as a struct."""
    return struct(*TICK_ORDER)


def priced_tick() -> Column:
    """Return a struct of a tick's sort key and price, which sorts in tick order."""
    return struct(*TICK_ORDER, "price_usd")


def price_date() -> Column:
    """Return a tick's date, aliased to ``price_date`` for daily results."""
    return date_of("tick_time").alias("price_date")


def hour_start() -> Column:
    """Return a tick's time truncated to the hour, aliased to ``hour_start`` for hourly results."""
    return floor_time("tick_time", HOUR).alias("hour_start")


def arrived_late(arrival_time: Column) -> Column:
    """Check whether a tick arrived at or after the nightly summary's cutoff for its date."""
    return arrival_time >= closing_time("tick_time")


def filter_trailing_days(ticks: DataFrame, now: datetime, days: int) -> DataFrame:
    """Keep ticks from exactly ``days`` days before ``now`` onward, including any after ``now``."""
    return ticks.where(col("tick_time") >= moment(now - timedelta(days=days)))


def filter_by_date(ticks: DataFrame, day: date) -> DataFrame:
    """Keep ticks on the given calendar date."""
    return ticks.where(date_of("tick_time") == lit(day))


def filter_positive_prices(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a positive price, as required for ratios and logarithms."""
    return ticks.where(col("price_usd") > 0)


def current_prices(ticks: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return the id, time and price of each series' latest tick, regardless of its age."""
    latest_ticks = ticks.groupBy(*keys).agg(F.max(priced_tick()).alias("tick"))
    return latest_ticks.where(col("tick").isNotNull()).select(
        *keys, "tick.id", "tick.tick_time", "tick.price_usd"
    )


def last_ticks_of_day(ticks: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return all ticks at the latest timestamp per series and date, with the date as ``date_only``.

    The result is fully lazy, so it can back a view. The maximum timestamps are partially aggregated
    before the shuffle, and adaptive query execution splits semi-join partitions skewed by ties.
    """
    dated_ticks = ticks.withColumn("date_only", date_of("tick_time"))
    max_times = dated_ticks.groupBy(*keys, "date_only").agg(
        F.max("tick_time").alias("tick_time")
    )
    return dated_ticks.join(max_times, max_times.columns, "left_semi").select(
        *dated_ticks.columns
    )


def with_previous(ticks: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add the lagged ``previous_time`` and ``previous_price``, across date boundaries and gaps."""
    return OrderedRows.with_previous(
        ticks, keys, TICK_ORDER, previous_time="tick_time", previous_price="price_usd"
    ).frame()


def with_changes(ticks: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add ``previous_price`` and the percent ``price_change``, which is null after a zero price."""
    price_change = percent_change(col("previous_price"), col("price_usd"))
    return with_previous(ticks, keys).select(
        *ticks.columns, "previous_price", price_change.alias("price_change")
    )
