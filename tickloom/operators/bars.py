"""Open, high, low and close (OHLC) bars.

Bars are built from *partial aggregates* that can be merged in any order. Ticks are aggregated
map-side before the shuffle, so a hot series costs no more than any other. The same partials
serve as streaming state and as the input for wider bars.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    when,
)

from tickloom.functions.clock import (
    DAY,
    MINUTE,
    date_of,
    from_whole_seconds,
    time_bucket,
)
from tickloom.functions.decimals import (
    precise_mean_price,
    mean_price,
    rounded_change,
    rounded_percent,
)
from tickloom.operators.ordered import OrderedRows
from tickloom.operators.ticks import arrived_late, price_date, priced_tick
from tickloom.schemas import OHLC_COLUMNS, SERIES_KEY, TICK_ORDER


def _candle_partial_aggs() -> list[Column]:
    """Return the partial aggregates for the OHLC prices and the tick count."""
    return [
        F.min(priced_tick()).alias("first_tick"),
        F.max(priced_tick()).alias("last_tick"),
        F.max("price_usd").alias("highest_price"),
        F.min("price_usd").alias("lowest_price"),
        count("*").alias("tick_count"),
    ]


def _candle_merge_aggs() -> list[Column]:
    merge_funcs = {
        "first_tick": F.min,
        "last_tick": F.max,
        "highest_price": F.max,
        "lowest_price": F.min,
        "tick_count": F.sum,
    }
    return [merge(name).alias(name) for name, merge in merge_funcs.items()]


def bar_partial_aggs() -> list[Column]:
    """Return the partial aggregates over ticks needed to derive every bar measure."""
    return [
        *_candle_partial_aggs(),
        F.sum("price_usd").alias("price_sum"),
        F.sum(col("volume_24h").cast("decimal(20,0)")).alias("volume_sum"),
    ]


def bar_merge_aggs() -> list[Column]:
    """Return the expressions that merge several rows of partial aggregates into one."""
    sums = (F.sum(name).alias(name) for name in ("price_sum", "volume_sum"))
    return [*_candle_merge_aggs(), *sums]


def ohlc() -> list[Column]:
    """Derive the OHLC price columns from partial aggregates."""
    return [
        col("first_tick.price_usd").alias("opening_price"),
        col("last_tick.price_usd").alias("closing_price"),
        col("highest_price"),
        col("lowest_price"),
    ]


def bar_measures() -> list[Column]:
    """Derive a stored bar's eight measures from partial aggregates. Overflow yields null.

    ``total_volume`` sums rolling 24-hour volumes, so it is not the volume traded in the bar.
    """
    opening = col("first_tick.price_usd")
    closing = col("last_tick.price_usd")
    return [
        *ohlc(),
        mean_price(col("price_sum"), col("tick_count")).alias("average_price"),
        coalesce("volume_sum", lit(0)).try_cast("long").alias("total_volume"),
        rounded_change(opening, closing).alias("price_change"),
        rounded_percent(opening, closing).alias("price_change_percent"),
    ]


def aggregate_daily_partials(
    ticks: DataFrame, keys: Sequence[str] = SERIES_KEY, *extra_aggs: Column
) -> DataFrame:
    """Compute partial aggregates and any ``extra_aggs`` per series and ``price_date``."""
    return ticks.groupBy(*keys, price_date()).agg(*bar_partial_aggs(), *extra_aggs)


def daily_bars(ticks: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Build a bar with all measures for each series and date that has ticks."""
    return aggregate_daily_partials(ticks, keys).select(
        *keys, "price_date", *bar_measures()
    )


def get_daily_closes(ticks: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return the closing price for each series and date that has ticks."""
    return ticks.groupBy(*keys, price_date()).agg(
        F.max(priced_tick())["price_usd"].alias("closing_price")
    )


def build_late_daily_bars(
    ticks: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Build the bars that have ticks stored after the nightly summary, counted in ``late_ticks``."""
    late_count = count_if(arrived_late(col("created_at"))).alias("late_ticks")
    partials = aggregate_daily_partials(ticks, keys, late_count).where(
        col("late_ticks") > 0
    )
    return partials.select(*keys, "price_date", *bar_measures(), "late_ticks")


def price_trends(ticks: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Compute daily OHLC and mean prices over all history, sorted by series, latest date first."""
    trends = aggregate_daily_partials(ticks, keys).select(
        *keys,
        "price_date",
        col("lowest_price").alias("daily_low"),
        col("highest_price").alias("daily_high"),
        precise_mean_price(col("price_sum"), col("tick_count")).alias("daily_average"),
        col("first_tick.price_usd").alias("opening_price"),
        col("last_tick.price_usd").alias("closing_price"),
    )
    return trends.orderBy(*keys, desc("price_date"))


def intraday_bars(
    ticks: DataFrame,
    widths: Sequence[int] = (15, 60, 240),
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Build midnight-aligned bars for each width in minutes, rolled up from the narrowest bars."""
    min_width = min(widths)
    if any(width % min_width or DAY % (width * MINUTE) for width in widths):
        raise ValueError(
            "widths must divide a day and be multiples of the smallest one"
        )
    # No bar crosses midnight, so one partitioning by series and date serves all widths.
    day_keys = [*keys, "_day"]
    slot = time_bucket("tick_time", min_width * MINUTE)
    dated_ticks = ticks.select(
        *keys, *TICK_ORDER, "price_usd", date_of("tick_time").alias("_day")
    )
    ordered_ticks = OrderedRows.of(dated_ticks, day_keys, TICK_ORDER).with_columns(
        slot=slot
    )
    base_bars = ordered_ticks.aggregated(
        "slot", _candle_partial_aggs(), _candle_merge_aggs()
    ).select(
        *day_keys,
        "slot",
        *ohlc(),
        "tick_count",
        explode(lit(list(widths))).alias("width_minutes"),
    )
    width = col("width_minutes")
    bar_start = from_whole_seconds(
        floor(col("slot") * min_width / width) * width * MINUTE
    )
    grouped = base_bars.groupBy(*day_keys, width, bar_start.alias("bar_start"))
    return grouped.agg(
        *_ohlc_rollup_aggs("slot"), F.sum("tick_count").alias("tick_count")
    ).drop("_day")


def build_period_bars(
    summaries: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Roll up daily bars into weeks (starting on Monday) and calendar months."""
    period_kind = explode(lit(["week", "month"])).alias("period_kind")
    period_start = when(
        col("period_kind") == "week", trunc("price_date", "week")
    ).otherwise(trunc("price_date", "month"))
    bars = (
        summaries.select("*", period_kind)
        .groupBy(*keys, "period_kind", period_start.alias("period_start"))
        .agg(
            *_ohlc_rollup_aggs("price_date"), count("*").cast("int").alias("day_count")
        )
    )
    return bars.withColumn(
        "price_change_percent",
        rounded_percent(col("opening_price"), col("closing_price")),
    )


def _ohlc_rollup_aggs(order_by: str) -> list[Column]:
    """Return the aggregates that roll up OHLC prices from narrower bars sorted by ``order_by``."""
    return [
        min_by("opening_price", order_by).alias("opening_price"),
        max_by("closing_price", order_by).alias("closing_price"),
        F.max("highest_price").alias("highest_price"),
        F.min("lowest_price").alias("lowest_price"),
    ]


def filter_summaries_between(
    summaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the stored bars from ``start_date`` to ``end_date``, inclusive."""
    return summaries.where(col("price_date").between(lit(start_date), lit(end_date)))


def reconcile(
    ticks: DataFrame, summaries: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Mark each series and date as 'missing', 'no_ticks', 'current' or 'stale' in the summaries."""
    day_keys = [*keys, "price_date"]
    computed = aggregate_daily_partials(ticks, keys).select(
        *day_keys, struct(*ohlc()).alias("fresh"), "tick_count"
    )
    stored = summaries.select(*day_keys, struct(*OHLC_COLUMNS).alias("stored"))
    status = (
        when(col("stored").isNull(), "missing")
        .when(col("fresh").isNull(), "no_ticks")
        .when(col("fresh") == col("stored"), "current")
        .otherwise("stale")
    )
    return computed.join(stored, day_keys, "full").select(
        *day_keys,
        status.alias("status"),
        coalesce("tick_count", lit(0)).alias("tick_count"),
        col("stored.closing_price").alias("stored_close"),
        col("fresh.closing_price").alias("tick_close"),
    )
