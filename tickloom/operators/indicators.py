"""Trend and risk indicators for individual price series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lag,
    lit,
    min_by,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    when,
)

from tickloom.functions.clock import DAY, start_of_day, seconds_between
from tickloom.functions.decimals import exact_ratio, log_return, percent_change
from tickloom.operators.bars import get_daily_closes
from tickloom.operators.ordered import OrderedRows, max_fold, min_fold, sum_fold
from tickloom.operators.skew import lookup_join
from tickloom.operators.spread import aggregate_dispersion, pearson_correlation
from tickloom.operators.temporal import aggregate_trailing_window
from tickloom.operators.ticks import (
    filter_positive_prices,
    price_date,
    priced_tick,
    tick_order,
    with_previous,
)
from tickloom.schemas import SERIES_KEY, TICK_ORDER
from tickloom.session import materialize


def rolling_24h_stats(ticks: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Compute count, high, low and mean over each tick's trailing 24 hours (bounds inclusive)."""
    price = col("price_usd")
    folds = {
        "tick_count": sum_fold(lit(1)),
        "high_24h": max_fold(price),
        "low_24h": min_fold(price),
        "price_sum": sum_fold(price),
    }
    stats = aggregate_trailing_window(ticks, None, "tick_time", DAY, folds, keys)
    mean = col("price_sum").cast("double") / col("tick_count")
    return stats.withColumn("mean_24h", mean).drop("price_sum")


def find_moving_average_crossings(
    ticks: DataFrame,
    fast_period: int = 7,
    slow_period: int = 30,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Compute fast and slow moving averages of daily closes and flag 'up' or 'down' crossovers.

    Dates without ticks are skipped, and an average is null until its window is full.
    """
    date_window = Window.partitionBy(*keys).orderBy("price_date")

    def rolling_sum(period: int) -> Column:
        total = F.sum("closing_price").over(
            date_window.rowsBetween(1 - period, Window.currentRow)
        )
        return when(row_number().over(date_window) >= period, total)

    sums = get_daily_closes(ticks, keys).withColumns(
        {"fast": rolling_sum(fast_period), "slow": rolling_sum(slow_period)}
    )
    is_above = col("fast") * slow_period > col("slow") * fast_period
    was_above = lag(is_above).over(date_window)
    return sums.select(
        *keys,
        "price_date",
        "closing_price",
        (col("fast").cast("double") / fast_period).alias(f"mean_{fast_period}"),
        (col("slow").cast("double") / slow_period).alias(f"mean_{slow_period}"),
        when(is_above & ~was_above, "up")
        .when(~is_above & was_above, "down")
        .alias("crossing"),
    )


def with_log_returns(ticks: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add the ``log_return`` between consecutive positive-price ticks, dropping each series' first."""
    tick_pairs = with_previous(filter_positive_prices(ticks), keys).where(
        col("previous_price").isNotNull()
    )
    return tick_pairs.withColumn(
        "log_return", log_return(col("previous_price"), col("price_usd"))
    )


def compute_realized_volatility(
    ticks: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute the square root of each date's sum of squared log returns, which is scale-invariant."""
    return (
        with_log_returns(ticks, keys)
        .groupBy(*keys, price_date())
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(col("log_return") ** 2)).alias("realized_volatility"),
        )
    )


def exponential_averages(
    ticks: DataFrame, half_life: int = DAY, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute each daily close and the exponential moving average (EMA) at that tick.

    ``half_life`` is in seconds. The EMA is a weighted sum of all earlier prices, so each date's
    ticks are summed in parallel, leaving only one term per date for the sequential recurrence.
    """
    if half_life * 900 < DAY:
        raise ValueError("half_life is too short for a day's weights to fit a double")

    def decay(start: Column, end: Column) -> Column:
        return F.pow(0.5, seconds_between(start, end) / half_life)

    time = col("tick_time")
    alpha = 1 - coalesce(decay(col("previous_time"), time), lit(0.0))
    contribution_at_midnight = (
        alpha * col("price_usd").cast("double") * decay(time, start_of_day(time))
    )
    daily_sums = (
        with_previous(ticks, keys)
        .groupBy(*keys, price_date())
        .agg(
            F.max(priced_tick()).alias("close"),
            F.sum(contribution_at_midnight).alias("added"),
        )
    )
    close_time = col("close.tick_time")
    daily_term = struct(
        close_time.alias("time"),
        col("close.price_usd").alias("closing_price"),
        (col("added") * decay(start_of_day(close_time), close_time)).alias(
            "smoothed_price"
        ),
    )

    def append_ema(acc: Column, term: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        decayed_ema = coalesce(
            previous.smoothed_price * decay(previous.time, term.time), lit(0.0)
        )
        return array_append(
            acc, term.withField("smoothed_price", term.smoothed_price + decayed_ema)
        )

    series = daily_sums.groupBy(*keys).agg(
        sort_array(collect_list(daily_term)).alias("terms")
    )
    empty_array = array().cast(series.schema["terms"].dataType.simpleString())
    return series.select(
        *keys, inline(aggregate("terms", empty_array, append_ema))
    ).select(
        *keys,
        col("time").cast("date").alias("price_date"),
        "closing_price",
        "smoothed_price",
    )


def max_drawdown(ticks: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Compute each series' maximum drawdown and the time the price first recovered to its peak.

    Ticks are first aggregated into segments that start whenever the price is at its running
    maximum. The segment with the largest drawdown holds the trough; the next starts at recovery.
    """
    point = struct(col("price_usd").alias("price"), tick_order().alias("at"))
    series = OrderedRows.of(filter_positive_prices(ticks), keys, TICK_ORDER).through(
        peak=max_fold(point)
    )
    segments = materialize(
        series.frame().groupBy(*keys, "peak").agg(F.min(point).alias("trough"))
    )

    peak = col("peak.price")
    drawdown_order = struct(exact_ratio(col("trough.price"), peak), "trough.at")
    worst_segments = segments.groupBy(*keys).agg(
        min_by(peak, drawdown_order).alias("peak_price"),
        min_by("trough", drawdown_order).alias("deepest"),
    )

    segment_start = col("peak.at.tick_time")
    drawdowns = (
        lookup_join(segments, materialize(worst_segments), keys)
        .groupBy(*keys, "peak_price", "deepest")
        .agg(
            F.min(when(peak == col("peak_price"), segment_start)).alias("peak_time"),
            F.min(when(col("peak.at") > col("deepest.at"), segment_start)).alias(
                "recovered_at"
            ),
        )
        .withColumns(
            {
                "trough_time": col("deepest.at.tick_time"),
                "trough_price": col("deepest.price"),
            }
        )
    )
    drawdown_percent = F.abs(percent_change(col("peak_price"), col("trough_price")))
    detail_columns = (
        "peak_time",
        "peak_price",
        "trough_time",
        "trough_price",
        "recovered_at",
    )
    return drawdowns.select(
        *keys,
        drawdown_percent.alias("drawdown_percent"),
        *(when(drawdown_percent > 0, col(name)).alias(name) for name in detail_columns),
    )


def compute_price_volume_correlation(
    ticks: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute the Pearson correlation of price and reported volume; null if either is constant."""
    volume = col("volume_24h")
    price = when(volume.isNotNull(), col("price_usd")).alias("price_usd")
    return aggregate_dispersion(
        ticks.select("id", *keys, price, volume),
        keys,
        ["price_usd", "volume_24h"],
        pearson_correlation("price_usd", "volume_24h").alias("correlation"),
        count(volume).alias("pair_count"),
        shared_digits=6,
    ).select(*keys, "pair_count", "correlation")
