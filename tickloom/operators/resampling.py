"""Resampling, imputation and downsampling of irregularly spaced ticks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickloom.functions.clock import (
    DAY,
    HOUR,
    floor_time,
    from_whole_seconds,
    interval_seconds,
    time_bucket,
    to_whole_seconds,
)
from tickloom.functions.decimals import rounded_percent
from tickloom.operators.ordered import OrderedRows, nearest_fold
from tickloom.operators.skew import lookup_join
from tickloom.operators.temporal import as_of_join
from tickloom.operators.ticks import price_date, priced_tick
from tickloom.schemas import SERIES_KEY, TICK_ORDER
from tickloom.session import materialize


def resample_hourly(
    ticks: DataFrame, max_age_hours: int = 24, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Forward-fill the latest tick at or before each clock hour, for up to ``max_age_hours``.

    Prices are not interpolated, so longer outages leave gaps in the hourly grid.
    """
    time = col("tick_time")
    ceil_hour = time_bucket(time, HOUR) + (time > floor_time(time, HOUR)).cast("int")
    latest_ticks = ticks.groupBy(*keys, ceil_hour.alias("first_hour")).agg(
        F.max(priced_tick()).alias("tick")
    )
    next_tick_hour = lead("first_hour").over(
        Window.partitionBy(*keys).orderBy("first_hour")
    )
    last_hour = least(
        next_tick_hour - 1, time_bucket("tick.tick_time", HOUR) + max_age_hours
    )
    hourly_grid = (
        latest_ticks.withColumn("last_hour", last_hour)
        .where(col("last_hour") >= col("first_hour"))
        .withColumn("hour", explode(sequence("first_hour", "last_hour")))
        .withColumn("grid_time", from_whole_seconds(col("hour") * HOUR))
    )
    return hourly_grid.select(
        *keys,
        "grid_time",
        col("tick.id").alias("tick_id"),
        "tick.price_usd",
        (col("grid_time") - col("tick.tick_time")).cast("long").alias("age_seconds"),
    )


def fill_change_24h(
    ticks: DataFrame, tolerance: int = 2 * HOUR, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Fill missing ``change_24h`` using the latest tick as of a day earlier, within ``tolerance``.

    ``origin`` indicates whether the value is 'reported', 'derived' or still 'unknown'.
    """
    probes = ticks.select("id", *keys, "tick_time", "price_usd", "change_24h")
    joined = as_of_join(
        probes, ticks, col("tick_time") - interval_seconds(DAY), tolerance, keys
    )
    reported = col("change_24h")
    derived = rounded_percent(col("base.price_usd"), col("price_usd"))
    origin = (
        when(reported.isNotNull(), "reported")
        .when(col("filled").isNotNull(), "derived")
        .otherwise("unknown")
    )
    return joined.withColumn("filled", coalesce(reported, derived)).select(
        "id",
        *keys,
        col("base.id").alias("base_id"),
        col("filled").alias("change_24h"),
        origin.alias("origin"),
    )


def compute_time_weighted_average(
    ticks: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP), with durations in whole seconds.

    A price applies until the next tick or midnight; it does not carry over to the next date.
    """
    day_keys = [*keys, "price_date"]
    second_of_day = (to_whole_seconds("tick_time") % DAY).alias("second")
    prices = ticks.select(*keys, *TICK_ORDER, "price_usd", price_date(), second_of_day)
    spans = (
        OrderedRows.of(prices, day_keys, TICK_ORDER)
        .after(until=nearest_fold(col("second")))
        .frame()
    )
    duration = coalesce("until", lit(DAY)) - col("second")
    weighted_sum = F.sum(col("price_usd") * duration.cast("decimal(5,0)")).cast(
        "double"
    )
    return spans.groupBy(*day_keys).agg(
        F.sum(duration).alias("covered_seconds"),
        (weighted_sum / F.sum(duration)).alias("weighted_price"),
    )


def downsample_for_chart(
    ticks: DataFrame, pixels: int = 1200, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Keep the first, last, lowest and highest tick per pixel column of a series' full history.

    The line chart looks the same as one drawn from all ticks (M4; Jugel et al., VLDB 2014).
    """
    first = to_whole_seconds(F.min("tick_time"))
    last = to_whole_seconds(F.max("tick_time"))
    spans = ticks.groupBy(*keys).agg(
        first.alias("start"), (last - first + 1).alias("length")
    )
    joined = lookup_join(
        ticks.select(*keys, *TICK_ORDER, "price_usd"), materialize(spans), keys
    )
    pixel = floor(
        (to_whole_seconds("tick_time") - col("start")) * pixels / col("length")
    )
    tick, price = priced_tick(), col("price_usd")
    m4_ticks = array(
        F.min(tick),
        F.max(tick),
        min_by(tick, struct(price, *TICK_ORDER)),
        min_by(tick, struct(-price, *TICK_ORDER)),
    )
    buckets = joined.groupBy(*keys, pixel.cast("int").alias("pixel")).agg(
        m4_ticks.alias("roles")
    )
    return buckets.select(*keys, "pixel", inline(array_distinct("roles"))).select(
        "id", *keys, "pixel", "tick_time", "price_usd"
    )


def sample_per_series(
    ticks: DataFrame, size: int = 500, seed: int = 0, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Uniformly sample up to ``size`` ticks per series, each representing ``weight`` ticks.

    The ticks with the smallest id hashes are selected, so the sample doesn't depend on the
    order or partitioning of the input.
    """
    counts = materialize(ticks.groupBy(*keys).agg(count("*").alias("population")))
    population = col("population")
    joined = lookup_join(
        ticks.select("id", *keys, "tick_time", "price_usd"), counts, keys
    )
    joined = joined.withColumn("draw", xxhash64("id", lit(seed)))
    # Shuffle only rows with low hashes. The chance that fewer than ``size`` pass is below 1e-40.
    candidates = joined.where(
        col("draw") / 2.0**64 + 0.5 <= (2 * size + 200) / population
    )
    rank = row_number().over(Window.partitionBy(*keys).orderBy("draw", "id"))
    weight = population / least(population, lit(size))
    return (
        candidates.withColumn("place", rank)
        .where(col("place") <= size)
        .select("id", *keys, "tick_time", "price_usd", weight.alias("weight"))
    )
