"""Data quality operators for ticks: collection gaps, stale prices, outliers and duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, min_by, when

from tickloom.functions.clock import HOUR, interval_seconds, time_bucket
from tickloom.operators.ordered import OrderedRows, nearest_fold
from tickloom.operators.ticks import price_date, tick_order
from tickloom.schemas import QUOTE_COLUMNS, SERIES_KEY, TICK_ORDER


def find_collection_gaps(
    ticks: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Find consecutive tick times separated by at least one full clock hour without ticks."""
    hourly_bounds = ticks.groupBy(
        *keys, time_bucket("tick_time", HOUR).alias("hour")
    ).agg(
        F.min("tick_time").alias("first_after"), F.max("tick_time").alias("last_time")
    )
    window = Window.partitionBy(*keys).orderBy("hour")
    return hourly_bounds.select(
        *keys,
        lag("last_time").over(window).alias("last_before"),
        "first_after",
        (col("hour") - lag("hour").over(window) - 1).alias("missed_hours"),
    ).where(col("missed_hours") > 0)


def find_stale_price_runs(
    ticks: DataFrame,
    min_ticks: int = 3,
    min_seconds: int = 3 * HOUR,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Find long runs of consecutive ticks with the same price, e.g. from a cached page."""
    price = col("price_usd")
    is_run_start = ~price.eqNullSafe(col("previous_price"))
    run_ticks = (
        OrderedRows.with_previous(ticks, keys, TICK_ORDER, previous_price="price_usd")
        .through(start=nearest_fold(when(is_run_start, tick_order())))
        .frame()
    )
    # Most ticks form single-tick runs, so filtering out run starts keeps the second shuffle small.
    runs = (
        run_ticks.where(~is_run_start)
        .groupBy(*keys, "start", price)
        .agg(F.max("tick_time").alias("ended_at"), (count("*") + 1).alias("tick_count"))
    )
    started_at = col("start.tick_time")
    meets_min_duration = col("ended_at") - started_at >= interval_seconds(min_seconds)
    return runs.where(meets_min_duration & (col("tick_count") >= min_ticks)).select(
        col("start.id").alias("first_id"),
        *keys,
        started_at.alias("started_at"),
        "ended_at",
        price,
        "tick_count",
    )


def price_outliers(
    ticks: DataFrame,
    deviations: int = 10,
    percent: int = 5,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Return ticks whose distance from the daily median price exceeds both outlier thresholds.

    The thresholds are ``deviations`` times the median absolute deviation (MAD), and ``percent``
    percent of the median itself. Both medians and all comparisons are exact.
    """
    dated_ticks = ticks.select("id", *keys, "tick_time", "price_usd", price_date())
    median = col("median")
    mad = col("deviation")
    distance = col("distance")
    ticks_with_stats = (
        OrderedRows.of(dated_ticks, [*keys, "price_date"], ["price_usd", "id"])
        .with_median("median")
        .with_columns(distance=F.abs(col("price_usd") - median))
        .reordered(["distance", "id"])
        .with_median("deviation")
        .frame()
    )
    is_outlier = (distance > mad * deviations) & (
        distance * 100 > F.abs(median) * percent
    )
    return ticks_with_stats.where(is_outlier).select(
        "id",
        *keys,
        "tick_time",
        "price_usd",
        median.cast("double").alias("median_price"),
        mad.cast("double").alias("median_deviation"),
    )


def deduplicate_quotes(ticks: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Deduplicate on the key and quote columns, keeping the lowest id and counting ``copies``."""
    deduplicated = ticks.groupBy(*keys, *QUOTE_COLUMNS).agg(
        F.min("id").alias("id"),
        min_by("created_at", "id").alias("created_at"),
        count("*").alias("copies"),
    )
    return deduplicated.select("id", *keys, *QUOTE_COLUMNS, "created_at", "copies")
