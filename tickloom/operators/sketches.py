"""Approximate quantiles and distinct counts, using mergeable sketches built per task."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    sort_array,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from tickloom.functions.clock import HOUR, date_of, time_bucket, to_whole_seconds
from tickloom.functions.decimals import PRICE_TYPE, PRICE_SCALE
from tickloom.operators.skew import lookup_join
from tickloom.operators.ticks import price_date
from tickloom.session import materialize

PRICE_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
DELAY_QUANTILES = {"p50_delay": 0.5, "p99_delay": 0.99, "p999_delay": 0.999}


def _approx_quantiles(
    value: Column, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    estimates = percentile_approx(
        value, list(quantiles.values()), round(1 / rank_error)
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def _snap_to_exact_price(col_name: str, quantile: float, rank_error: float) -> Column:
    """Build an aggregate that resolves the double estimate in ``col_name`` to an observed price.

    Distinct high-precision prices can round to the same double, so those are sketched again by
    their exact offset from it, and the price at the residual rank is selected.
    """
    price = col("price_usd")
    estimate = col(col_name)
    accuracy = round(1 / rank_error)
    double_price = price.cast("double")
    origin = estimate.cast("decimal(21,8)")
    offset = when(
        double_price == estimate, ((price - origin) * 10**PRICE_SCALE).cast("long")
    )
    quantile_grid = expr(
        f"array({', '.join(f'{step / accuracy}D' for step in range(accuracy + 1))})"
    )
    residual_quantile = (
        quantile * count("*") - count_if(double_price < estimate)
    ) / count(offset)
    step = least(
        greatest(F.round(residual_quantile * accuracy), lit(0)), lit(accuracy)
    ).cast("int")
    selected_offset = percentile_approx(offset, quantile_grid, accuracy)[step]
    return (
        F.min(origin) + selected_offset * lit(Decimal(1).scaleb(-PRICE_SCALE))
    ).cast(PRICE_TYPE)


def estimate_price_quantiles(
    ticks: DataFrame,
    quantiles: Mapping[str, float] = PRICE_QUANTILES,
    rank_error: float = 0.002,
) -> DataFrame:
    """Return each symbol's tick count and approximate price quantiles, all observed prices.

    The sketch holds doubles, so a second pass snaps each estimate to an exact price.
    """
    quantile_exprs = _approx_quantiles(
        col("price_usd").cast("double"), quantiles, rank_error
    )
    estimates = materialize(ticks.groupBy("symbol").agg(*quantile_exprs))
    sorted_names = sorted(quantiles, key=quantiles.get)
    prices = sort_array(
        array(
            *(_snap_to_exact_price(q, quantiles[q], rank_error) for q in sorted_names)
        )
    )
    quantile_cols = (prices[sorted_names.index(name)].alias(name) for name in quantiles)
    return (
        lookup_join(ticks.select("id", "symbol", "price_usd"), estimates, ["symbol"])
        .groupBy("symbol")
        .agg(count("*").alias("tick_count"), *quantile_cols)
    )


def estimate_arrival_delays(
    ticks: DataFrame,
    quantiles: Mapping[str, float] = DELAY_QUANTILES,
    rank_error: float = 0.0001,
) -> DataFrame:
    """Return approximate quantiles and the maximum of ingestion latency per date, in seconds."""
    delay = to_whole_seconds("created_at") - to_whole_seconds("tick_time")
    delays = ticks.where(col("created_at").isNotNull()).select(
        price_date(), delay.alias("delay")
    )
    return delays.groupBy("price_date").agg(
        count("*").alias("tick_count"),
        *_approx_quantiles(col("delay"), quantiles, rank_error),
        F.max("delay").alias("max_delay"),
    )


def build_coverage_sketches(feed: DataFrame) -> DataFrame:
    """Build theta sketches of the symbols and symbol-hours quoted per exchange and date.

    A sketch takes at most 64 KB. Unlike HyperLogLog's, its estimates depend only on the set of
    values, not on input order or duplicates.
    """
    symbol_hour = xxhash64("symbol", time_bucket("tick_time", HOUR))
    return (
        feed.dropna(subset=["exchange_id", "tick_time"])
        .groupBy("exchange_id", date_of("tick_time").alias("quote_date"))
        .agg(
            theta_sketch_agg(xxhash64("symbol")).alias("symbols"),
            theta_sketch_agg(symbol_hour).alias("symbol_hours"),
        )
    )


def estimate_coverage(sketches: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Merge any subset of daily sketches into distinct counts per group, accurate to about 2%."""
    return sketches.groupBy(*group_cols).agg(
        theta_sketch_estimate(theta_union_agg("symbols")).alias("symbol_count"),
        theta_sketch_estimate(theta_union_agg("symbol_hours")).alias("symbol_hours"),
    )


def estimate_weekly_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate weekly coverage per exchange, plus an overall rollup with a null ``exchange_id``."""
    exchange_with_rollup = explode(array("exchange_id", lit(None)))
    week = trunc("quote_date", "week").alias("week_start")
    return estimate_coverage(
        sketches.withColumn("exchange_id", exchange_with_rollup), "exchange_id", week
    )
