"""Outlier-resistant daily averages using iterative sigma clipping.

A price often lies exactly on the threshold (nine equal prices and one other, for instance), so the
bounds use integer arithmetic. Each iteration computes exact sums per date in Spark, narrows the
date's price bounds, and continues with only the dates whose bounds have changed.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, floor, lit, struct

from tickloom.functions.arrays import to_unscaled_prices, prices_from_units
from tickloom.functions.decimals import PRICE_TYPE, PRICE_SCALE
from tickloom.operators.skew import lookup_join
from tickloom.operators.ticks import price_date
from tickloom.session import materialize, materialize_result

_UNITS_PER_DOLLAR = 10**PRICE_SCALE
_DAY_KEYS = ["symbol", "price_date"]


def _compute_clip_bounds(daily_sums: pa.Array, num_stddevs: int) -> pa.Array:
    """Compute each date's price bounds for the next iteration from its :func:`_exact_sums`.

    The products overflow Spark's decimals, so this step uses arbitrary-precision integer arrays.
    """
    sums = {
        f.name: to_unscaled_prices(daily_sums.field(f.name)).astype(object)
        for f in daily_sums.type
    }
    count = sums["ticks"]
    total = sums["dollars"] * _UNITS_PER_DOLLAR + sums["rest"]
    sum_squares = (
        sums["dollars2"] * _UNITS_PER_DOLLAR**2
        + 2 * sums["mixed"] * _UNITS_PER_DOLLAR
        + sums["rest2"]
    )
    scaled_margin = np.frompyfunc(math.isqrt, 1, 1)(
        num_stddevs**2 * (count * sum_squares - total**2)
    )
    low = np.maximum(-((scaled_margin - total) // count), sums["low"])
    high = np.minimum((total + scaled_margin) // count, sums["high"])
    return pa.StructArray.from_arrays(
        [*map(prices_from_units, (low, high))], ["low", "high"]
    )


def _exact_sums(price: Column, frequency: Column) -> Column:
    """Aggregate the price range and sums, splitting dollars from fractions to avoid overflow."""
    dollars = floor(price).cast("decimal(13,0)")
    fraction = ((price - dollars) * _UNITS_PER_DOLLAR).cast("decimal(8,0)")
    terms = {
        "ticks": lit(1).cast("decimal(1,0)"),
        "dollars": dollars,
        "rest": fraction,
        "dollars2": dollars * dollars,
        "mixed": dollars * fraction,
        "rest2": fraction * fraction,
    }
    return struct(
        F.min(price).alias("low"),
        F.max(price).alias("high"),
        *(F.sum(term * frequency).alias(name) for name, term in terms.items()),
    )


def _clip_until_converged(ticks: DataFrame, num_stddevs: int) -> DataFrame:
    """Return each date's original ``tick_count``, and its ``sums`` and mean after clipping."""

    @arrow_udf(f"low {PRICE_TYPE}, high {PRICE_TYPE}")
    def clip_bounds_udf(daily_sums: pa.Array) -> pa.Array:
        return _compute_clip_bounds(daily_sums, num_stddevs)

    price = col("price_usd")
    frequency = col("count")
    mean = F.sum(price * frequency.cast("decimal(15,0)")).cast("double") / F.sum(
        frequency
    )
    tick_count = coalesce(F.max("tick_count"), F.sum(frequency)).alias("tick_count")
    sums = _exact_sums(price, frequency).alias("sums")
    has_converged = col("next") == struct("sums.low", "sums.high")
    price_counts = ticks.withColumns(
        {"count": lit(1), "tick_count": lit(None).cast("long")}
    )
    converged = []
    while True:
        daily_stats = materialize(
            price_counts.groupBy(*_DAY_KEYS)
            .agg(tick_count, sums, mean.alias("clipped_average"))
            .withColumn("next", clip_bounds_udf("sums"))
        )
        converged.append(daily_stats.where(has_converged))
        next_bounds = daily_stats.where(~has_converged).select(
            *_DAY_KEYS, "tick_count", "next.*"
        )
        if next_bounds.isEmpty():
            return reduce(DataFrame.union, converged)
        inliers = lookup_join(price_counts.drop("tick_count"), next_bounds, _DAY_KEYS)
        inliers = inliers.where(price.between(col("low"), col("high")))
        by_price = inliers.groupBy(*_DAY_KEYS, price, "tick_count")
        price_counts = materialize(by_price.agg(F.sum(frequency).alias("count")))


def compute_clipped_daily_average(ticks: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Compute each date's mean, high and low after sigma clipping has converged.

    Each iteration drops prices strictly more than ``num_stddevs`` population standard deviations
    from the mean of the remaining prices. Dropped ticks stay excluded in later iterations.
    """
    if num_stddevs < 1:
        raise ValueError(
            "deviations must be at least 1, or a date could lose all its ticks"
        )
    dated_ticks = ticks.select("id", "symbol", price_date(), "price_usd")
    inlier_count = col("sums.ticks").cast("long")
    return materialize_result(
        ticks.sparkSession, lambda: _clip_until_converged(dated_ticks, num_stddevs)
    ).select(
        *_DAY_KEYS,
        inlier_count.alias("kept_ticks"),
        (col("tick_count") - inlier_count).alias("dropped_ticks"),
        "clipped_average",
        col("sums.high").alias("clipped_high"),
        col("sums.low").alias("clipped_low"),
    )
