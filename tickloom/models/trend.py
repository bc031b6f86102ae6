"""Exponential growth trends."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, exp, log, regr_slope

from tickloom.functions.clock import DAY, date_of, moment, seconds_between
from tickloom.operators.ticks import filter_positive_prices, filter_trailing_days
from tickloom.schemas import SERIES_KEY


def fit_trends(
    ticks: DataFrame,
    now: datetime,
    days: int = 30,
    min_dates: int = 3,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Fit a least-squares line to each series' recent log prices over time.

    ``daily_growth`` is the daily growth factor (1 is flat), and ``projected_price`` is the fitted
    price 24 hours after the latest tick. Series with fewer than ``min_dates`` dates are excluded.
    """
    points = filter_positive_prices(filter_trailing_days(ticks, now, days)).select(
        *keys,
        date_of("tick_time").alias("price_date"),
        (seconds_between(moment(now), "tick_time") / DAY).alias("day"),
        log("price_usd").alias("level"),
    )
    regression_stats = points.groupBy(*keys).agg(
        count("*").alias("tick_count"),
        count_distinct("price_date").alias("dates"),
        regr_slope("level", "day").alias("slope"),
        avg("level").alias("mean_level"),
        (F.max("day") + 1 - avg("day")).alias("days_ahead"),
    )
    slope = col("slope")
    return regression_stats.where(col("dates") >= min_dates).select(
        *keys,
        "tick_count",
        exp(slope).alias("daily_growth"),
        exp(col("mean_level") + slope * col("days_ahead")).alias("projected_price"),
    )
