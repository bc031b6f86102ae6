"""Forecast next-day relative volatility: the standard deviation of prices divided by their mean.

A single outlier can inflate a day's volatility a thousandfold, so the model works in log space,
uses a rolling median as each symbol's baseline, and fits only a clipped deviation from it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    exp,
    greatest,
    lead,
    least,
    lit,
    log,
    percentile,
    weekday,
    when,
)

from tickloom.models.linear import LinearModel, fit_linear
from tickloom.operators.spread import population_stddev
from tickloom.operators.ticks import filter_positive_prices, price_date

FEATURES = ("yesterday", "last_week", "tick_surplus", "is_weekend")

# Added before taking logarithms, since a constant price has zero volatility.
_VOLATILITY_FLOOR = 1e-6
_MAX_LOG_DEVIATION = 1.0


def _clipped_log_deviation(log_volatility: Column) -> Column:
    deviation = log_volatility - col("usual")
    return greatest(lit(-_MAX_LOG_DEVIATION), least(deviation, lit(_MAX_LOG_DEVIATION)))


def volatility_examples(ticks: DataFrame) -> DataFrame:
    """Build one example per symbol and ``price_date`` with a volatility for the previous day.

    Features use earlier dates only. The ``actual`` label is null if the date itself has fewer than
    two positive prices, for example when it is tomorrow.
    """
    daily_stats = (
        filter_positive_prices(ticks)
        .groupBy("symbol", price_date())
        .agg(
            count("*").alias("ticks"),
            (
                population_stddev("price_usd") / avg(col("price_usd").cast("double"))
            ).alias("previous"),
        )
        .where(col("ticks") >= 2)
        .withColumn("level", log(col("previous") + _VOLATILITY_FLOOR))
    )
    by_date = Window.partitionBy("symbol").orderBy("price_date")
    month_window = by_date.rowsBetween(-27, 0)
    week_window = by_date.rowsBetween(-6, 0)
    next_date = date_add("price_date", 1)
    has_next_date = lead("price_date").over(by_date) == next_date
    return daily_stats.withColumn(
        "usual", percentile("level", 0.5).over(month_window)
    ).select(
        "symbol",
        next_date.alias("price_date"),
        "previous",
        when(has_next_date, lead("previous").over(by_date)).alias("actual"),
        "usual",
        _clipped_log_deviation(col("level")).alias("yesterday"),
        _clipped_log_deviation(percentile("level", 0.5).over(week_window)).alias(
            "last_week"
        ),
        (log("ticks") - avg(log("ticks")).over(month_window)).alias("tick_surplus"),
        (weekday(next_date) >= 5).cast("double").alias("is_weekend"),
    )


def train_volatility(examples: DataFrame, cutoff_date: date) -> LinearModel:
    """Fit the model to labeled examples dated before ``cutoff_date``."""
    train_df = examples.where(
        col("actual").isNotNull() & (col("price_date") < cutoff_date)
    )
    return fit_linear(
        train_df,
        FEATURES,
        _clipped_log_deviation(log(col("actual") + _VOLATILITY_FLOOR)),
        penalty=0.001,
    )


def forecast_volatility(model: LinearModel, examples: DataFrame) -> DataFrame:
    """Return each example's ``forecast`` with its ``previous`` and ``actual`` volatility."""
    forecast = greatest(
        exp(col("usual") + model.predict()) - _VOLATILITY_FLOOR, lit(0.0)
    )
    # Round for reproducibility, since the last digits of a standard deviation depend on row order.
    forecast = F.round(forecast, 9)
    return examples.select(
        "symbol", "price_date", "previous", "actual", forecast.alias("forecast")
    )
