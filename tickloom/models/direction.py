"""Predict the probability that a symbol closes above its previous day's close.

The model is a ridge regression on the binary outcome, so it directly minimizes the squared error
of its probabilities (Brier score). Predictions stay near 0.5 when the signal is weak.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    percentile,
    tanh,
    when,
)

from tickloom.functions.decimals import log_return
from tickloom.models.linear import LinearModel, fit_linear
from tickloom.operators.bars import daily_bars
from tickloom.operators.ticks import filter_positive_prices

FEATURES = ("last_move", "week_move", "above_day_mean", "above_week_mean", "flat_share")


def direction_examples(ticks: DataFrame) -> DataFrame:
    """Build one example per symbol and ``price_date`` with a close on the previous day.

    Features use earlier dates only. The ``went_up`` label is null if the date itself has no close,
    for example when it is tomorrow.
    """
    by_date = Window.partitionBy("symbol").orderBy("price_date")
    week_window = by_date.rowsBetween(-6, 0)
    month_window = by_date.rowsBetween(-27, 0)
    close = col("closing_price")
    daily_return = col("move")
    bars = (
        daily_bars(filter_positive_prices(ticks))
        .withColumn("move", log_return(lag(close).over(by_date), close))
        .withColumn(
            "usual_move", percentile(F.abs(daily_return), 0.5).over(month_window)
        )
    )

    def normalize(change: Column) -> Column:
        """Scale a change by the rolling median absolute return and map it to [-1, 1] with tanh."""
        return coalesce(tanh(change / (2 * col("usual_move") + 1e-9)), lit(0.0))

    next_date = date_add("price_date", 1)
    has_next_date = lead("price_date").over(by_date) == next_date
    return bars.select(
        "symbol",
        next_date.alias("price_date"),
        when(has_next_date, lead(close).over(by_date) > close).alias("went_up"),
        normalize(daily_return).alias("last_move"),
        normalize(avg(daily_return).over(week_window)).alias("week_move"),
        normalize(log_return(col("average_price"), close)).alias("above_day_mean"),
        normalize(log(close) - avg(log(close)).over(week_window)).alias(
            "above_week_mean"
        ),
        coalesce(
            avg((daily_return == 0).cast("double")).over(month_window), lit(0.0)
        ).alias("flat_share"),
    )


def train_direction(examples: DataFrame, cutoff_date: date) -> LinearModel:
    """Fit the model to labeled examples dated before ``cutoff_date``."""
    train_df = examples.where(
        col("went_up").isNotNull() & (col("price_date") < cutoff_date)
    )
    return fit_linear(
        train_df, FEATURES, col("went_up").cast("double") - 0.5, penalty=0.05
    )


def predict_direction(model: LinearModel, examples: DataFrame) -> DataFrame:
    """Return each example's predicted ``probability`` of a higher close and ``went_up`` label."""
    probability = greatest(lit(0.0), least(0.5 + model.predict(), lit(1.0)))
    return examples.select(
        "symbol", "price_date", "went_up", probability.alias("probability")
    )
