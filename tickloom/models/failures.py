"""Predict the probability that a collector run is unsuccessful, using strictly earlier runs."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    exp,
    explode,
    hour,
    lit,
    log,
    sin,
    tanh,
    when,
)

from tickloom.functions.clock import HOUR, date_of, seconds_between
from tickloom.models.linear import LinearModel, fit_linear
from tickloom.operators.ordered import OrderedRows, max_fold, nearest_fold, sum_fold

FEATURES = (
    "last_failed",
    "last_went_wrong",
    "recent_trouble",
    "recent_success",
    "track_record",
    "slow_success",
    "daily_sine",
    "daily_cosine",
    "half_daily_sine",
    "half_daily_cosine",
)

# Pseudocounts of total and unsuccessful runs, giving a prior for collectors without history.
_PRIOR_RUNS, _PRIOR_BAD_RUNS = 20, 2
_DECAY_SECONDS = 3 * HOUR
_SLOW_RUN_SECONDS = 15


def build_failure_examples(logs: DataFrame) -> DataFrame:
    """Build one example per run, with a ``went_wrong`` label and features known before it began."""
    run_time = col("collection_time")
    is_failure = col("status") != "SUCCESS"
    duration = col("execution_time_seconds").cast("double")
    # Explode each run into a feature row and an outcome row. Feature rows sort before outcomes
    # with the same timestamp, so a run's outcome can't leak into a retry in the same second.
    is_outcome = col("is_outcome")
    timeline = logs.withColumn("is_outcome", explode(lit([False, True])))
    history = OrderedRows.of(
        timeline, ["collector_id"], ["collection_time", "is_outcome", "id"]
    )
    history = history.before(
        last_status=nearest_fold(when(is_outcome, col("status"))),
        last_bad=max_fold(when(is_outcome & is_failure, run_time)),
        last_good=max_fold(when(is_outcome & ~is_failure, run_time)),
        last_good_seconds=nearest_fold(when(is_outcome & ~is_failure, duration)),
        runs=sum_fold(is_outcome.cast("int")),
        bad_runs=sum_fold((is_outcome & is_failure).cast("int")),
    )

    def recency_weight(timestamp_col: str) -> Column:
        return exp(-seconds_between(timestamp_col, run_time) / _DECAY_SECONDS)

    failure_rate = (col("bad_runs") + _PRIOR_BAD_RUNS) / (col("runs") + _PRIOR_RUNS)
    angle = hour(run_time) * (2 * math.pi / 24)
    features = {
        "last_failed": col("last_status") == "FAILED",
        "last_went_wrong": col("last_status") != "SUCCESS",
        "recent_trouble": recency_weight("last_bad"),
        "recent_success": recency_weight("last_good"),
        "track_record": log(failure_rate * _PRIOR_RUNS / _PRIOR_BAD_RUNS),
        "slow_success": tanh(col("last_good_seconds") / _SLOW_RUN_SECONDS),
        "daily_sine": sin(angle),
        "daily_cosine": cos(angle),
        "half_daily_sine": sin(2 * angle),
        "half_daily_cosine": cos(2 * angle),
    }
    feature_rows = history.frame().where(~is_outcome)
    return feature_rows.select(
        "id",
        "collector_id",
        run_time,
        is_failure.alias("went_wrong"),
        *(
            coalesce(features[name].cast("double"), lit(0.0)).alias(name)
            for name in FEATURES
        ),
    )


def train_failures(examples: DataFrame, cutoff_date: date) -> LinearModel:
    """Fit a logistic regression to the runs dated before ``cutoff_date``."""
    train_df = examples.where(date_of("collection_time") < cutoff_date)
    return fit_linear(
        train_df, FEATURES, col("went_wrong"), penalty=0.005, logistic=True
    )


def predict_failures(model: LinearModel, examples: DataFrame) -> DataFrame:
    """Return each run's predicted failure ``risk`` and ``went_wrong`` label."""
    return examples.select(
        "id", "collector_id", "went_wrong", model.predict().alias("risk")
    )
