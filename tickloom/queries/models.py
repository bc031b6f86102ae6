"""Model queries. A query that trains a model saves it, then scores with the reloaded copy."""

from __future__ import annotations

from datetime import date, datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickloom.models import direction, failures, hourly_patterns, regimes, volatility
from tickloom.models.exchange_bias import fit_exchange_bias
from tickloom.models.linear import LinearModel
from tickloom.models.training import save_json
from tickloom.models.trend import fit_trends
from tickloom.operators import similarity
from tickloom.queries.common import AS_OF, FIRST_TEST_DATE
from tickloom.session import materialize, new_output_path
from tickloom.sources.datasets import read_table

Model = TypeVar("Model", LinearModel, regimes.RegimeModel)


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_ticks")


def _save_and_reload(spark: SparkSession, model: Model, folder: str | None) -> Model:
    folder = folder or new_output_path(spark, "model")
    model.save(spark, folder)
    return type(model).load(spark, folder)


def price_trend_fit(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Fit each symbol's growth trend over the last 30 days and forecast one day ahead."""
    return fit_trends(_ticks(spark, data_dir), now)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components linked by strongly correlated daily returns."""
    return similarity.find_comovement_groups(_ticks(spark, data_dir))


def exchange_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each exchange's multiplicative price bias jointly with the latent true prices."""
    return fit_exchange_bias(
        read_table(spark, data_dir, "exchange_prices"),
        read_table(spark, data_dir, "exchanges"),
    )


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    split: date = FIRST_TEST_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast each symbol's relative price volatility for the dates in the test period."""
    examples = materialize(volatility.volatility_examples(_ticks(spark, data_dir)))
    model = _save_and_reload(
        spark, volatility.train_volatility(examples, split), model_dir
    )
    test_examples = examples.where(
        (col("price_date") >= split) & col("actual").isNotNull()
    )
    return volatility.forecast_volatility(model, test_examples)


def next_day_direction(
    spark: SparkSession,
    data_dir: str,
    split: date = FIRST_TEST_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of closing above the prior day's close, on train and test dates."""
    examples = materialize(direction.direction_examples(_ticks(spark, data_dir)))
    model = _save_and_reload(
        spark, direction.train_direction(examples, split), model_dir
    )
    data_split = when(col("price_date") < split, "train").otherwise("test")
    return direction.predict_direction(model, examples.dropna(subset="went_up")).select(
        "symbol", "price_date", data_split.alias("data_split"), "went_up", "probability"
    )


def run_failure_model(
    spark: SparkSession,
    data_dir: str,
    split: date = FIRST_TEST_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the failure probability of each collection run in the test period."""
    logs = read_table(spark, data_dir, "collection_logs")
    examples = materialize(failures.build_failure_examples(logs))
    model = _save_and_reload(spark, failures.train_failures(examples, split), model_dir)
    test_examples = examples.where(col("collection_time").cast("date") >= split)
    return failures.predict_failures(model, test_examples)


def hourly_pattern_clusters(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Group symbols into four clusters by their hour-of-day price movement profiles."""
    profiles = hourly_patterns.build_hourly_profiles(_ticks(spark, data_dir))
    clusters, centroids = hourly_patterns.cluster_profiles(profiles)
    save_json(
        spark,
        model_dir or new_output_path(spark, "model"),
        {"mean_profiles": centroids},
    )
    return clusters


def volatility_regimes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Segment each symbol's history into low- and high-volatility regimes."""
    activity = materialize(regimes.compute_daily_activity(_ticks(spark, data_dir)))
    model = _save_and_reload(spark, regimes.train_regimes(activity), model_dir)
    return regimes.predict_regime_periods(model, activity)
