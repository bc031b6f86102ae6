"""Approximate queries that trade a known amount of accuracy for speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.resampling import sample_per_series
from tickloom.operators.similarity import find_correlated_peers
from tickloom.operators.sketches import (
    estimate_arrival_delays,
    estimate_price_quantiles,
    estimate_weekly_coverage,
)
from tickloom.plans.exchanges import EXCHANGE_COVERAGE, update_coverage
from tickloom.queries.common import create_scratch_store
from tickloom.sources.datasets import read_table


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five price quantiles per symbol, with a rank error within 0.2%."""
    return estimate_price_quantiles(read_table(spark, data_dir, "price_ticks"))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of tick ingestion latency, with a rank error within 0.01%."""
    return estimate_arrival_delays(read_table(spark, data_dir, "price_ticks"))


def approx_exchange_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily coverage sketches per exchange, and estimate weekly coverage from them."""
    store = create_scratch_store(spark, data_dir)
    update_coverage(store, read_table(spark, data_dir, "exchange_prices"))
    return estimate_weekly_coverage(store.read(EXCHANGE_COVERAGE))


def sample_scatter_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform, deterministic sample of 500 ticks per symbol for scatter charts."""
    return sample_per_series(read_table(spark, data_dir, "price_ticks"))


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five approximate nearest neighbors by daily return correlation."""
    return find_correlated_peers(read_table(spark, data_dir, "price_ticks"))
