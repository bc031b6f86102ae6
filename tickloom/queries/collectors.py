"""Collector health queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.collectors import compute_daily_health, find_outages
from tickloom.sources.datasets import read_table


def collection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collector's daily run outcomes, hours covered, record count and run durations."""
    return compute_daily_health(read_table(spark, data_dir, "collection_logs"))


def collection_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collector's streaks of failed runs, with the first error and recovery time."""
    return find_outages(read_table(spark, data_dir, "collection_logs"))
