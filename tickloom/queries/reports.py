"""Queries for the ten chart reports. Each overwrites its extract and returns its rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.reports import export_reports, run_report
from tickloom.queries.common import AS_OF, create_scratch_store


def _run_report_on_dataset(
    spark: SparkSession, data_dir: str, number: int, now: datetime
) -> DataFrame:
    return run_report(create_scratch_store(spark, data_dir, "price_ticks"), number, now)


def export_all_reports(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Write all ten chart extracts, and return the row count of each."""
    return export_reports(
        create_scratch_store(spark, data_dir, "price_ticks"), "all", now
    )


def report_price_3d(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report 1: tick prices by Unix timestamp over the last 3 days."""
    return _run_report_on_dataset(spark, data_dir, 1, now)


def report_price_7d(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report 2: tick prices by Unix timestamp over the last 7 days."""
    return _run_report_on_dataset(spark, data_dir, 2, now)


def report_daily_candles(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report 3: daily OHLC and mean prices over the last 30 days."""
    return _run_report_on_dataset(spark, data_dir, 3, now)


def report_legacy_candles(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report 3 with legacy behavior: every daily close is the symbol's latest price."""
    return run_report(
        create_scratch_store(spark, data_dir, "price_ticks"), 3, now, legacy_close=True
    )


def report_price_time_scatter(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report 4: time versus price scatter data over the last 7 days."""
    return _run_report_on_dataset(spark, data_dir, 4, now)


def report_daily_avg_change(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report 5: daily mean tick-to-tick percent change over the last 30 days."""
    return _run_report_on_dataset(spark, data_dir, 5, now)


def report_daily_high_low(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report 6: daily high and low prices over the last 12 weeks."""
    return _run_report_on_dataset(spark, data_dir, 6, now)


def report_market_cap(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report 7: daily mean market cap over the last 7 days, assuming a fixed supply."""
    return _run_report_on_dataset(spark, data_dir, 7, now)


def report_volatility(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report 8: daily price standard deviation and mean over the last 30 days."""
    return _run_report_on_dataset(spark, data_dir, 8, now)


def report_hourly_profile(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report 9: mean price and tick count per hour of day over the last 7 days."""
    return _run_report_on_dataset(spark, data_dir, 9, now)


def report_change_heatmap(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report 10: mean tick-to-tick percent change per weekday and hour over the last 30 days."""
    return _run_report_on_dataset(spark, data_dir, 10, now)
