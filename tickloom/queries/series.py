"""Price time series queries: changes, resampling, data quality, indicators and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import clipping, indicators, quality, rankings, resampling
from tickloom.operators.ticks import current_prices, with_changes
from tickloom.sources.datasets import read_table


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_ticks")


def current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each symbol, regardless of its age."""
    return current_prices(_ticks(spark, data_dir))


def tick_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's percent change from the previous tick."""
    return with_changes(
        _ticks(spark, data_dir).select("id", "symbol", "tick_time", "price_usd")
    )


def hourly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to an hourly series, forward-filling prices for up to one day."""
    return resampling.resample_hourly(_ticks(spark, data_dir))


def fill_change_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick's 24-hour change, deriving missing values from the price a day earlier."""
    return resampling.fill_change_24h(_ticks(spark, data_dir))


def time_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP), which is not biased by tick bursts."""
    return resampling.compute_time_weighted_average(_ticks(spark, data_dir))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol's full history for a chart 1,200 pixels wide."""
    return resampling.downsample_for_chart(_ticks(spark, data_dir))


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's hourly collection."""
    return quality.find_collection_gaps(_ticks(spark, data_dir))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale periods in which a source reported the same price for at least three hours."""
    return quality.find_stale_price_runs(_ticks(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each day, such as unrelated amounts scraped from a page."""
    return quality.price_outliers(_ticks(spark, data_dir))


def clipped_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean, high and low after iterative 3-sigma clipping removes outliers."""
    return clipping.compute_clipped_daily_average(_ticks(spark, data_dir))


def rolling_24h_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, high, low and mean over a trailing 24-hour window at each tick."""
    return indicators.rolling_24h_stats(_ticks(spark, data_dir))


def moving_average_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7- and 30-period moving averages of daily closes and flag crossover dates."""
    return indicators.find_moving_average_crossings(_ticks(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily close and the exponential moving average price with a one-day half-life."""
    return indicators.exponential_averages(_ticks(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volatility from tick-to-tick log returns, comparable across symbols."""
    return indicators.compute_realized_volatility(_ticks(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's maximum peak-to-trough drawdown and when it recovered."""
    return indicators.max_drawdown(_ticks(spark, data_dir))


def price_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between price and reported volume for each symbol."""
    return indicators.compute_price_volume_correlation(_ticks(spark, data_dir))


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each date."""
    return rankings.rank_top_movers(_ticks(spark, data_dir))


def market_cap_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by reported market cap per date and compute their shares of the total."""
    return rankings.compute_market_cap_shares(_ticks(spark, data_dir))
