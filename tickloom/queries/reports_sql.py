"""DuckDB reference SQL defining the expected results of the report queries."""

from tickloom.queries.common_sql import (
    FIRST_PRICE,
    LAST_PRICE,
    LATEST_TICKS,
    TICK_ORDER,
    high_precision_mean,
    percent,
    rounded_ratio,
    to_scaled_integer,
)


def lookback_condition(days: int) -> str:
    """Return a SQL predicate that filters ticks to a lookback window of ``days`` days."""
    return f"tick_time >= TIMESTAMP '2024-03-14 12:00:00' - INTERVAL {days} DAYS"


_EPOCH_SECONDS = "epoch(date_trunc('second', tick_time))::BIGINT - 8 * 3600"

_CHANGES = f"""
    SELECT *, {percent("previous", "price_usd")} AS change
    FROM (SELECT *, lag(price_usd) OVER ({TICK_ORDER}) AS previous
          FROM price_ticks WHERE {lookback_condition(30)})
    WHERE previous <> 0"""

PRICES_LAST_3_DAYS = f"""
    SELECT id, symbol, {_EPOCH_SECONDS} AS epoch_seconds, price_usd FROM price_ticks WHERE {lookback_condition(3)}"""

PRICES_LAST_7_DAYS = f"""
    SELECT id, symbol, {_EPOCH_SECONDS} AS epoch_seconds, price_usd FROM price_ticks WHERE {lookback_condition(7)}"""

DAILY_CANDLES = f"""
    SELECT symbol, price_date, lowest_price, highest_price, opening_price, closing_price,
        average_price, price_usd AS newest_price
    FROM (SELECT symbol, tick_time::DATE AS price_date, min(price_usd) AS lowest_price,
              max(price_usd) AS highest_price, {high_precision_mean("price_usd")} AS average_price
          FROM price_ticks WHERE {lookback_condition(30)} GROUP BY symbol, price_date)
    JOIN (SELECT symbol, tick_time::DATE AS price_date, {FIRST_PRICE} AS opening_price,
              {LAST_PRICE} AS closing_price
          FROM price_ticks GROUP BY ALL) USING (symbol, price_date)
    JOIN ({LATEST_TICKS}) USING (symbol)"""

LEGACY_CANDLES = f"""
    SELECT * EXCLUDE (newest_price) REPLACE (newest_price AS closing_price)
    FROM ({DAILY_CANDLES})"""

PRICE_TIME_SCATTER = f"""
    SELECT id, symbol, price_usd, {_EPOCH_SECONDS} AS time_indicator FROM price_ticks WHERE {lookback_condition(7)}"""

DAILY_AVG_CHANGE = f"""
    SELECT symbol, tick_time::DATE AS price_date, avg(change) AS avg_change
    FROM ({_CHANGES}) GROUP BY ALL"""

DAILY_HIGH_LOW = f"""
    SELECT symbol, tick_time::DATE AS price_date, max(price_usd) AS highest_price,
        min(price_usd) AS lowest_price
    FROM price_ticks WHERE {lookback_condition(84)} GROUP BY ALL"""

DAILY_MARKET_CAP = f"""
    SELECT symbol, tick_time::DATE AS price_date,
        {rounded_ratio(f"sum({to_scaled_integer('price_usd')}) * 19000000 * 10000", "count(*)", 33, 12)}
            AS daily_avg_market_cap
    FROM price_ticks WHERE {lookback_condition(7)} GROUP BY symbol, price_date"""

DAILY_VOLATILITY = f"""
    SELECT symbol, tick_time::DATE AS price_date, stddev_pop(price_usd - low) AS volatility,
        {high_precision_mean("price_usd")} AS avg_price
    FROM (SELECT *, min(price_usd) OVER (PARTITION BY symbol, tick_time::DATE) AS low
          FROM price_ticks WHERE {lookback_condition(30)})
    GROUP BY symbol, price_date"""

HOURLY_PROFILE = f"""
    SELECT symbol, hour(tick_time)::INT AS hour_of_day, {high_precision_mean("price_usd")} AS avg_price,
        count(*) AS tick_count
    FROM price_ticks WHERE {lookback_condition(7)} GROUP BY symbol, hour_of_day"""

CHANGE_HEATMAP = f"""
    SELECT symbol, (dayofweek(tick_time) + 1)::INT AS day_of_week,
        hour(tick_time)::INT AS hour_of_day, avg(change) AS avg_change
    FROM ({_CHANGES}) GROUP BY ALL"""

_REPORT_QUERIES = (
    PRICES_LAST_3_DAYS,
    PRICES_LAST_7_DAYS,
    DAILY_CANDLES,
    PRICE_TIME_SCATTER,
    DAILY_AVG_CHANGE,
    DAILY_HIGH_LOW,
    DAILY_MARKET_CAP,
    DAILY_VOLATILITY,
    HOURLY_PROFILE,
    CHANGE_HEATMAP,
)

REPORT_LINE_COUNTS = " UNION ALL ".join(
    f"SELECT {number} AS report_no, count(*) AS row_count FROM ({report_sql})"
    for number, report_sql in enumerate(_REPORT_QUERIES, start=1)
)
