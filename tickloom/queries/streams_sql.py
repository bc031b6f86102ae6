"""DuckDB reference SQL defining the expected final results of the streaming queries."""

from tickloom.queries.common_sql import (
    LAST_PRICE,
    OHLC,
    TICK_ORDER,
    daily_bars,
    percent,
)
from tickloom.queries.ingest_sql import LINE_TICKS
from tickloom.queries.summaries_sql import CLOSING_TIME, MERGED_BARS

LOADED_LINES = (
    f"SELECT * EXCLUDE (id) REPLACE (line_no::INT AS line_no) FROM ({LINE_TICKS})"
)

NIGHTLY_BARS = daily_bars(
    f"price_ticks WHERE coalesce(created_at, tick_time) < {CLOSING_TIME}"
)

CURRENT_BARS = f"SELECT * EXCLUDE (kept_created_at) FROM ({MERGED_BARS})"

SLIDING_BARS = f"""
    SELECT symbol, date_trunc('hour', tick_time) - to_hours(step) AS window_start, {OHLC},
        count(*) AS tick_count
    FROM (SELECT *, unnest(range(24)) AS step FROM price_ticks) GROUP BY ALL"""

TICK_BURSTS = f"""
    SELECT symbol, min(tick_time) AS started_at, max(tick_time) AS ended_at, count(*) AS tick_count,
        min(price_usd) AS lowest_price, max(price_usd) AS highest_price
    FROM (SELECT *, count(*) FILTER (tick_time > previous + INTERVAL 10 SECONDS)
              OVER ({TICK_ORDER}) AS pauses
          FROM (SELECT *, lag(tick_time) OVER ({TICK_ORDER}) AS previous FROM price_ticks))
    GROUP BY symbol, pauses HAVING tick_count >= 3"""

PRICE_JUMPS = f"""
    SELECT id, symbol, tick_time, price_usd, previous_id,
        {percent("previous", "price_usd")} AS price_change
    FROM (SELECT *, lag(id) OVER ticks AS previous_id, lag(price_usd) OVER ticks AS previous
          FROM price_ticks WINDOW ticks AS ({TICK_ORDER}))
    WHERE previous > 0 AND abs(price_usd - previous) * 50 >= previous"""

EXCHANGE_DIVERGENCES = f"""
    SELECT *, {percent("tick_price", "exchange_price")} AS divergence_percent
    FROM (SELECT exchange_id, symbol, date_trunc('hour', tick_time) AS hour_start,
              {LAST_PRICE} AS exchange_price
          FROM exchange_prices WHERE price_usd > 0 AND exchange_id IS NOT NULL GROUP BY ALL)
    JOIN (SELECT symbol, date_trunc('hour', tick_time) AS hour_start, {LAST_PRICE} AS tick_price
          FROM price_ticks WHERE price_usd > 0 GROUP BY ALL) USING (symbol, hour_start)
    WHERE abs(exchange_price - tick_price) * 100 > tick_price"""
