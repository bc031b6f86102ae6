"""DuckDB reference SQL defining the expected results of the time series queries."""

from tickloom.queries.common_sql import (
    LAST_PRICE,
    LATEST_TICKS,
    TICK_ORDER,
    daily_bars,
    percent,
    rounded_percent,
    to_scaled_integer,
)

_EPOCH_SECONDS = "epoch(date_trunc('second', tick_time))::BIGINT"


def deduplicate_by_tick_time(source: str) -> str:
    """Return SQL that deduplicates ``source`` by symbol and tick time, keeping the highest id."""
    return f"FROM {source} QUALIFY id = max(id) OVER (PARTITION BY symbol, tick_time)"


def _twice_median(column: str) -> str:
    return f"""list_sort(list({column}))[(count(*) + 1) // 2]
        + list_sort(list({column}))[count(*) // 2 + 1]"""


CURRENT_PRICES = LATEST_TICKS

TICK_CHANGES = f"""
    SELECT id, symbol, tick_time, price_usd, lag(price_usd) OVER ({TICK_ORDER}) AS previous_price,
        {percent("previous_price", "price_usd")} AS price_change
    FROM price_ticks"""

HOURLY_GRID = f"""
    SELECT g.symbol, grid_time, id AS tick_id, price_usd,
        (epoch_us(grid_time) - epoch_us(tick_time)) // 1000000 AS age_seconds
    FROM (SELECT DISTINCT symbol, date_trunc('hour', tick_time) + to_hours(step) AS grid_time
          FROM (SELECT *, unnest(range(26)) AS step FROM price_ticks)) g
    ASOF JOIN ({deduplicate_by_tick_time("price_ticks")}) t ON g.symbol = t.symbol AND grid_time >= tick_time
    WHERE grid_time <= tick_time + INTERVAL 24 HOURS"""

FILLED_CHANGES = f"""
    SELECT id, symbol, base_id, coalesce(reported, derived) AS change_24h,
        CASE WHEN reported IS NOT NULL THEN 'reported' WHEN derived IS NOT NULL THEN 'derived'
             ELSE 'unknown' END AS origin
    FROM (
        SELECT t.id, t.symbol, t.change_24h AS reported,
            b.tick_time >= t.tick_time - INTERVAL 26 HOURS AS has_base,
            CASE WHEN has_base THEN b.id END AS base_id,
            CASE WHEN has_base THEN {rounded_percent("b.price_usd", "t.price_usd")} END AS derived
        FROM price_ticks t ASOF LEFT JOIN ({deduplicate_by_tick_time("price_ticks")}) b
          ON t.symbol = b.symbol AND t.tick_time - INTERVAL 24 HOURS >= b.tick_time)"""

TIME_WEIGHTED_PRICES = f"""
    SELECT symbol, price_date, sum(stood)::BIGINT AS covered_seconds,
        sum({to_scaled_integer("price_usd")} * stood) / sum(stood) / 1e8 AS weighted_price
    FROM (
        SELECT *, tick_time::DATE AS price_date,
            coalesce(lead({_EPOCH_SECONDS}) OVER (PARTITION BY symbol, price_date ORDER BY tick_time, id),
                     epoch(price_date + 1)::BIGINT) - {_EPOCH_SECONDS} AS stood
        FROM price_ticks)
    GROUP BY ALL"""

CHART_TICKS = f"""
    SELECT id, symbol, pixel, tick_time, price_usd
    FROM (SELECT *, (1200 * ({_EPOCH_SECONDS} - min({_EPOCH_SECONDS}) OVER whole)
                     // (max({_EPOCH_SECONDS}) OVER whole - min({_EPOCH_SECONDS}) OVER whole + 1))::INT AS pixel
          FROM price_ticks WINDOW whole AS (PARTITION BY symbol))
    QUALIFY 1 IN (
        row_number() OVER (PARTITION BY symbol, pixel ORDER BY tick_time, id),
        row_number() OVER (PARTITION BY symbol, pixel ORDER BY tick_time DESC, id DESC),
        row_number() OVER (PARTITION BY symbol, pixel ORDER BY price_usd, tick_time, id),
        row_number() OVER (PARTITION BY symbol, pixel ORDER BY price_usd DESC, tick_time, id))"""

COLLECTION_GAPS = """
    SELECT *, date_diff('hour', last_before, first_after) - 1 AS missed_hours
    FROM (SELECT symbol,
              lag(tick_time) OVER (PARTITION BY symbol ORDER BY tick_time) AS last_before,
              tick_time AS first_after
          FROM price_ticks)
    WHERE missed_hours > 0"""

STALE_PRICE_RUNS = f"""
    SELECT first(id ORDER BY tick_time, id) AS first_id, symbol, min(tick_time) AS started_at,
        max(tick_time) AS ended_at, price_usd, count(*) AS tick_count
    FROM (SELECT *, row_number() OVER ({TICK_ORDER})
              - row_number() OVER (PARTITION BY symbol, price_usd ORDER BY tick_time, id) AS run
          FROM price_ticks)
    GROUP BY symbol, price_usd, run
    HAVING tick_count >= 3 AND ended_at >= started_at + INTERVAL 3 HOURS"""

PRICE_OUTLIERS = f"""
    WITH dated AS (SELECT *, tick_time::DATE AS day, {to_scaled_integer("price_usd")} AS amount
                   FROM price_ticks),
    centred AS (
        SELECT *, abs(2 * amount - median2) AS distance2
        FROM dated JOIN (SELECT symbol, day, {_twice_median("amount")} AS median2
                         FROM dated GROUP BY symbol, day) USING (symbol, day))
    SELECT id, symbol, tick_time, price_usd, median2 / 2e8 AS median_price,
        deviation4 / 4e8 AS median_deviation
    FROM centred JOIN (SELECT symbol, day, {_twice_median("distance2")} AS deviation4
                       FROM centred GROUP BY symbol, day) USING (symbol, day)
    WHERE 2 * distance2 > 10 * deviation4 AND 20 * distance2 > abs(median2)"""

ROLLING_24H_STATS = """
    SELECT id, symbol, tick_time, count(*) OVER day AS tick_count,
        max(price_usd) OVER day AS high_24h, min(price_usd) OVER day AS low_24h,
        avg(price_usd) OVER day AS mean_24h
    FROM price_ticks
    WINDOW day AS (PARTITION BY symbol ORDER BY tick_time RANGE INTERVAL 24 HOURS PRECEDING)"""

MOVING_AVERAGE_CROSSINGS = f"""
    WITH closes AS (
        SELECT symbol, tick_time::DATE AS price_date, {LAST_PRICE} AS closing_price
        FROM price_ticks GROUP BY ALL),
    sums AS (
        SELECT *,
            CASE WHEN count(*) OVER fast = 7 THEN sum(closing_price) OVER fast END AS sum_7,
            CASE WHEN count(*) OVER slow = 30 THEN sum(closing_price) OVER slow END AS sum_30,
            (sum_7 * 30 > sum_30 * 7)::INT AS above
        FROM closes
        WINDOW fast AS (PARTITION BY symbol ORDER BY price_date ROWS 6 PRECEDING),
               slow AS (PARTITION BY symbol ORDER BY price_date ROWS 29 PRECEDING))
    SELECT symbol, price_date, closing_price, sum_7::DOUBLE / 7 AS mean_7,
        sum_30::DOUBLE / 30 AS mean_30,
        CASE above - lag(above) OVER (PARTITION BY symbol ORDER BY price_date)
             WHEN 1 THEN 'up' WHEN -1 THEN 'down' END AS crossing
    FROM sums"""

REALIZED_VOLATILITY = f"""
    SELECT symbol, tick_time::DATE AS price_date, count(*) AS return_count,
        sqrt(sum(ln(price_usd::DOUBLE / previous::DOUBLE) ** 2)) AS realized_volatility
    FROM (SELECT *, lag(price_usd) OVER ({TICK_ORDER}) AS previous
          FROM price_ticks WHERE price_usd > 0)
    WHERE previous IS NOT NULL GROUP BY ALL"""

MAX_DRAWDOWNS = f"""
    WITH ticks AS (
        SELECT *, row_number() OVER ({TICK_ORDER}) AS place,
            max(price_usd) OVER ({TICK_ORDER}) AS peak
        FROM price_ticks WHERE price_usd > 0),
    troughs AS (
        FROM ticks WHERE price_usd < peak
        QUALIFY row_number() OVER (
            PARTITION BY symbol
            ORDER BY {to_scaled_integer("price_usd")} / {to_scaled_integer("peak")},
                {to_scaled_integer("price_usd - peak")} / {to_scaled_integer("peak")}, place) = 1),
    falls AS (
        SELECT symbol, -{percent("d.peak", "d.price_usd")} AS depth,
            min(t.tick_time) FILTER (t.price_usd = d.peak) AS peak_time, d.peak AS peak_price,
            d.tick_time AS trough_time, d.price_usd AS trough_price,
            min(t.tick_time) FILTER (t.place > d.place AND t.price_usd >= d.peak) AS recovered_at
        FROM troughs d JOIN ticks t USING (symbol) GROUP BY ALL)
    SELECT symbol, coalesce(depth, 0) AS drawdown_percent, peak_time, peak_price, trough_time,
        trough_price, recovered_at
    FROM (SELECT DISTINCT symbol FROM ticks) LEFT JOIN falls USING (symbol)"""

PRICE_VOLUME_CORRELATIONS = """
    SELECT symbol, count(volume_24h) AS pair_count,
        CASE WHEN count(DISTINCT volume_24h) > 1
              AND count(DISTINCT price_usd) FILTER (volume_24h IS NOT NULL) > 1
             THEN corr(price_usd - least_price, volume_24h - least_volume) END AS correlation
    FROM (SELECT *, min(price_usd) FILTER (volume_24h IS NOT NULL) OVER series AS least_price,
              min(volume_24h::HUGEINT) OVER series AS least_volume
          FROM price_ticks WINDOW series AS (PARTITION BY symbol))
    GROUP BY symbol"""

TOP_MOVERS = f"""
    SELECT price_date, CASE WHEN price_change_percent > 0 THEN 'gain' ELSE 'loss' END AS direction,
        row_number() OVER (PARTITION BY price_date, direction
                           ORDER BY abs(price_change_percent) DESC, symbol)::INT AS place,
        symbol, price_change_percent
    FROM ({daily_bars("price_ticks")}) WHERE price_change_percent <> 0 QUALIFY place <= 10"""

MARKET_CAP_SHARES = """
    SELECT *,
        100 * market_cap::DOUBLE / sum(market_cap) OVER (PARTITION BY price_date) AS share_percent,
        rank() OVER (PARTITION BY price_date ORDER BY market_cap DESC)::INT AS cap_rank
    FROM (SELECT tick_time::DATE AS price_date, symbol,
              last(t.market_cap ORDER BY tick_time, id) AS market_cap
          FROM price_ticks t WHERE t.market_cap > 0 GROUP BY ALL)"""
