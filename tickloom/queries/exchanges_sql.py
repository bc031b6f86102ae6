"""DuckDB reference SQL defining the expected results of the exchange queries."""

from tickloom.queries.common_sql import MEASURES, daily_bars, percent
from tickloom.queries.series_sql import deduplicate_by_tick_time

VALID_QUOTES = """
    SELECT DISTINCT q.id, exchange_id, name AS exchange_name, symbol, tick_time, price_usd,
        volume_24h
    FROM exchange_prices q JOIN exchanges e ON e.id = exchange_id
    WHERE tick_time IS NOT NULL AND price_usd IS NOT NULL"""

_HOURLY_QUOTES = f"""
    SELECT *, date_trunc('hour', tick_time) AS hour_start FROM ({VALID_QUOTES})
    WHERE price_usd > 0 AND exchange_id IN (SELECT id FROM exchanges WHERE is_active)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, hour_start, exchange_id ORDER BY tick_time DESC, id DESC) = 1"""

MERGED_EXCHANGES = """
    WITH changed AS (
        FROM (FROM exchange_updates
              WHERE length(name) <= 100 AND coalesce(length(website_url), 0) <= 255
                AND coalesce(length(api_endpoint), 0) <= 255
              QUALIFY row_number() OVER (
                  PARTITION BY name ORDER BY seen_at DESC, update_id DESC) = 1) u
        ANTI JOIN exchanges e
          ON u.name = e.name AND u.website_url IS NOT DISTINCT FROM e.website_url
         AND u.api_endpoint IS NOT DISTINCT FROM e.api_endpoint
         AND u.is_active IS NOT DISTINCT FROM e.is_active)
    SELECT name, id AS kept_id, c.website_url, c.api_endpoint, c.is_active, seen_at AS updated_at,
        CASE WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM changed c LEFT JOIN exchanges USING (name)
    UNION ALL
    SELECT name, id, website_url, api_endpoint, is_active, updated_at, 'unchanged'
    FROM exchanges ANTI JOIN changed USING (name)"""

FEED_VALIDATION_RESULTS = """
    SELECT q.id, exchange_id, name AS exchange_name, symbol, tick_time, price_usd,
        count(*) AS deliveries,
        CASE WHEN exchange_id IS NULL OR tick_time IS NULL OR price_usd IS NULL THEN 'missing_value'
             WHEN name IS NULL THEN 'unknown_exchange' ELSE 'loaded' END AS outcome
    FROM exchange_prices q LEFT JOIN exchanges e ON e.id = exchange_id GROUP BY ALL"""

GAP_FILLING_TICKS = """
    WITH offers AS (
        SELECT symbol, date_trunc('hour', tick_time) AS hour_start, tick_time, price_usd,
            id AS quote_id, exchange_id
        FROM exchange_prices
        WHERE price_usd > 0 AND exchange_id IN (SELECT id FROM exchanges WHERE is_active)
        QUALIFY row_number() OVER (
            PARTITION BY symbol, hour_start, exchange_id ORDER BY tick_time DESC, id DESC) = 1),
    hours AS (SELECT DISTINCT symbol, date_trunc('hour', tick_time) AS held FROM price_ticks),
    chosen AS (
        SELECT *, (count(*) OVER (PARTITION BY symbol, hour_start))::INT AS exchange_count
        FROM offers o
        WHERE (SELECT min(held) < hour_start AND max(held) > hour_start
                  AND NOT list_contains(list(held), hour_start)
               FROM hours WHERE hours.symbol = o.symbol)
        QUALIFY row_number() OVER (PARTITION BY symbol, hour_start ORDER BY price_usd, quote_id)
            = (exchange_count + 1) // 2)
    SELECT symbol, hour_start,
        row_number() OVER (ORDER BY tick_time, quote_id)
            + (SELECT greatest(max(id), 0) FROM price_ticks) AS id,
        tick_time, price_usd, quote_id, exchange_id, exchange_count
    FROM chosen"""

EXCHANGE_DAILY_BARS = f"""
    SELECT exchange_id, symbol, price_date, exchange_name, {MEASURES}
    FROM ({daily_bars(f"({VALID_QUOTES})", "exchange_id, exchange_name, symbol")})"""

HOURLY_SPREADS = f"""
    SELECT symbol, hour_start, count(*)::INT AS exchange_count, min(price_usd) AS low_price,
        first(exchange_id ORDER BY price_usd, exchange_id) AS low_exchange_id,
        max(price_usd) AS high_price,
        first(exchange_id ORDER BY price_usd DESC, exchange_id) AS high_exchange_id,
        {percent("low_price", "high_price")} AS spread_percent
    FROM ({_HOURLY_QUOTES}) GROUP BY symbol, hour_start HAVING exchange_count >= 2"""

CONSOLIDATED_PRICES = f"""
    SELECT symbol, hour_start, count(*)::INT AS exchange_count,
        median(price_usd::DOUBLE) AS median_price,
        sum(price_usd::DOUBLE * volume_24h) FILTER (volume_24h > 0)
            / sum(volume_24h) FILTER (volume_24h > 0) AS weighted_price
    FROM ({_HOURLY_QUOTES}) GROUP BY symbol, hour_start"""

EXCHANGE_PREMIUMS = f"""
    SELECT exchange_id, symbol, count(*) AS quote_count, count(premium) AS matched_count,
        avg(premium) AS mean_premium, max(abs(premium)) AS max_abs_premium
    FROM (
        SELECT exchange_id, q.symbol,
            CASE WHEN b.tick_time >= q.tick_time - INTERVAL 2 HOURS
                 THEN {percent("b.price_usd", "q.price_usd")} END AS premium
        FROM (FROM ({VALID_QUOTES}) WHERE price_usd > 0) q
        ASOF LEFT JOIN ({deduplicate_by_tick_time("price_ticks WHERE price_usd > 0")}) b
          ON q.symbol = b.symbol AND q.tick_time >= b.tick_time)
    GROUP BY ALL"""
