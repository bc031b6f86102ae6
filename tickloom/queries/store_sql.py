"""DuckDB reference SQL defining the expected results of the store queries."""

from tickloom.queries.common_sql import FIRST_PRICE, LAST_PRICE, high_precision_mean

DAILY_LAST_TICKS = """
    SELECT *, tick_time::DATE AS date_only FROM price_ticks
    QUALIFY tick_time = max(tick_time) OVER (PARTITION BY symbol, tick_time::DATE)"""

PRICE_TRENDS = f"""
    SELECT symbol, tick_time::DATE AS price_date, min(price_usd) AS daily_low,
        max(price_usd) AS daily_high, {high_precision_mean("price_usd")} AS daily_average,
        {FIRST_PRICE} AS opening_price, {LAST_PRICE} AS closing_price
    FROM price_ticks GROUP BY symbol, price_date"""

STORE_INVENTORY = f"""
    SELECT 'price_ticks' AS object_name, 'table' AS object_kind, count(*) AS row_count
    FROM price_ticks
    UNION ALL SELECT 'daily_summaries', 'table', count(*) FROM daily_summaries
    UNION ALL SELECT 'price_alerts', 'table', count(*) FROM price_alerts
    UNION ALL SELECT 'collection_logs', 'table', count(*) FROM collection_logs
    UNION ALL SELECT 'exchanges', 'table', count(*) FROM exchanges
    UNION ALL SELECT 'exchange_prices', 'table', 0
    UNION ALL SELECT 'latest_price', 'view', count(*) FROM ({DAILY_LAST_TICKS})
    UNION ALL SELECT 'price_trends', 'view', count(*) FROM ({PRICE_TRENDS})"""

DAILY_OVERVIEW = f"""
    SELECT day, count(*) FILTER (kind = 'trend') AS symbols,
        count(*) FILTER (kind = 'rise') AS risers, count(*) FILTER (kind = 'last') AS last_ticks,
        count(*) FILTER (kind = 'bar') AS stored_bars, count(*) FILTER (kind = 'rule') AS new_rules,
        count(*) FILTER (kind = 'failure') AS failed_runs,
        count(*) FILTER (kind = 'quote') AS active_exchange_quotes
    FROM (
        SELECT price_date AS day, 'trend' AS kind FROM ({PRICE_TRENDS})
        UNION ALL SELECT price_date, 'rise' FROM ({PRICE_TRENDS})
            WHERE closing_price > opening_price
        UNION ALL SELECT date_only, 'last' FROM ({DAILY_LAST_TICKS})
        UNION ALL SELECT price_date, 'bar' FROM daily_summaries
        UNION ALL SELECT created_at::DATE, 'rule' FROM price_alerts
        UNION ALL SELECT collection_time::DATE, 'failure' FROM collection_logs
            WHERE status = 'FAILED'
        UNION ALL SELECT tick_time::DATE, 'quote'
            FROM exchange_prices JOIN exchanges e ON e.id = exchange_id WHERE is_active)
    WHERE day IS NOT NULL GROUP BY day"""

PURGED_LOG_COUNTS = """
    SELECT collector_id, count(*) FILTER (expired) AS removed_rows,
        count(*) FILTER (NOT expired) AS kept_rows,
        min(collection_time) FILTER (NOT expired) AS oldest_kept
    FROM (SELECT *, collection_time <= TIMESTAMP '2024-02-08 02:00:00' AS expired
          FROM collection_logs)
    GROUP BY collector_id"""

DISTINCT_QUOTES = """
    SELECT *, count(*) OVER quote AS copies FROM price_ticks
    WINDOW quote AS (PARTITION BY symbol, tick_time, price_usd, change_24h, market_cap, volume_24h)
    QUALIFY id = min(id) OVER quote"""
