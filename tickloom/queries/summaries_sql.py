"""DuckDB reference SQL defining the expected results of the summary queries."""

from tickloom.queries.common_sql import (
    MEASURES,
    ALERT_TRIGGER_CONDITION,
    LATEST_TICKS,
    OHLC,
    daily_bars,
    rounded_percent,
)
from tickloom.queries.ingest_sql import PAGE_TICKS

CLOSING_TIME = "tick_time::DATE + INTERVAL '23 hours 55 minutes'"

DAILY_BARS = daily_bars("price_ticks")

MERGED_BARS = f"""
    WITH fresh AS ({DAILY_BARS})
    SELECT fresh.*, id AS kept_id, created_at AS kept_created_at
    FROM fresh LEFT JOIN daily_summaries USING (symbol, price_date)
    UNION ALL
    SELECT symbol, price_date, {MEASURES}, id, created_at
    FROM daily_summaries ANTI JOIN fresh USING (symbol, price_date)"""

MERGED_BARS_FOR_DAY = f"FROM ({MERGED_BARS}) WHERE price_date = DATE '2024-03-13'"

STORED_BARS_FOR_WEEK = """
    SELECT symbol, price_date, opening_price, closing_price, highest_price, lowest_price,
        price_change_percent
    FROM daily_summaries WHERE price_date BETWEEN DATE '2024-03-07' AND DATE '2024-03-14'"""

BARS_AND_TRIGGERED_ALERTS = f"""
    WITH bars AS (FROM ({MERGED_BARS}) WHERE price_date = DATE '2024-03-12'),
    newest AS ({LATEST_TICKS}),
    fired AS (
        SELECT symbol, count(*) FILTER (alert_type = 'ABOVE') AS above,
            count(*) FILTER (alert_type = 'BELOW') AS below
        FROM price_alerts JOIN newest USING (symbol) WHERE is_active AND {ALERT_TRIGGER_CONDITION}
        GROUP BY symbol)
    SELECT symbol, opening_price, closing_price, highest_price, lowest_price,
        price_usd AS current_price, coalesce(above, 0) AS above_fired,
        coalesce(below, 0) AS below_fired
    FROM (FROM bars FULL JOIN fired USING (symbol)) LEFT JOIN newest USING (symbol)"""

NIGHTLY_BARS_OF_PAGES = f"""
    WITH ticks AS (SELECT *, tick_time >= {CLOSING_TIME} AS is_missed FROM ({PAGE_TICKS})),
    counts AS (
        SELECT symbol, tick_time::DATE AS price_date,
            count(*) FILTER (NOT is_missed) AS summarized_ticks,
            count(*) FILTER (is_missed) AS missed_ticks
        FROM ticks GROUP BY ALL)
    SELECT counts.*, opening_price, closing_price, highest_price, lowest_price, average_price
    FROM counts LEFT JOIN ({daily_bars("ticks WHERE NOT is_missed")}) USING (symbol, price_date)"""

LATE_BARS = f"""
    SELECT fresh.*, late_ticks, id AS kept_id
    FROM ({DAILY_BARS}) fresh
    JOIN (SELECT symbol, tick_time::DATE AS price_date, count(*) AS late_ticks FROM price_ticks
          WHERE created_at >= {CLOSING_TIME} GROUP BY ALL) USING (symbol, price_date)
    LEFT JOIN daily_summaries USING (symbol, price_date)"""

BAR_STATUSES = f"""
    SELECT symbol, price_date,
        CASE WHEN s.id IS NULL THEN 'missing' WHEN t.ticks IS NULL THEN 'no_ticks'
             WHEN s.opening_price = t.opening_price AND s.closing_price = t.closing_price
              AND s.highest_price = t.highest_price AND s.lowest_price = t.lowest_price
             THEN 'current' ELSE 'stale' END AS status,
        coalesce(t.ticks, 0) AS tick_count, s.closing_price AS stored_close,
        t.closing_price AS tick_close
    FROM (SELECT symbol, tick_time::DATE AS price_date, {OHLC}, count(*) AS ticks
          FROM price_ticks GROUP BY ALL) t
    FULL JOIN daily_summaries s USING (symbol, price_date)"""

PERIOD_BARS = f"""
    SELECT *, {rounded_percent("opening_price", "closing_price")} AS price_change_percent
    FROM (
        SELECT symbol, period_kind, date_trunc(period_kind, price_date)::DATE AS period_start,
            first(opening_price ORDER BY price_date) AS opening_price,
            last(closing_price ORDER BY price_date) AS closing_price,
            max(highest_price) AS highest_price, min(lowest_price) AS lowest_price,
            count(*)::INT AS day_count
        FROM (SELECT *, unnest(['week', 'month']) AS period_kind FROM daily_summaries)
        GROUP BY ALL)"""

INTRADAY_BARS = f"""
    SELECT symbol, width_minutes, time_bucket(to_minutes(width_minutes), tick_time) AS bar_start,
        {OHLC}, count(*) AS tick_count
    FROM (SELECT *, unnest([15, 60, 240]) AS width_minutes FROM price_ticks) GROUP BY ALL"""
