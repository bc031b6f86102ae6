"""Reference DuckDB SQL for the expected results of the alert queries."""

from tickloom.queries.common_sql import (
    ALERT_TRIGGER_CONDITION,
    LATEST_TICKS,
    TICK_ORDER,
    parse_price_sql,
)

FIRING_RULES_WITH_TIME = f"""
    SELECT a.id, symbol, alert_type, target_price, price_usd AS current_price,
        tick_time AS price_time
    FROM price_alerts a JOIN ({LATEST_TICKS}) USING (symbol) WHERE is_active AND {ALERT_TRIGGER_CONDITION}"""

FIRING_RULES = f"SELECT * EXCLUDE (price_time) FROM ({FIRING_RULES_WITH_TIME})"

ACCEPTED_RULES = f"""
    SELECT id, symbol, alert_type, {parse_price_sql("i.target_price")} AS target_price, true AS is_active,
        NULL::TIMESTAMP AS triggered_at
    FROM (FROM (SELECT DISTINCT * FROM alert_imports) QUALIFY count(*) OVER (PARTITION BY id) = 1) i
    WHERE id NOT IN (SELECT id FROM price_alerts) AND symbol IS NOT NULL
      AND alert_type IN ('ABOVE', 'BELOW') AND {parse_price_sql("i.target_price")} IS NOT NULL"""

FIRST_TRIGGERS = f"""
    SELECT a.id, a.symbol, tick_time AS triggered_at, t.id AS tick_id, price_usd AS trigger_price
    FROM (FROM price_alerts WHERE is_active AND triggered_at IS NULL) a
    LEFT JOIN price_ticks t
      ON t.symbol = a.symbol AND (a.created_at IS NULL OR tick_time >= a.created_at)
     AND {ALERT_TRIGGER_CONDITION}
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY tick_time, t.id) = 1"""

RULE_BACKTEST = f"""
    SELECT a.id, count(t.id) AS checks, count(*) FILTER ({ALERT_TRIGGER_CONDITION}) AS firings,
        count(*) FILTER ({ALERT_TRIGGER_CONDITION} AND {ALERT_TRIGGER_CONDITION.replace("price_usd", "previous")} IS NOT TRUE)
            AS crossings
    FROM price_alerts a
    LEFT JOIN (SELECT *, lag(price_usd) OVER ({TICK_ORDER}) AS previous FROM price_ticks) t
        USING (symbol)
    GROUP BY a.id"""
