"""DuckDB SQL fragments shared by the reference queries.

DuckDB divides decimals as doubles, so exact rounding is implemented with integer arithmetic.
"""

from __future__ import annotations

TICK_ORDER = "PARTITION BY symbol ORDER BY tick_time, id"
FIRST_PRICE = "first(price_usd ORDER BY tick_time, id)"
LAST_PRICE = "last(price_usd ORDER BY tick_time, id)"
OHLC = f"""{FIRST_PRICE} AS opening_price, {LAST_PRICE} AS closing_price,
    max(price_usd) AS highest_price, min(price_usd) AS lowest_price"""
MEASURES = """opening_price, closing_price, highest_price, lowest_price, average_price,
    total_volume, price_change, price_change_percent"""


def to_scaled_integer(price: str) -> str:
    """Return SQL that converts a price to an integer in units of 1e-8."""
    return f"(({price})::DECIMAL(38,8) * 100000000)::HUGEINT"


def rounded_ratio(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Return SQL that divides integers, rounds half away from zero and scales by ``10**-scale``."""
    magnitude = f"(2 * abs({numerator}) + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    signed = f"(sign({numerator}) * sign({denominator}) * ({magnitude}))::DECIMAL(38,0)"
    return (
        f"try_cast({signed} * {10.0**-scale:.{scale}f} AS DECIMAL({precision},{scale}))"
    )


def rounded_percent(before: str, after: str) -> str:
    return rounded_ratio(
        f"({to_scaled_integer(after)} - {to_scaled_integer(before)}) * 1000000",
        to_scaled_integer(before),
        10,
        4,
    )


def percent(before: str, after: str) -> str:
    return f"100 * ({after} - {before})::DOUBLE / nullif({before}, 0)::DOUBLE"


def high_precision_mean(price: str) -> str:
    return rounded_ratio(
        f"sum({to_scaled_integer(price)}) * 10000", f"count({price})", 24, 12
    )


def daily_bars(source: str, keys: str = "symbol") -> str:
    """Return SQL that aggregates the ticks in ``source`` into one OHLCV bar per key and date."""
    return f"""
    SELECT {keys}, tick_time::DATE AS price_date, {OHLC},
        {rounded_ratio(f"sum({to_scaled_integer('price_usd')})", "count(*)", 20, 8)} AS average_price,
        try_cast(coalesce(sum(volume_24h), 0) AS BIGINT) AS total_volume,
        {rounded_ratio(to_scaled_integer("closing_price - opening_price"), "10000", 10, 4)} AS price_change,
        {rounded_percent("opening_price", "closing_price")} AS price_change_percent
    FROM {source} GROUP BY {keys}, price_date"""


PRICE_PATTERN = r"'[0-9]+\.?[0-9]*'"


def parse_price_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, {PRICE_PATTERN})
        THEN try_cast(try_cast({text} AS DECIMAL(38,8)) AS DECIMAL(20,8)) END"""


LATEST_TICKS = """
    SELECT symbol, id, tick_time, price_usd FROM price_ticks
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY tick_time DESC, id DESC) = 1"""

ALERT_TRIGGER_CONDITION = """(alert_type = 'ABOVE' AND price_usd >= target_price
    OR alert_type = 'BELOW' AND price_usd <= target_price)"""
