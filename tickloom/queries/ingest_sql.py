"""DuckDB reference SQL defining the expected results of the ingestion queries."""

from tickloom.operators.quotes import REJECT_MESSAGES
from tickloom.queries.common_sql import PRICE_PATTERN, parse_price_sql


def _parse_number(text: str, scale: int, data_type: str) -> str:
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    return f"""CASE WHEN regexp_full_match({text}, {pattern})
        THEN try_cast(try_cast(trim({text}) AS DECIMAL(38,{scale})) AS {data_type}) END"""


def _parse_optional_fields(change: str, market_cap: str, volume: str) -> str:
    return f"""{_parse_number(change, 4, "DECIMAL(10,4)")} AS change_24h,
        {_parse_number(market_cap, 0, "BIGINT")} AS market_cap,
        {_parse_number(volume, 0, "BIGINT")} AS volume_24h"""


def _extract_json_value(key: str) -> str:
    return rf"""nullif(regexp_extract(html, '"{key}":([^,}}\]\n]*)', 1), '')"""


_QUOTE_COLUMNS = "symbol, tick_time, price_usd, change_24h, market_cap, volume_24h"
_MAX_STORED_ID = "(SELECT greatest(coalesce(max(id), 0), 0) FROM price_ticks)"

_PARSED_PAGES = rf"""
    SELECT *, date_trunc('second', fetched_at) AS tick_time, {parse_price_sql("price_text")} AS price_usd,
        {_parse_optional_fields("change_text", "market_cap_text", "volume_text")},
        CASE WHEN price_text IS NULL THEN 'no_price'
             WHEN NOT regexp_full_match(price_text, {PRICE_PATTERN}) THEN 'malformed'
             WHEN price_usd IS NULL THEN 'overflow' END AS reject_reason
    FROM (
        SELECT snapshot_id, run_id, symbol, fetched_at,
            nullif(regexp_extract(html, '"price":"([^"\n]*)"', 1), '') AS quoted,
            nullif(replace(regexp_extract(html, '\$([0-9,]*\.[0-9]*)', 1), ',', ''), '') AS dollar,
            coalesce(quoted, dollar) AS price_text,
            {_extract_json_value("percent_change_24h")} AS change_text,
            {_extract_json_value("market_cap")} AS market_cap_text,
            {_extract_json_value("volume_24h")} AS volume_text
        FROM page_snapshots)"""

_PARSED_LINES = rf"""
    SELECT *, {parse_price_sql("fields[2]")} AS price_usd,
        {_parse_optional_fields("fields[3]", "fields[4]", "fields[5]")},
        CASE WHEN regexp_full_match(fields[1], '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
              AND fields[1] >= '0001'
             THEN try_strptime(fields[1], '%Y-%m-%d %H:%M:%S') END AS tick_time,
        CASE WHEN line IS NULL OR regexp_full_match(line, ' *') THEN 'blank'
             WHEN len(fields) NOT BETWEEN 2 AND 5 THEN 'field_count'
             WHEN tick_time IS NULL THEN 'bad_time'
             WHEN NOT regexp_full_match(fields[2], {PRICE_PATTERN}) THEN 'bad_price'
             WHEN price_usd IS NULL THEN 'overflow' END AS reject_reason
    FROM (SELECT *, regexp_replace(raw_line, '\r\z', '') AS line, string_split(line, ',') AS fields
          FROM quote_lines)"""

PAGE_TICKS = f"""
    SELECT snapshot_id, row_number() OVER (ORDER BY tick_time, snapshot_id) AS id, {_QUOTE_COLUMNS}
    FROM ({_PARSED_PAGES}) WHERE reject_reason IS NULL"""

LINE_TICKS = f"""
    SELECT file_id, line_no, row_number() OVER (ORDER BY tick_time, file_id, line_no) AS id,
        {_QUOTE_COLUMNS}
    FROM ({_PARSED_LINES}) WHERE reject_reason IS NULL"""

APPENDED_PAGE_TICKS = (
    f"SELECT * REPLACE (id + {_MAX_STORED_ID} AS id) FROM ({PAGE_TICKS})"
)

APPENDED_LINE_TICKS = (
    f"SELECT * REPLACE (id + {_MAX_STORED_ID} AS id) FROM ({LINE_TICKS})"
)

PAGE_PRICE_TEXTS = f"""
    SELECT snapshot_id, price_text,
        CASE WHEN quoted IS NOT NULL THEN 'quoted' WHEN dollar IS NOT NULL THEN 'dollar' END
            AS price_source,
        change_text, market_cap_text, volume_text, reject_reason
    FROM ({_PARSED_PAGES})"""

REJECTED_LINES = f"""
    SELECT file_id, line_no, symbol, raw_line, reject_reason FROM ({_PARSED_LINES})
    WHERE reject_reason IS NOT NULL"""

_ERROR_MESSAGE_CASES = " ".join(
    f"WHEN '{reason}' THEN '{message}'" for reason, message in REJECT_MESSAGES.items()
)

_RUNS = f"""
    SELECT run_kind, source_id, date_trunc('second', min(seen)) AS collection_time,
        CASE count(reject_reason) WHEN 0 THEN 'SUCCESS' WHEN count(*) THEN 'FAILED'
             ELSE 'PARTIAL' END AS status,
        (count(*) - count(reject_reason))::INT AS records_processed,
        first(input_id ORDER BY seen, input_id) FILTER (reject_reason IS NOT NULL)
            AS first_rejected_id,
        CASE first(reject_reason ORDER BY reject_reason IS NULL, seen, input_id) {_ERROR_MESSAGE_CASES} END
            AS error_message
    FROM (SELECT 'pages', run_id, snapshot_id, fetched_at, reject_reason FROM ({_PARSED_PAGES})
          UNION ALL SELECT 'lines', file_id, line_no, received_at, reject_reason FROM ({_PARSED_LINES}))
        AS inputs(run_kind, source_id, input_id, seen, reject_reason)
    GROUP BY run_kind, source_id"""

RUN_OUTCOMES = f"""
    SELECT source_id AS run_id, * EXCLUDE (run_kind, source_id)
    FROM ({_RUNS}) WHERE run_kind = 'pages'"""

RUN_LOG = f"""
    SELECT 'earlier' AS run_kind, id AS source_id, id, collector_id, collection_time, status,
        records_processed, error_message
    FROM collection_logs
    UNION ALL
    SELECT run_kind, source_id,
        row_number() OVER (ORDER BY run_kind DESC, collection_time, source_id)
            + (SELECT greatest(coalesce(max(id), 0), 0) FROM collection_logs),
        0, collection_time, status, records_processed, error_message
    FROM ({_RUNS})"""

TRANSFERRED_TICKS = """
    SELECT symbol, date_trunc('second', t.tick_time) AS tick_time,
        row_number() OVER (
            PARTITION BY symbol, date_trunc('second', t.tick_time) ORDER BY t.tick_time, id
        ) AS tie_no,
        price_usd, change_24h, market_cap, volume_24h
    FROM price_ticks t WHERE price_usd >= 0"""

LATEST_PAGES = """
    SELECT symbol, date_trunc('second', p.fetched_at) AS fetched_at, coalesce(html, '') AS html
    FROM page_snapshots p
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY p.fetched_at DESC, snapshot_id DESC) = 1
"""

STAGING_LINES = """
    SELECT symbol, concat(strftime(tick_time, '%Y-%m-%d %H:%M:%S'), ',', price_usd, ',',
                          change_24h, ',', market_cap, ',', volume_24h) AS csv_line
    FROM price_ticks"""

EXTRACT_POINTS = """
    SELECT 'ticks' AS extract_name, symbol, date_trunc('second', tick_time) AS point_time,
        price_usd, NULL::DECIMAL(10,4) AS change_percent
    FROM price_ticks
    UNION ALL
    SELECT 'daily', symbol, price_date::TIMESTAMP, closing_price, price_change_percent
    FROM daily_summaries"""

# Maps each (feed table, id column) to its (rule, column, violation condition) entries.
_CONSTRAINT_RULES = {
    ("alert_imports", "id"): (
        ("not_null", "symbol", "symbol IS NULL"),
        ("not_null", "alert_type", "alert_type IS NULL"),
        ("not_null", "target_price", "target_price IS NULL"),
        ("enum", "alert_type", "alert_type NOT IN ('ABOVE', 'BELOW')"),
        (
            "decimal",
            "target_price",
            f"target_price NOTNULL AND {parse_price_sql('target_price')} ISNULL",
        ),
        ("primary_key", "id", "count(*) OVER (PARTITION BY id) > 1"),
    ),
    ("exchange_prices", "id"): (
        ("not_null", "exchange_id", "exchange_id IS NULL"),
        ("not_null", "tick_time", "tick_time IS NULL"),
        ("not_null", "price_usd", "price_usd IS NULL"),
        ("primary_key", "id", "count(*) OVER (PARTITION BY id) > 1"),
    ),
    ("exchange_updates", "update_id"): (
        ("not_null", "name", "name IS NULL"),
        ("length", "name", "length(name) > 100"),
        ("length", "website_url", "length(website_url) > 255"),
        ("length", "api_endpoint", "length(api_endpoint) > 255"),
        ("primary_key", "update_id", "count(*) OVER (PARTITION BY update_id) > 1"),
        (
            "unique",
            "name",
            "name NOTNULL AND count(DISTINCT update_id) OVER (PARTITION BY name) > 1",
        ),
    ),
}

CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, id, '{rule}' AS rule, '{column}' AS column_name,
        count(*) AS row_count
    FROM (SELECT {id_column} AS id, {condition} AS is_broken FROM {table})
    WHERE is_broken GROUP BY id"""
    for (table, id_column), rules in _CONSTRAINT_RULES.items()
    for rule, column, condition in rules
)
