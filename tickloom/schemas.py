"""Schemas for the store's six tables and their raw input feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from tickloom.functions.decimals import CHANGE_TYPE, PRICE_TYPE

TIMESTAMP = "timestamp_ntz"

# Key columns that identify a price series, and the sort order of ticks within a series.
SERIES_KEY = ("symbol",)
TICK_ORDER = ("tick_time", "id")
TICK_STRUCT = f"struct<tick_time: {TIMESTAMP}, id: bigint, price_usd: {PRICE_TYPE}>"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """Schema, constraints and file layout of a stored table.

    ``key`` uniquely identifies a row. The table is partitioned by ``time_column`` at ``period``
    granularity, or unpartitioned if it has no time column. Files are sorted by ``sort_by``.
    ``lineage`` columns record each row's source; they are stored but not exposed to SQL.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    max_length: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    lineage: Mapping[str, str] = field(default_factory=dict)
    time_column: str | None = None
    period: Literal["day", "week", "month"] = "day"
    sort_by: tuple[str, ...] = ()

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **self.lineage}


QUOTE_COLUMNS = {
    "tick_time": TIMESTAMP,
    "price_usd": PRICE_TYPE,
    "change_24h": CHANGE_TYPE,
    "market_cap": "bigint",
    "volume_24h": "bigint",
}

OHLC_COLUMNS = {
    "opening_price": PRICE_TYPE,
    "closing_price": PRICE_TYPE,
    "highest_price": PRICE_TYPE,
    "lowest_price": PRICE_TYPE,
}

BAR_COLUMNS = {
    **OHLC_COLUMNS,
    "average_price": PRICE_TYPE,
    "total_volume": "bigint",
    "price_change": CHANGE_TYPE,
    "price_change_percent": CHANGE_TYPE,
}

PRICE_TICKS = TableSpec(
    name="price_ticks",
    columns={
        "id": "bigint",
        "symbol": "string",
        **QUOTE_COLUMNS,
        "created_at": TIMESTAMP,
    },
    key=("id",),
    required=("id", "symbol", "tick_time", "price_usd"),
    # A tick's source is a page snapshot, a staging file line, or a gap-filling exchange quote.
    lineage={
        "snapshot_id": "bigint",
        "file_id": "bigint",
        "line_no": "bigint",
        "quote_id": "bigint",
        "exchange_id": "bigint",
        "exchange_count": "int",
    },
    time_column="tick_time",
    sort_by=(*SERIES_KEY, *TICK_ORDER),
)

DAILY_SUMMARIES = TableSpec(
    name="daily_summaries",
    columns={
        "id": "bigint",
        "symbol": "string",
        "price_date": "date",
        **BAR_COLUMNS,
        "created_at": TIMESTAMP,
    },
    key=("symbol", "price_date"),
    required=("id", "symbol", "price_date", *OHLC_COLUMNS, "average_price"),
    defaults={"total_volume": 0},
    time_column="price_date",
    sort_by=SERIES_KEY,
)

PRICE_ALERTS = TableSpec(
    name="price_alerts",
    columns={
        "id": "bigint",
        "symbol": "string",
        "alert_type": "string",
        "target_price": PRICE_TYPE,
        "is_active": "boolean",
        "created_at": TIMESTAMP,
        "triggered_at": TIMESTAMP,
    },
    key=("id",),
    required=("id", "symbol", "alert_type", "target_price"),
    allowed={"alert_type": ("ABOVE", "BELOW")},
    defaults={"is_active": True},
)

COLLECTION_LOGS = TableSpec(
    name="collection_logs",
    columns={
        "id": "bigint",
        "collector_id": "bigint",
        "collection_time": TIMESTAMP,
        "status": "string",
        "error_message": "string",
        "records_processed": "int",
        "execution_time_seconds": "decimal(10,3)",
        "created_at": TIMESTAMP,
    },
    key=("id",),
    required=("id", "collector_id", "collection_time", "status"),
    allowed={"status": ("SUCCESS", "FAILED", "PARTIAL")},
    defaults={"records_processed": 0},
    lineage={
        "run_kind": "string",
        "source_id": "bigint",
        "input_digest": "bigint",
        "first_rejected_id": "bigint",
    },
    time_column="collection_time",
    period="week",
    sort_by=("collection_time",),
)

EXCHANGES = TableSpec(
    name="exchanges",
    columns={
        "id": "bigint",
        "name": "string",
        "website_url": "string",
        "api_endpoint": "string",
        "is_active": "boolean",
        "created_at": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
    key=("name",),
    required=("id", "name"),
    max_length={"name": 100, "website_url": 255, "api_endpoint": 255},
    defaults={"is_active": True},
)

EXCHANGE_PRICES = TableSpec(
    name="exchange_prices",
    columns={
        "id": "bigint",
        "exchange_id": "bigint",
        "symbol": "string",
        "tick_time": TIMESTAMP,
        "price_usd": PRICE_TYPE,
        "volume_24h": "bigint",
        "created_at": TIMESTAMP,
    },
    key=("id",),
    required=("id", "exchange_id", "symbol", "tick_time", "price_usd"),
    lineage={"deliveries": "bigint"},
    time_column="tick_time",
    sort_by=("exchange_id", *SERIES_KEY, *TICK_ORDER),
)

STORE_TABLES = (
    PRICE_TICKS,
    DAILY_SUMMARIES,
    PRICE_ALERTS,
    COLLECTION_LOGS,
    EXCHANGES,
    EXCHANGE_PRICES,
)

PAGE_SNAPSHOTS = {
    "snapshot_id": "bigint",
    "run_id": "bigint",
    "symbol": "string",
    "source_url": "string",
    "fetched_at": TIMESTAMP,
    "html": "string",
}

QUOTE_LINES = {
    "file_id": "bigint",
    "line_no": "bigint",
    "symbol": "string",
    "received_at": TIMESTAMP,
    "raw_line": "string",
}

ALERT_IMPORTS = {
    "id": "bigint",
    "symbol": "string",
    "alert_type": "string",
    "target_price": "string",
}

EXCHANGE_UPDATES = {
    "update_id": "bigint",
    "name": "string",
    "website_url": "string",
    "api_endpoint": "string",
    "is_active": "boolean",
    "seen_at": TIMESTAMP,
}

# Schemas of all tables that a dataset folder may contain, keyed by table name.
DATASET_TABLES = {
    **{spec.name: spec.columns for spec in STORE_TABLES},
    "page_snapshots": PAGE_SNAPSHOTS,
    "quote_lines": QUOTE_LINES,
    "alert_imports": ALERT_IMPORTS,
    "exchange_updates": EXCHANGE_UPDATES,
}
