"""Helpers for building test tables from Python rows."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tickloom.schemas import DATASET_TABLES, to_ddl

START = datetime(2024, 3, 9)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(days=0, hours=0, minutes=0, seconds=0):
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(days=days, hours=hours, minutes=minutes, seconds=seconds)


def make_tick(tick_id, time, price, symbol="A", **extra_fields):
    return dict(
        id=tick_id,
        symbol=symbol,
        tick_time=time,
        price_usd=Decimal(str(price)),
        **extra_fields,
    )


def make_hourly_ticks(prices, symbol="A", first_id=1):
    """Build one tick per hour with the given prices."""
    return [
        make_tick(first_id + n, at(hours=n), price, symbol)
        for n, price in enumerate(prices)
    ]


def arrow_table(schema, rows):
    """Build an Arrow table from dicts (missing columns are null) or tuples in column order."""
    schema = DATASET_TABLES[schema] if isinstance(schema, str) else schema
    arrow_types = {
        name: _ARROW_TYPES.get(dtype)
        or pa.decimal128(*map(int, re.findall(r"\d+", dtype)))
        for name, dtype in schema.items()
    }
    rows = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(rows, pa.schema(arrow_types))


def frame(spark, schema, rows):
    """Create a DataFrame. ``schema`` is a column-to-type mapping or a dataset table name."""
    schema = DATASET_TABLES[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(
        arrow_table(schema, rows), StructType.fromDDL(to_ddl(schema))
    )


def create_ticks_df(spark, rows):
    return frame(spark, "price_ticks", rows)


def write_dataset(folder, tables):
    """Write a Parquet dataset, creating empty tables for any omitted from ``tables``."""
    folder.mkdir(exist_ok=True)
    for name in DATASET_TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def group_ticks_by_symbol(ticks):
    """Group ticks by symbol, sorted by tick time and ID."""
    ticks_by_symbol = {}
    for row in sorted(ticks, key=lambda row: (row["tick_time"], row["id"])):
        ticks_by_symbol.setdefault(row["symbol"], []).append(row)
    return ticks_by_symbol
