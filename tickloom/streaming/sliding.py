"""Incrementally compute 24-hour bars with a one-hour slide from a tick stream.

A native sliding window would replicate every tick 24 times. Instead, the streaming state holds one
bar per symbol and hour, and the windows affected by a batch are rebuilt from those hourly bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    greatest,
    lag,
    last,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import HOUR, date_of, from_whole_seconds, time_bucket
from tickloom.operators.bars import bar_partial_aggs, ohlc
from tickloom.operators.skew import lookup_join
from tickloom.operators.ticks import hour_start
from tickloom.plans.writes import replace_groups
from tickloom.schemas import OHLC_COLUMNS, SERIES_KEY, TIMESTAMP, TableSpec
from tickloom.session import materialize
from tickloom.sources.store import Store
from tickloom.streaming.history import read_pruned_partitions
from tickloom.streaming.runner import start_stream

HOURLY_BARS = TableSpec(
    name="hourly_bars",
    columns={
        "symbol": "string",
        "hour_start": TIMESTAMP,
        **OHLC_COLUMNS,
        "tick_count": "bigint",
    },
    key=("symbol", "hour_start"),
    time_column="hour_start",
    sort_by=SERIES_KEY,
)

SLIDING_BARS = TableSpec(
    name="sliding_bars",
    columns={
        "symbol": "string",
        "window_start": TIMESTAMP,
        **OHLC_COLUMNS,
        "tick_count": "bigint",
        "start_date": "date",
    },
    key=("symbol", "window_start"),
    time_column="start_date",
    sort_by=SERIES_KEY,
)

_MAX_HOUR_OFFSET = 23


def _build_sliding_bars(hourly_bars: DataFrame) -> DataFrame:
    """Build a bar for every 24-hour window that contains at least one hourly bar.

    A symbol has at most one row per hour, which bounds the size of its window partition.
    """
    hour = col("hour")
    hour_window = Window.partitionBy("symbol").orderBy("hour")
    first_start = greatest(hour - _MAX_HOUR_OFFSET, lag(hour).over(hour_window) + 1)
    # Each hourly bar supplies the opening price for windows that start after the previous bar.
    window_starts = (
        hourly_bars.withColumn("hour", time_bucket("hour_start", HOUR))
        .withColumn("first_start", first_start)
        .withColumn("start", explode(sequence("first_start", hour)))
    )
    sliding_window = (
        Window.partitionBy("symbol").orderBy("start").rangeBetween(0, _MAX_HOUR_OFFSET)
    )

    def mask_duplicates(column_name: str) -> Column:
        return when(col("start") == hour, col(column_name))

    return window_starts.select(
        "symbol",
        from_whole_seconds(col("start") * HOUR).alias("window_start"),
        "opening_price",
        last(mask_duplicates("closing_price"), ignorenulls=True)
        .over(sliding_window)
        .alias("closing_price"),
        F.max(mask_duplicates("highest_price"))
        .over(sliding_window)
        .alias("highest_price"),
        F.min(mask_duplicates("lowest_price"))
        .over(sliding_window)
        .alias("lowest_price"),
        F.sum(mask_duplicates("tick_count")).over(sliding_window).alias("tick_count"),
    ).withColumn("start_date", date_of("window_start"))


def _with_adjacent_date(symbol_dates: DataFrame, offset_days: int) -> DataFrame:
    exploded_date = explode(array("start_date", date_add("start_date", offset_days)))
    return symbol_dates.select("symbol", exploded_date.alias("start_date")).distinct()


def start_sliding_bars(
    store: Store, ticks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the ``sliding_bars`` table. Late ticks are always accepted."""
    grouped_ticks = ticks.groupBy("symbol", hour_start())
    hourly_bars = grouped_ticks.agg(*bar_partial_aggs()).select(
        *HOURLY_BARS.key, *ohlc(), "tick_count"
    )

    def write_batch(updates: DataFrame, _: int) -> None:
        hourly_table = store.open(HOURLY_BARS)
        sliding_table = store.open(SLIDING_BARS)
        hour_keys = updates.select(*HOURLY_BARS.key)
        replace_groups(
            hourly_table, updates, hour_keys, hourly_table.partitions_of(updates)
        )

        date_columns = {"start_date": date_of("hour_start")}
        start_dates = materialize(
            _with_adjacent_date(hour_keys.withColumns(date_columns), -1)
        )
        input_dates = materialize(_with_adjacent_date(start_dates, 1))
        stored_bars = read_pruned_partitions(
            hourly_table,
            hourly_table.partitions_of(input_dates, "start_date"),
            input_dates,
        )
        input_bars = lookup_join(
            stored_bars.withColumns(date_columns),
            input_dates,
            input_dates.columns,
            "left_semi",
        )
        sliding_bars = lookup_join(
            _build_sliding_bars(input_bars),
            start_dates,
            start_dates.columns,
            "left_semi",
        )
        replace_groups(
            sliding_table,
            sliding_bars,
            start_dates,
            sliding_table.partitions_of(start_dates),
        )

    return start_stream(store, "sliding", hourly_bars, write_batch, every, "update")
