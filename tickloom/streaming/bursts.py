"""Incrementally detect bursts of closely spaced ticks in a tick stream.

Spark's session windows require a watermark and would send all of a hot symbol's ticks to one task.
Instead, each date in a micro-batch is sessionized into *partial sessions* that stop at midnight,
and only those near midnight are then merged across dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    lag,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import date_of, interval_seconds, time_bucket
from tickloom.functions.decimals import PRICE_TYPE
from tickloom.operators.ordered import OrderedRows
from tickloom.operators.ticks import price_date
from tickloom.plans.writes import replace_groups
from tickloom.schemas import SERIES_KEY, TICK_ORDER, TIMESTAMP, TableSpec
from tickloom.session import materialize
from tickloom.sources.store import Store
from tickloom.streaming.history import (
    SYMBOL_DATE_KEY,
    TICK_COLUMNS,
    TickHistory,
    compute_with_adjacent_dates,
)
from tickloom.streaming.runner import start_stream

TICK_BURSTS = TableSpec(
    name="tick_bursts",
    columns={
        "symbol": "string",
        "started_at": TIMESTAMP,
        "ended_at": TIMESTAMP,
        "tick_count": "bigint",
        "lowest_price": PRICE_TYPE,
        "highest_price": PRICE_TYPE,
        "price_date": "date",
    },
    key=("symbol", "started_at"),
    time_column="price_date",
    sort_by=SERIES_KEY,
)

PARTIAL_SESSIONS = replace(
    TICK_BURSTS,
    name="bursts_pieces",
    columns={**TICK_BURSTS.columns, "near_midnight": "boolean"},
    sort_by=("near_midnight",),
)


def _span_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge multiple spans into one."""
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("tick_count").alias("tick_count"),
        F.min("lowest_price").alias("lowest_price"),
        F.max("highest_price").alias("highest_price"),
    ]


def _merge_spans(spans: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Merge consecutive tick spans at most ``gap`` seconds apart into sessions."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    is_new_session = col("started_at") > lag("ended_at").over(
        window
    ) + interval_seconds(gap)
    return (
        spans.withColumn("after_pause", is_new_session)
        .withColumn("session", count_if("after_pause").over(window))
        .groupBy(*keys, "session")
        .agg(*_span_merge_aggregates())
        .withColumn("price_date", date_of("started_at"))
        .select(*TICK_BURSTS.columns)
    )


def _build_partial_sessions(ticks: DataFrame, gap: int, is_burst: Column) -> DataFrame:
    """Sessionize ticks by symbol and date, keeping bursts and sessions that may cross midnight."""
    span_aggs = [
        F.min("tick_time").alias("started_at"),
        F.max("tick_time").alias("ended_at"),
        count("*").alias("tick_count"),
        F.min("price_usd").alias("lowest_price"),
        F.max("price_usd").alias("highest_price"),
    ]
    # Ticks in one ``gap``-second bucket share a session, so pre-aggregating bounds the spans per date.
    daily_ticks = OrderedRows.of(ticks, SYMBOL_DATE_KEY, TICK_ORDER)
    bucketed = daily_ticks.with_columns(slot=time_bucket("tick_time", gap))
    spans = bucketed.aggregated("slot", span_aggs, _span_merge_aggregates())
    date_bounds = date_of(col("started_at") - interval_seconds(gap)), date_of(
        col("ended_at") + interval_seconds(gap)
    )
    partial_sessions = _merge_spans(spans, SYMBOL_DATE_KEY, gap).withColumn(
        "near_midnight", date_bounds[0] != date_bounds[1]
    )
    return partial_sessions.where(is_burst | col("near_midnight"))


def _explode_session_dates() -> Column:
    return explode(sequence(date_of("started_at"), date_of("ended_at"))).alias(
        "price_date"
    )


def _affected_dates(sessions: DataFrame, batch_dates: DataFrame) -> DataFrame:
    """Return ``batch_dates`` plus every date spanned by a session that overlaps them.

    Sessions only grow, so any changed burst starts within one of those sessions.
    """
    session_dates = sessions.select(
        "symbol", "started_at", "ended_at", _explode_session_dates()
    )
    changed = (
        session_dates.join(batch_dates, list(SYMBOL_DATE_KEY), "left_semi")
        .drop("price_date")
        .distinct()
    )
    return batch_dates.union(
        changed.select("symbol", _explode_session_dates())
    ).distinct()


def _midnight_sessions(
    partial_sessions: DataFrame, batch_dates: DataFrame, gap: int
) -> DataFrame:
    """Left join the affected dates to the merged near-midnight sessions that start on them."""
    sessions = materialize(
        _merge_spans(partial_sessions.where("near_midnight"), ["symbol"], gap)
    )
    required_range = {
        "needs_from": date_sub("price_date", 1),
        "needs_until": date_add(greatest("price_date", date_of("ended_at")), 1),
    }
    affected_dates = _affected_dates(sessions, batch_dates)
    return affected_dates.join(sessions, list(SYMBOL_DATE_KEY), "left").withColumns(
        required_range
    )


def start_burst_detection(
    store: Store,
    ticks: DataFrame,
    every: str | None = None,
    gap: int = 10,
    min_ticks: int = 3,
) -> StreamingQuery:
    """Start a stream that maintains the ``tick_bursts`` table.

    A burst is a session of at least ``min_ticks`` ticks, each within ``gap`` seconds of the last.
    Late ticks are never dropped: they may extend a burst or merge two bursts.
    """
    history = TickHistory(store, "bursts")
    is_burst = col("tick_count") >= min_ticks
    join_keys = list(SYMBOL_DATE_KEY)

    def write_batch(batch: DataFrame, _: int) -> None:
        partials_table = store.open(PARTIAL_SESSIONS)
        bursts_table = store.open(TICK_BURSTS)
        history.add(batch)
        batch_dates = materialize(batch.select("symbol", price_date()).distinct())
        partial_sessions = _build_partial_sessions(
            history.of_dates(batch_dates), gap, is_burst
        )
        replace_groups(
            partials_table,
            partial_sessions,
            batch_dates,
            partials_table.partitions_of(batch_dates),
        )

        midnight_sessions = compute_with_adjacent_dates(
            partials_table,
            batch_dates,
            lambda df: _midnight_sessions(df, batch_dates, gap),
        )
        affected_dates = materialize(midnight_sessions.select(*join_keys).distinct())
        partitions = bursts_table.partitions_of(affected_dates)
        intraday_sessions = (
            partials_table.read(partitions)
            .where("NOT near_midnight")
            .drop("near_midnight")
        )
        bursts = (
            midnight_sessions.unionByName(intraday_sessions)
            .where(is_burst)
            .join(affected_dates, join_keys, "left_semi")
        )
        replace_groups(bursts_table, bursts, affected_dates, partitions)

    return start_stream(
        store, "bursts", ticks.select(*TICK_COLUMNS), write_batch, every
    )
