"""Incrementally detect price jumps between consecutive ticks in a stream.

A late tick may fall between any two earlier ones, so the full tick history is retained. It is
stored in a table rather than in streaming state, and each batch recomputes only the affected dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, when
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.decimals import percent_change
from tickloom.operators.ordered import OrderedRows
from tickloom.operators.ticks import price_date, priced_tick
from tickloom.plans.writes import replace_groups
from tickloom.schemas import TICK_STRUCT, SERIES_KEY, TICK_ORDER, TableSpec
from tickloom.session import materialize, run_concurrently
from tickloom.sources.store import Store
from tickloom.streaming.history import (
    SYMBOL_DATE_KEY,
    TICK_COLUMNS,
    TickHistory,
    compute_with_adjacent_dates,
)
from tickloom.streaming.runner import start_stream

PRICE_JUMPS = TableSpec(
    name="price_jumps",
    columns={
        **TICK_COLUMNS,
        "previous_id": "bigint",
        "price_change": "double",
        "price_date": "date",
    },
    key=("id",),
    time_column="price_date",
    sort_by=SERIES_KEY,
)

LAST_TICKS = TableSpec(
    name="jumps_last_ticks",
    columns={"symbol": "string", "price_date": "date", "last_tick": TICK_STRUCT},
    key=SYMBOL_DATE_KEY,
    time_column="price_date",
    sort_by=SERIES_KEY,
)


def _affected_dates(store: Store, batch: DataFrame) -> DataFrame:
    """Update ``LAST_TICKS`` and return the dates to recompute, each with its preceding tick.

    For each symbol, these are the dates in the batch and the next date with ticks after each.
    """
    table = store.open(LAST_TICKS)
    batch_last_ticks = materialize(
        batch.groupBy("symbol", price_date()).agg(
            F.max(priced_tick()).alias("last_tick")
        )
    )
    date_window = Window.partitionBy("symbol").orderBy("price_date")
    is_touched = col("is_touched")
    day = col("price_date")

    def merge_last_ticks(stored_last_ticks: DataFrame) -> DataFrame:
        window_columns = {
            "leading_tick": lag("last_tick").over(date_window),
            "is_affected": is_touched | lag(is_touched).over(date_window),
            "needs_from": when(is_touched, lag(day).over(date_window)).otherwise(day),
            "needs_until": when(is_touched, lead(day).over(date_window)).otherwise(day),
        }
        return (
            batch_last_ticks.withColumn("is_touched", lit(True))
            .unionByName(stored_last_ticks.withColumn("is_touched", lit(False)))
            .groupBy(*SYMBOL_DATE_KEY)
            .agg(
                F.max("last_tick").alias("last_tick"),
                F.max(is_touched).alias("is_touched"),
            )
            .withColumns(window_columns)
            .where("is_affected")
        )

    affected_dates = compute_with_adjacent_dates(
        table, batch_last_ticks, merge_last_ticks
    )
    replace_groups(
        table,
        affected_dates,
        affected_dates.select(*SYMBOL_DATE_KEY),
        table.partitions_of(affected_dates),
    )
    return affected_dates.select(*SYMBOL_DATE_KEY, "leading_tick")


def _detect_jumps(ticks: DataFrame, percent: int) -> DataFrame:
    ticks_with_previous = OrderedRows.with_previous(
        ticks, SYMBOL_DATE_KEY, TICK_ORDER, previous_id="id", previous_price="price_usd"
    ).frame()
    previous_price = coalesce("previous_price", "leading_tick.price_usd")
    price = col("price_usd")
    is_jump = (previous_price > 0) & (
        F.abs(price - previous_price) * 100 >= previous_price * percent
    )
    return ticks_with_previous.where(is_jump).withColumns(
        {
            "previous_id": coalesce("previous_id", "leading_tick.id"),
            "price_change": percent_change(previous_price, price),
        }
    )


def start_jump_detection(
    store: Store, ticks: DataFrame, every: str | None = None, percent: int = 2
) -> StreamingQuery:
    """Update ``price_jumps`` with ticks that differ from the previous tick by at least ``percent``.

    Late ticks are always accepted and ordered by event time, which may add, update or remove jumps.
    """
    history = TickHistory(store, "jumps")

    def write_batch(batch: DataFrame, _: int) -> None:
        affected_dates, _ = run_concurrently(
            store.spark,
            [lambda: _affected_dates(store, batch), lambda: history.add(batch)],
        )
        table = store.open(PRICE_JUMPS)
        jumps = _detect_jumps(history.of_dates(affected_dates), percent)
        replace_groups(
            table,
            jumps,
            affected_dates.select(*SYMBOL_DATE_KEY),
            table.partitions_of(affected_dates),
        )

    return start_stream(store, "jumps", ticks.select(*TICK_COLUMNS), write_batch, every)
