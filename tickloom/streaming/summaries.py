"""Build daily bars from a tick stream, either upserting indefinitely or closing dates at 23:55."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, when
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import (
    CLOSING_TIME,
    date_array,
    date_of,
    moment,
    wall_clock_now,
)
from tickloom.operators.bars import (
    bar_measures,
    daily_bars,
    aggregate_daily_partials,
    bar_merge_aggs,
)
from tickloom.operators.ticks import arrived_late, price_date
from tickloom.plans.writes import insert_if_absent, upsert
from tickloom.schemas import (
    BAR_COLUMNS,
    DAILY_SUMMARIES,
    TICK_STRUCT,
    SERIES_KEY,
    TableSpec,
)
from tickloom.sources.store import Store
from tickloom.sources.table import Table
from tickloom.streaming.runner import start_stream

# The nightly stream's entire state: partial bar aggregates for the dates that are still open.
OPEN_BARS = TableSpec(
    name="open_bars",
    columns={
        "symbol": "string",
        "price_date": "date",
        "first_tick": TICK_STRUCT,
        "last_tick": TICK_STRUCT,
        "highest_price": BAR_COLUMNS["highest_price"],
        "lowest_price": BAR_COLUMNS["lowest_price"],
        "tick_count": "bigint",
        "price_sum": "decimal(38,8)",
        "volume_sum": "decimal(38,0)",
    },
    key=DAILY_SUMMARIES.key,
)


def _upsert_bars(
    store: Store, bars: DataFrame, dates: Collection[date] | None = None
) -> None:
    """Upsert bars into the ``dates`` partitions, skipping the merge if they are all empty."""
    table = store.open(DAILY_SUMMARIES)
    dates = table.partitions_of(bars) if dates is None else dates
    if table.holds_any(dates):
        upsert(table, bars, dates)
    elif dates:
        insert_if_absent(table, bars, number_by=DAILY_SUMMARIES.key)


def start_summary_upkeep(
    store: Store, ticks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the daily bars affected by each batch. Late ticks are always accepted.

    Partial aggregates are kept in Spark's versioned streaming state, so a replayed batch is not
    double-counted.
    """
    return start_stream(
        store,
        "summaries",
        daily_bars(ticks),
        lambda bars, _: _upsert_bars(store, bars),
        every,
        "update",
    )


@dataclass
class _NightlyProgress:
    """The nightly stream's last batch ID, tick counts per open date, and closed dates."""

    batch_id: int
    open_ticks: Counter[date]
    closed: set[date]

    @classmethod
    def of(cls, table: Table) -> _NightlyProgress:
        metadata = table.note()
        tick_counts = {
            date.fromisoformat(day): count
            for day, count in metadata.get("open", {}).items()
        }
        closed_dates = set(map(date.fromisoformat, metadata.get("closed", ())))
        return cls(metadata.get("batch_id", -1), Counter(tick_counts), closed_dates)

    def close(
        self, store: Store, table: Table, partial_bars: DataFrame, dates: set[date]
    ) -> None:
        """Upsert bars for ``dates``, then atomically save remaining partial bars and progress."""
        _upsert_bars(
            store,
            partial_bars.where(_is_on_dates(dates)).select(
                *OPEN_BARS.key, *bar_measures()
            ),
            dates,
        )
        metadata = {
            "batch_id": self.batch_id,
            "open": {
                str(day): count
                for day, count in self.open_ticks.items()
                if day not in dates
            },
            "closed": sorted(map(str, self.closed | dates)),
        }
        table.replace(partial_bars.where(~_is_on_dates(dates)), note=metadata)


def _is_on_dates(dates: Collection[date], time_column: str = "price_date") -> Column:
    return array_contains(date_array(dates), date_of(time_column))


def _arrival_time() -> Column:
    return coalesce("created_at", "tick_time")


def _filter_on_time_ticks(ticks: DataFrame, dates: Collection[date]) -> DataFrame:
    """Return the on-time ticks for ``dates``. The range predicate enables file skipping."""
    in_range = date_of("tick_time").between(min(dates), max(dates))
    return ticks.where(
        in_range & _is_on_dates(dates, "tick_time") & ~arrived_late(_arrival_time())
    )


def _partial_bars_with_arrival(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks into partial bars with a ``last_arrival`` column.

    Late ticks are grouped under a null symbol and are used only for their arrival time.
    """
    masked_ticks = ticks.withColumn(
        "symbol", when(~arrived_late(_arrival_time()), col("symbol"))
    )
    valid_arrival = when(_arrival_time() <= moment(wall_clock_now()), _arrival_time())
    return aggregate_daily_partials(
        masked_ticks, SERIES_KEY, F.max(valid_arrival).alias("last_arrival")
    )


def start_nightly_summary(
    store: Store,
    ticks: DataFrame,
    delivered: Callable[[], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Write each date's bars once, when arrival times pass its 23:55 cutoff, then evict its state.

    A tick's arrival time is ``created_at``, falling back to ``tick_time``. Ticks that miss their
    date's cutoff are dropped. This depends only on the tick, so batch boundaries can't change a bar.

    ``delivered`` reads the stream's source as a static DataFrame. A date stays open while the
    source has unprocessed on-time ticks for it, so pending files may be processed in any order. If
    an on-time tick is delivered after its date has closed, that date is recomputed from the source
    to avoid losing the tick.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table = store.open(OPEN_BARS)
        progress = _NightlyProgress.of(table)
        if progress.batch_id == batch_id:
            return
        is_on_time = col("symbol").isNotNull()
        on_time_count = F.sum(when(is_on_time, col("tick_count")))
        date_stats = (
            batch.groupBy("price_date")
            .agg(on_time_count, F.max("last_arrival"))
            .collect()
        )
        tick_counts = {day: count for day, count, _ in date_stats if count}
        if reopened_dates := progress.closed & tick_counts.keys():
            _upsert_bars(
                store,
                daily_bars(_filter_on_time_ticks(delivered(), reopened_dates)),
                reopened_dates,
            )

        partial_bars = batch.where(is_on_time & ~_is_on_dates(reopened_dates)).drop(
            "last_arrival"
        )
        if progress.open_ticks:
            partial_bars = (
                partial_bars.unionByName(table.read())
                .groupBy(*OPEN_BARS.key)
                .agg(*bar_merge_aggs())
            )
        progress.batch_id = batch_id
        progress.open_ticks.update(
            {day: tick_counts[day] for day in tick_counts.keys() - reopened_dates}
        )

        # Derive the cutoff from this batch only, so one far-future tick can't close later dates.
        cutoff_date = max(
            (
                (arrival - CLOSING_TIME).date()
                for _, _, arrival in date_stats
                if arrival
            ),
            default=date.min,
        )
        if dates_to_close := {day for day in progress.open_ticks if day <= cutoff_date}:
            source_counts = (
                _filter_on_time_ticks(delivered(), dates_to_close)
                .groupBy(price_date())
                .count()
                .collect()
            )
            dates_to_close -= {
                day for day, total in source_counts if total > progress.open_ticks[day]
            }
        progress.close(store, table, partial_bars, dates_to_close)

    return start_stream(
        store, "nightly", ticks, write_batch, every, condense=_partial_bars_with_arrival
    )


def flush_open_dates(store: Store) -> None:
    """Close the nightly stream's remaining open dates after its input has ended."""
    table = store.open(OPEN_BARS)
    progress = _NightlyProgress.of(table)
    if progress.open_ticks:
        progress.close(store, table, table.read(), set(progress.open_ticks))
