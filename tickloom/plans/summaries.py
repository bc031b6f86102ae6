"""Refresh and export the stored daily bars."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tickloom.functions.clock import wall_clock_now
from tickloom.operators.bars import (
    daily_bars,
    build_late_daily_bars,
    filter_summaries_between,
)
from tickloom.operators.ticks import arrived_late, filter_by_date, price_date
from tickloom.plans.alerts import check_alerts
from tickloom.plans.collection import collect
from tickloom.plans.setup import create_store
from tickloom.plans.writes import upsert
from tickloom.schemas import BAR_COLUMNS, DAILY_SUMMARIES, OHLC_COLUMNS, PRICE_TICKS
from tickloom.session import materialize
from tickloom.sources.extracts import write_extract
from tickloom.sources.store import Store

ACTIONS = ("daily", "weekly", "alerts", "all")

_DAY_KEYS = list(DAILY_SUMMARIES.key)


def summarize_day(store: Store, day: date | None = None) -> DataFrame:
    """Upsert the bars for one date, today by default, and return that date's stored bars.

    The bars are also written, without volume, to the extract ``daily_summary_DATE``. A symbol with
    no ticks on that date keeps its existing bar, if any.
    """
    day = day or wall_clock_now().date()
    table = store.open(DAILY_SUMMARIES)
    ticks = filter_by_date(store.read(PRICE_TICKS, day, day), day)
    upsert(table, daily_bars(ticks), [table.partition_of(day)])
    bars = filter_summaries_between(store.read(DAILY_SUMMARIES, day, day), day, day)
    extract_columns = [
        name for name in (*_DAY_KEYS, *BAR_COLUMNS) if name != "total_volume"
    ]
    write_extract(
        bars,
        store.extract_path(f"daily_summary_{day}"),
        _DAY_KEYS,
        extract_columns,
        header=True,
    )
    return bars


def export_summary_range(
    store: Store, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Write the stored bars for a date range to the extract ``weekly_summary``, and return them.

    Both bounds are inclusive. ``end`` defaults to today and ``start`` to seven days before ``end``.
    """
    end = end or wall_clock_now().date()
    start = start or end - timedelta(days=7)
    bars = filter_summaries_between(store.read(DAILY_SUMMARIES, start, end), start, end)
    bars = bars.select(*_DAY_KEYS, *OHLC_COLUMNS, "price_change_percent")
    write_extract(bars, store.extract_path("weekly_summary"), _DAY_KEYS, header=True)
    return bars


def run_summary_action(
    store: Store,
    action: str = "daily",
    day: date | None = None,
    end: date | None = None,
) -> dict[str, DataFrame]:
    """Run one of ``ACTIONS`` and return its results by name: 'bars', 'prices' and 'fired'.

    'daily' summarizes ``day``, 'weekly' exports the range from ``day`` to ``end``, 'alerts' checks
    the rules against the latest prices regardless of ``day``, and 'all' runs 'daily' then 'alerts'.
    """
    if action not in ACTIONS:
        raise ValueError(
            f"unknown action {action!r}; choose one of {', '.join(ACTIONS)}"
        )
    results = {}
    if action == "weekly":
        results["bars"] = export_summary_range(store, day, end)
    if action in ("daily", "all"):
        results["bars"] = summarize_day(store, day)
    if action in ("alerts", "all"):
        results.update(check_alerts(store)._asdict())
    return results


def backfill(store: Store) -> None:
    """Rebuild the bar for every symbol and date with ticks. Bars without ticks are unchanged."""
    upsert(store.open(DAILY_SUMMARIES), daily_bars(store.read(PRICE_TICKS)))


def refresh_late_bars(store: Store, since: date = date.min) -> DataFrame:
    """Rebuild the bars that have late-arriving ticks, from ``since`` onward.

    A tick is late if it was stored after its nightly summary. Returns the rebuilt bars as stored,
    with their ``late_ticks`` count.
    """
    table = store.open(DAILY_SUMMARIES)
    ticks = store.read(PRICE_TICKS, since).where(price_date() >= lit(since.isoformat()))
    bars = materialize(build_late_daily_bars(ticks))
    partitions = table.partitions_of(bars)
    upsert(table, bars.drop("late_ticks"), partitions)
    return table.read(partitions).join(bars.select(*_DAY_KEYS, "late_ticks"), _DAY_KEYS)


def collect_and_summarize(store: Store, pages: DataFrame) -> DataFrame:
    """Ingest pages and summarize each date as of the nightly job's 23:55 cutoff.

    Returns the summarized and missed tick counts and the stored bar per symbol and date.
    """
    create_store(store)
    collect(store, pages)
    ticks = store.read(PRICE_TICKS)
    is_late = arrived_late(col("tick_time"))
    upsert(store.open(DAILY_SUMMARIES), daily_bars(ticks.where(~is_late)))
    counts = ticks.groupBy("symbol", price_date()).agg(
        count_if(~is_late).alias("summarized_ticks"),
        count_if(is_late).alias("missed_ticks"),
    )
    return counts.join(store.read(DAILY_SUMMARIES), _DAY_KEYS, "left")
