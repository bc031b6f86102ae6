"""Persisted tick history for streaming jobs that recompute results when late ticks arrive."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists

from tickloom.functions.clock import date_array
from tickloom.operators.skew import lookup_join
from tickloom.operators.ticks import price_date
from tickloom.plans.writes import insert_if_absent
from tickloom.schemas import PRICE_TICKS, TableSpec
from tickloom.session import materialize
from tickloom.sources.store import Store
from tickloom.sources.table import Table

SYMBOL_DATE_KEY = ("symbol", "price_date")
TICK_COLUMNS = {
    name: PRICE_TICKS.columns[name]
    for name in ("id", "symbol", "tick_time", "price_usd")
}


def read_pruned_partitions(
    table: Table, partitions: Collection[date], keys: DataFrame
) -> DataFrame:
    """Read partitions of a table sorted by symbol, pruned to the symbol range of ``keys``."""
    min_symbol, max_symbol = keys.agg(F.min("symbol"), F.max("symbol")).first()
    return table.read(partitions).where(col("symbol").between(min_symbol, max_symbol))


def compute_with_adjacent_dates(
    table: Table, updates: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize ``transform`` over the updated symbols' stored rows around the updated dates.

    Each result row must declare the date range it depends on in ``needs_from`` and ``needs_until``;
    null means unbounded. The scan expands until it covers those ranges, so the cost scales with the
    date gaps around a batch rather than the length of the history.
    """
    updated_dates, stored_dates, radius_days = (
        table.partitions_of(updates),
        table.partitions(),
        2,
    )
    symbols = updates.select("symbol").distinct()

    def is_in_required_range(day: Column) -> Column:
        return day.between(coalesce("needs_from", day), coalesce("needs_until", day))

    while True:
        scan_dates = {
            day
            for day in stored_dates
            if any(
                abs(day - updated_date).days <= radius_days
                for updated_date in updated_dates
            )
        }
        result = materialize(
            transform(table.read(scan_dates).join(symbols, "symbol", "left_semi"))
        )
        if (
            scan_dates == stored_dates
            or result.where(
                exists(date_array(stored_dates - scan_dates), is_in_required_range)
            ).isEmpty()
        ):
            return result.drop("needs_from", "needs_until")
        radius_days *= 8


class TickHistory:
    """Tick history stored in ``<stream_name>_ticks``. The named stream is its only writer."""

    def __init__(self, store: Store, stream_name: str) -> None:
        self._store = store
        self._spec = TableSpec(
            name=f"{stream_name}_ticks",
            columns=TICK_COLUMNS,
            key=("id",),
            time_column="tick_time",
            sort_by=PRICE_TICKS.sort_by,
        )

    def add(self, batch: DataFrame) -> None:
        insert_if_absent(self._store.open(self._spec), batch)

    def of_dates(self, symbol_dates: DataFrame) -> DataFrame:
        """Join stored ticks on symbol and date to ``symbol_dates``, which must be materialized."""
        table = self._store.open(self._spec)
        ticks = read_pruned_partitions(
            table, table.partitions_of(symbol_dates, "price_date"), symbol_dates
        )
        return lookup_join(
            ticks.select("*", price_date()), symbol_dates, SYMBOL_DATE_KEY
        )
