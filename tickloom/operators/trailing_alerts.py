"""Self-resetting ABOVE/BELOW alerts that fire when the price moves a set percentage from the last alert.

Each firing depends on the previous one only through its price, the *anchor*, so a hot series can
be replayed in parallel chunks. Each chunk has a limited set of possible exit anchors. Replaying
each of them through the next chunk in which it fires gives a table of anchor-to-anchor state
transitions. Pointer doubling then finds the reachable transitions in a logarithmic number of
joins, so no task processes more than a few chunks of rows even if every tick is a new high.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickloom.functions.arrays import first_at_least, to_unscaled_prices
from tickloom.functions.decimals import PRICE_TYPE
from tickloom.operators.ordered import CHUNK, IS_HOT, OrderedRows
from tickloom.operators.skew import broadcast_per_chunk, lookup_join
from tickloom.operators.ticks import filter_positive_prices
from tickloom.schemas import TICK_ORDER, TIMESTAMP
from tickloom.session import materialize, scratch_scope

_TICK_COLUMNS = ["id", "symbol", "tick_time", "price_usd"]
_CHUNK_KEYS = ["symbol", CHUNK]

# An entry is an anchor paired with the next chunk in which it fires.
_ENTRY_KEYS = [*_CHUNK_KEYS, "anchor"]
_ENTRY_SCHEMA = f"symbol string, {CHUNK} int, anchor {PRICE_TYPE}, is_start boolean"
_TRANSITION_SCHEMA = (
    f"{_ENTRY_SCHEMA}, next_chunk int, next_anchor {PRICE_TYPE}, firings long"
)
_ALERT_SCHEMA = (
    f"id long, symbol string, tick_time {TIMESTAMP}, price_usd {PRICE_TYPE}, "
    f"alert_type string, anchor_price {PRICE_TYPE}, alert_no long"
)

Prices = pa.Array | pa.ChunkedArray


def _find_first_firing(
    lows: Prices,
    highs: Prices,
    starts: np.ndarray,
    anchors: Prices,
    threshold: Fraction,
) -> np.ndarray:
    """Find each anchor's first price range, at or after its start index, that reaches the threshold."""
    low, high, anchor = (
        to_unscaled_prices(p, 2 * threshold.numerator) for p in (lows, highs, anchors)
    )
    min_move = -(-anchor * threshold.numerator // threshold.denominator)
    first_above = first_at_least(high, starts, anchor + min_move)
    return np.minimum(first_above, first_at_least(-low, starts, min_move - anchor))


class _Chunk:
    """A chunk's sorted ticks, each with a pointer to the tick that fires next if it is the anchor."""

    def __init__(self, ticks: pa.Table, threshold: Fraction) -> None:
        self.ticks = ticks.sort_by([(name, "ascending") for name in TICK_ORDER])
        self.prices = self.ticks["price_usd"].combine_chunks()
        self._move = threshold
        indices = np.arange(len(ticks))
        next_indices = _find_first_firing(
            self.prices, self.prices, indices + 1, self.prices, threshold
        )
        self.is_last = next_indices == len(ticks)
        self.following = np.where(self.is_last, indices, next_indices)

    def first_firing(self, anchors: Prices) -> np.ndarray:
        return _find_first_firing(
            self.prices, self.prices, np.zeros(len(anchors)), anchors, self._move
        )

    def next_chunk(
        self, anchors: Prices, chunk_stats: pa.Table, skip: int = 1
    ) -> pa.Array:
        """Return the first chunk at least ``skip`` ahead in which each anchor fires, or null."""
        is_later = pc.field(CHUNK) >= self.ticks[CHUNK][0].as_py() + skip
        later_chunks = chunk_stats.filter(
            (pc.field("symbol") == self.ticks["symbol"][0]) & is_later
        )
        starts = np.zeros(len(anchors))
        indices = _find_first_firing(
            later_chunks["low"], later_chunks["high"], starts, anchors, self._move
        )
        return (
            later_chunks[CHUNK]
            .combine_chunks()
            .take(pa.array(indices, mask=indices == len(later_chunks)))
        )


def _find_candidate_entries(chunk: _Chunk, chunk_stats: pa.Table) -> pa.Table:
    """Return the entries that can follow a chunk, plus the start entry for a series' first chunk."""

    def build_entries(anchors: pa.Array, is_start: bool) -> pa.Table:
        columns = {
            "symbol": pa.repeat(chunk.ticks["symbol"][0], len(anchors)),
            CHUNK: chunk.next_chunk(anchors, chunk_stats, skip=0 if is_start else 1),
            "anchor": anchors,
            "is_start": pa.repeat(is_start, len(anchors)),
        }
        return pa.table(columns).drop_null()

    initial_anchor = chunk.prices[: int(chunk.ticks[CHUNK][0].as_py() == 0)]
    exit_anchors = chunk.prices.filter(chunk.is_last).unique()
    return pa.concat_tables(
        [build_entries(initial_anchor, True), build_entries(exit_anchors, False)]
    )


def _compute_chunk_transitions(
    entries: pa.Table, chunk: _Chunk, chunk_stats: pa.Table
) -> pa.Table:
    """Compute the firing count and the next entry for each entry into a chunk."""
    # Use pointer doubling to map every tick to the last firing in its chain.
    last_indices = chunk.following
    steps = (~chunk.is_last).astype(np.int64)
    while not np.array_equal(next_indices := last_indices[last_indices], last_indices):
        last_indices, steps = next_indices, steps + steps[last_indices]
    first_indices = chunk.first_firing(entries["anchor"])
    exit_anchors = chunk.prices.take(last_indices[first_indices])
    return (
        entries.select([*_ENTRY_KEYS, "is_start"])
        .append_column("next_chunk", chunk.next_chunk(exit_anchors, chunk_stats))
        .append_column("next_anchor", exit_anchors)
        .append_column("firings", pa.array(steps[first_indices] + 1))
    )


def _compute_all_transitions(series: OrderedRows, threshold: Fraction) -> DataFrame:
    # The broadcast stats have one row per hot chunk, so at most ``MAX_CHUNKS`` rows.
    hot_chunks = series.hot_rows.groupBy(*_CHUNK_KEYS)
    price_ranges = hot_chunks.agg(
        F.min("price_usd").alias("low"), F.max("price_usd").alias("high")
    )
    chunk_stats = price_ranges.sparkSession.sparkContext.broadcast(
        price_ranges.toArrow().sort_by(CHUNK)
    )

    def find_entries(ticks: pa.Table) -> pa.Table:
        return _find_candidate_entries(_Chunk(ticks, threshold), chunk_stats.value)

    def compute_transitions(entries: pa.Table, ticks: pa.Table) -> pa.Table:
        return _compute_chunk_transitions(
            entries, _Chunk(ticks, threshold), chunk_stats.value
        )

    entries = materialize(
        hot_chunks.applyInArrow(find_entries, _ENTRY_SCHEMA)
        .groupBy(*_ENTRY_KEYS)
        .agg(F.max("is_start").alias("is_start"))
    )
    # Many chunks can transition into the same one, so salt its entries and replicate it per salt.
    salt_counts = entries.groupBy(*_CHUNK_KEYS).agg(
        ceil(count("*") / series.chunk_size).alias("salts")
    )
    salt_counts = broadcast_per_chunk(salt_counts)
    salted = entries.join(salt_counts, _CHUNK_KEYS).withColumn(
        "salt", pmod(xxhash64("anchor"), "salts")
    )
    all_salts = explode(sequence(lit(0), col("salts") - 1))
    replicated = (
        series.hot_rows.join(salt_counts, _CHUNK_KEYS)
        .withColumn("salt", all_salts)
        .drop("salts")
    )
    cogrouped = (
        salted.drop("salts")
        .groupBy(*_CHUNK_KEYS, "salt")
        .cogroup(replicated.groupBy(*_CHUNK_KEYS, "salt"))
    )
    return cogrouped.applyInArrow(compute_transitions, _TRANSITION_SCHEMA)


def _find_reachable_entries(transitions: DataFrame) -> DataFrame:
    """Return the entries reachable from each series' start, with the number of prior firings."""
    next_keys = ["symbol", "next_chunk", "next_anchor"]
    reachable = transitions.where("is_start").select(
        *_ENTRY_KEYS, lit(0).cast("long").alias("fired_before")
    )
    transitions = transitions.where(col("next_chunk").isNotNull()).drop("is_start")
    while True:
        reachable = broadcast_per_chunk(reachable)
        total_firings = col("fired_before") + col("firings")
        new_entries = transitions.join(reachable, _ENTRY_KEYS).select(
            *next_keys, total_firings
        )
        if new_entries.isEmpty():
            return reachable
        reachable = reachable.union(new_entries)
        two_hop = lookup_join(
            transitions,
            transitions.toDF(*next_keys, "far_chunk", "far_anchor", "more"),
            next_keys,
        )
        two_hop = two_hop.select(
            *_ENTRY_KEYS, "far_chunk", "far_anchor", col("firings") + col("more")
        )
        transitions = materialize(two_hop.toDF(*transitions.columns))


def _replay_chunk(chunk: _Chunk) -> pa.Table:
    """Return a chunk's alerts. A hot chunk without an entry has none; a non-hot chunk starts its series."""
    first_row = chunk.ticks[:1]
    is_hot = first_row[IS_HOT][0].as_py()
    entry_anchor = (
        first_row["anchor"].combine_chunks().drop_null() if is_hot else chunk.prices[:1]
    )
    prior_firings = (first_row["fired_before"][0].as_py() or 0) if is_hot else 0
    indices = chunk.first_firing(entry_anchor)
    jump_table = chunk.following
    indices = indices[indices < len(jump_table)]
    while len(indices) and not chunk.is_last[indices[-1]]:
        indices = np.union1d(indices, jump_table[indices])
        jump_table = jump_table[jump_table]
    alerts = chunk.ticks.select(_TICK_COLUMNS).take(indices)
    anchors = pa.concat_arrays([entry_anchor, chunk.prices.take(indices)])[
        : len(indices)
    ]
    is_above = pc.greater(alerts["price_usd"], anchors)
    return (
        alerts.append_column("alert_type", pc.if_else(is_above, "ABOVE", "BELOW"))
        .append_column("anchor_price", anchors)
        .append_column(
            "alert_no", pa.array(prior_firings + 1 + np.arange(len(indices)))
        )
    )


def trailing_move_alerts(ticks: DataFrame, percent: int | Decimal = 5) -> DataFrame:
    """Return the ticks that move at least ``percent`` from the anchor; each becomes the new anchor.

    A symbol's first price is its initial anchor. Prices are compared exactly, and ticks without a
    positive price are excluded. ``alert_no`` numbers each symbol's alerts starting from 1.
    """
    if not 0 < percent < 100:
        raise ValueError("percent must lie between 0 and 100")
    threshold = Fraction(str(percent)) / 100
    series = OrderedRows.of(
        filter_positive_prices(ticks).select(*_TICK_COLUMNS), ["symbol"], TICK_ORDER
    )
    chunks = series.rows
    if series.has_hot_groups:
        with scratch_scope(ticks.sparkSession):
            chunks = chunks.join(
                _find_reachable_entries(
                    materialize(_compute_all_transitions(series, threshold))
                ),
                _CHUNK_KEYS,
                "left",
            )
    return chunks.groupBy(*_CHUNK_KEYS).applyInArrow(
        lambda table: _replay_chunk(_Chunk(table, threshold)), _ALERT_SCHEMA
    )
