"""Price alert rules: validation, evaluation and backtesting.

An ABOVE rule matches a price at or above its target, a BELOW rule matches one at or below it, and
other rule types never match. No operator here cross joins a symbol's rules with its ticks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tickloom.functions.arrays import first_at_least, to_unscaled_prices
from tickloom.functions.decimals import PRICE_TYPE
from tickloom.operators.constraints import first_violation
from tickloom.operators.ordered import CHUNK, OrderedRows, sum_fold
from tickloom.operators.skew import lookup_join
from tickloom.operators.ticks import with_previous
from tickloom.schemas import PRICE_ALERTS, SERIES_KEY, TIMESTAMP
from tickloom.session import materialize

ALERT_TYPES = PRICE_ALERTS.allowed["alert_type"]
RULE_COLUMNS = ("id", "symbol", "alert_type", "target_price")

_TIMELINE_ORDER = ("tick_time", "is_tick", "id")


def validate_submitted_rules(submitted_rules: DataFrame) -> DataFrame:
    """Deduplicate submitted rules and set ``reject_reason`` on the invalid ones.

    Distinct rules that share an id are all rejected, since none takes precedence.
    """
    rules = materialize(submitted_rules.distinct())
    duplicate_ids = (
        rules.groupBy("id")
        .agg((count("*") > 1).alias("_contested"))
        .where("_contested")
    )
    reason = coalesce(
        first_violation(rules, PRICE_ALERTS), when(col("_contested"), "primary_key:id")
    )
    flagged = lookup_join(rules, materialize(duplicate_ids), ["id"], "left")
    return flagged.withColumn("reject_reason", reason).drop("_contested")


def find_firing_rules(
    rules: DataFrame, prices: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return active rules matching the current price, with ``current_price`` and ``price_time``.

    ``prices`` is a materialized table of the latest tick per series. A matching rule fires on
    every evaluation, even if it has fired before.
    """
    current_prices = prices.select(
        *keys,
        col("price_usd").alias("current_price"),
        col("tick_time").alias("price_time"),
    )
    alert_type = col("alert_type")
    target = col("target_price")
    price = col("current_price")
    is_match = ((alert_type == "ABOVE") & (price >= target)) | (
        (alert_type == "BELOW") & (price <= target)
    )
    return (
        lookup_join(rules.where("is_active"), current_prices, keys)
        .where(is_match)
        .select("id", *keys, alert_type, target, price, "price_time")
    )


def _aggregate_price_levels(ticks: DataFrame) -> DataFrame:
    """Count ticks per symbol and price, and the tick-to-tick steps with that low or high price."""
    price = col("price_usd")
    previous_price = col("previous_price")

    def build_level(
        level_price: Column, tick_count: int, is_low: Column, is_high: Column
    ) -> Column:
        return struct(
            level_price.alias("level"),
            lit(tick_count).alias("ticks"),
            is_low.cast("int").alias("step_lows"),
            is_high.cast("int").alias("step_highs"),
        )

    endpoints = array(
        build_level(price, 1, price <= previous_price, price >= previous_price),
        build_level(previous_price, 0, previous_price < price, previous_price > price),
    )
    return (
        with_previous(ticks)
        .select("symbol", inline(endpoints))
        .where(col("level").isNotNull())
        .groupBy("symbol", "level")
        .agg(
            *(F.sum(name).alias(name) for name in ("ticks", "step_lows", "step_highs"))
        )
    )


def backtest(rules: DataFrame, ticks: DataFrame) -> DataFrame:
    """Count the evaluated ticks, matching ticks and threshold crossings for each rule.

    A tick that matches an ABOVE rule is not a crossing if the lower of its price and the previous
    price also matches. Every metric is therefore a count of values on one side of the target, so
    running totals over the sorted price levels evaluate all rules at once.
    """
    is_above = col("alert_type") == "ABOVE"
    is_below = col("alert_type") == "BELOW"
    # ABOVE rules sort before the level equal to their target, BELOW rules after it.
    targets = rules.select(
        "id",
        "symbol",
        "alert_type",
        col("target_price").alias("level"),
        when(is_above, -1).otherwise(1).alias("side"),
    )
    # A symbol's total row has a null level, so it sorts first and is in every rule's running total.
    totals = ticks.groupBy("symbol").agg(count("*").alias("all_ticks"))
    levels = materialize(
        _aggregate_price_levels(ticks).unionByName(totals, allowMissingColumns=True)
    )
    combined = levels.withColumn("side", lit(0)).unionByName(
        targets, allowMissingColumns=True
    )
    running_totals = {
        "checks": sum_fold(col("all_ticks")),
        "ticks_under": sum_fold(col("ticks")),
        "lows_under": sum_fold(col("step_lows")),
        "highs_under": sum_fold(col("step_highs")),
    }
    counts = (
        OrderedRows.of(combined, ["symbol"], ["level", "side", "id"])
        .before(**running_totals)
        .frame()
    )
    counts = counts.where(col("side") != 0).fillna(0, list(running_totals))
    step_count = greatest(col("checks") - 1, lit(0))

    def select_by_type(above: Column, below: Column) -> Column:
        return when(is_above, above).when(is_below, below).otherwise(0)

    firings = select_by_type(col("checks") - col("ticks_under"), col("ticks_under"))
    repeat_firings = select_by_type(step_count - col("lows_under"), col("highs_under"))
    return counts.select(
        "id",
        "checks",
        firings.alias("firings"),
        (firings - repeat_firings).alias("crossings"),
    )


def _find_first_matches(
    rules: pa.Table,
    start_indices: np.ndarray,
    highs: pa.ChunkedArray,
    lows: pa.ChunkedArray,
) -> tuple[pa.Table, np.ndarray]:
    """Return the rules that match at or after their start index, and their first match indices."""
    targets = to_unscaled_prices(rules["price_usd"])
    match_indices = np.where(
        rules["is_above"].to_numpy(),
        first_at_least(to_unscaled_prices(highs), start_indices, targets),
        first_at_least(-to_unscaled_prices(lows), start_indices, -targets),
    )
    has_match = match_indices < len(highs)
    return rules.filter(has_match), match_indices[has_match]


def _search_chunk(chunk: pa.Table) -> pa.Table:
    chunk = chunk.sort_by(
        [(name, "ascending") for name in _TIMELINE_ORDER], null_placement="at_start"
    )
    is_tick = chunk["is_tick"].to_numpy()
    ticks = chunk.filter(is_tick)
    start_indices = np.cumsum(is_tick)[~is_tick]
    prices = ticks["price_usd"]
    rules, match_indices = _find_first_matches(
        chunk.filter(~is_tick), start_indices, prices, prices
    )
    matches = ticks.take(match_indices)
    return pa.table(
        [rules["id"], matches["tick_time"], matches["id"], matches["price_usd"]],
        names=["id", "triggered_at", "tick_id", "trigger_price"],
    )


def _forward_rules(timeline: OrderedRows) -> DataFrame:
    """Copy each rule of a hot symbol to the first later chunk whose price range satisfies it."""
    price_ranges = (
        timeline.hot_rows.where("is_tick")
        .groupBy("symbol", CHUNK)
        .agg(F.max("price_usd").alias("high"), F.min("price_usd").alias("low"))
        .toArrow()
        .sort_by(CHUNK)
    )

    def reassign_chunk(key: tuple, rules: pa.Table) -> pa.Table:
        symbol, chunk = key
        later_chunks = price_ranges.filter(
            (pc.field("symbol") == symbol) & (pc.field(CHUNK) > chunk)
        )
        start_indices = np.zeros(rules.num_rows, dtype=np.int64)
        rules, match_indices = _find_first_matches(
            rules, start_indices, later_chunks["high"], later_chunks["low"]
        )
        return rules.set_column(
            rules.column_names.index(CHUNK),
            CHUNK,
            later_chunks[CHUNK].take(match_indices),
        )

    rules = timeline.hot_rows.where("NOT is_tick")
    return rules.groupBy("symbol", CHUNK).applyInArrow(reassign_chunk, rules.schema)


def find_first_triggers(rules: DataFrame, ticks: DataFrame) -> DataFrame:
    """Find each pending rule's first matching tick at or after its creation time, if any.

    Rules and ticks are unioned into one timeline and searched chunk by chunk. A hot symbol's rule
    is evaluated in at most two chunks: its own, and the first later one guaranteed to match.
    """
    pending_rules = rules.where(col("is_active") & col("triggered_at").isNull())
    rule_events = pending_rules.where(col("alert_type").isin(*ALERT_TYPES)).select(
        "id",
        "symbol",
        col("created_at").alias("tick_time"),
        col("target_price").alias("price_usd"),
        lit(False).alias("is_tick"),
        (col("alert_type") == "ABOVE").alias("is_above"),
    )
    tick_events = ticks.select(
        "id", "symbol", "tick_time", "price_usd", lit(True).alias("is_tick")
    )
    combined = rule_events.unionByName(tick_events, allowMissingColumns=True)
    timeline = OrderedRows.of(combined, ["symbol"], _TIMELINE_ORDER)
    events = timeline.rows
    if timeline.has_hot_groups:
        events = events.unionByName(_forward_rules(timeline))
    matches = events.groupBy("symbol", CHUNK).applyInArrow(
        _search_chunk,
        f"id long, triggered_at {TIMESTAMP}, tick_id long, trigger_price {PRICE_TYPE}",
    )
    first_matches = matches.groupBy("id").agg(
        F.min(struct("triggered_at", "tick_id", "trigger_price")).alias("hit")
    )
    return (
        pending_rules.select("id", "symbol")
        .join(first_matches, "id", "left")
        .select("id", "symbol", "hit.*")
    )
