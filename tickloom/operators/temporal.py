"""As-of joins and trailing window aggregations that avoid range joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, struct, when

from tickloom.functions.clock import interval_seconds, time_bucket
from tickloom.operators.ordered import Fold, OrderedRows, nearest_fold
from tickloom.schemas import SERIES_KEY


def as_of_join(
    probes: DataFrame,
    ticks: DataFrame,
    as_of_time: Column,
    tolerance: int,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Join each probe to its series' latest tick at or before ``as_of_time``, as the struct ``base``.

    ``base`` is null unless that tick is at most ``tolerance`` seconds older. Probes and ticks are
    unioned into one sorted timeline and the last tick is forward-filled. Probes need a unique ``id``.
    """
    tick = struct("id", "tick_time", "price_usd").alias("_tick")
    tick_events = ticks.select(*keys, "id", tick, col("tick_time").alias("_at"))
    timeline = tick_events.withColumn("_is_probe", lit(False)).unionByName(
        probes.withColumns({"_at": as_of_time, "_is_probe": lit(True)}),
        allowMissingColumns=True,
    )
    forward_filled = OrderedRows.of(timeline, keys, ["_at", "_is_probe", "id"]).before(
        base=nearest_fold(col("_tick"))
    )
    is_within_tolerance = col("base.tick_time") >= col("_at") - interval_seconds(
        tolerance
    )
    return (
        forward_filled.frame()
        .where("_is_probe")
        .select(*probes.columns, when(is_within_tolerance, col("base")).alias("base"))
    )


def aggregate_trailing_window(
    points: DataFrame,
    probes: DataFrame | None,
    time_col: str,
    window_seconds: int,
    folds: Mapping[str, Fold],
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Aggregate the points in each probe's trailing window, with both bounds inclusive.

    Both inputs need the columns ``keys``, ``time_col`` and an ``id`` that breaks timestamp ties.
    If ``probes`` is None, those columns of each point act as a probe without an extra row, and all
    folds must be order-independent. Folds given the same column object share one copy of it.

    A sliding frame would rescan the whole window for each probe. Instead, time is bucketed into
    blocks of ``window_seconds``, so a window is a prefix of the probe's block plus a suffix of the
    previous one. Each point emits an entry event in its own block, sorted before probes at the
    same time, and an exit event in the next block, sorted after them. One scan in each direction
    then computes the results for all probes.
    """
    entry_phase, probe_phase, exit_phase = 0, 1, 2
    phase = col("_phase")
    value_cols = {
        id(fold.value): fold.value.alias(f"_{name}") for name, fold in folds.items()
    }
    value_aliases = {id(fold.value): f"_{name}" for name, fold in folds.items()}
    columns = ["id", *keys, time_col]
    events = points.select(
        *columns,
        *value_cols.values(),
        explode(lit([entry_phase, exit_phase])).alias("_phase"),
    )
    if probes is not None:
        columns = probes.columns
        probe_events = probes.withColumn("_phase", lit(probe_phase))
        events = events.unionByName(probe_events, allowMissingColumns=True)
    events = events.withColumn(
        time_col,
        when(
            phase == exit_phase, col(time_col) + interval_seconds(window_seconds)
        ).otherwise(col(time_col)),
    ).withColumn("_block", time_bucket(time_col, window_seconds))

    prefix_folds, suffix_folds = {}, {}
    for name, fold in folds.items():
        value = col(value_aliases[id(fold.value)])
        prefix_folds[f"_{name}_entered"] = replace(fold, value=value)
        suffix_folds[f"_{name}_left"] = replace(
            fold, value=when(phase == exit_phase, value)
        )

    # Aggregate and drop exit events first to keep them out of the second sort, which has wider rows.
    blocks = OrderedRows.of(events, [*keys, "_block"], [time_col, "_phase", "id"])
    with_suffixes = blocks.after(**suffix_folds).where(phase != exit_phase)
    partial_aggs = with_suffixes.before(
        with_ties=probes is None, **prefix_folds
    ).frame()
    result_cols = (
        fold.combine(col(f"_{name}_entered"), col(f"_{name}_left")).alias(name)
        for name, fold in folds.items()
    )
    probe_rows = (
        partial_aggs if probes is None else partial_aggs.where(phase == probe_phase)
    )
    return probe_rows.select(*columns, *result_cols)
