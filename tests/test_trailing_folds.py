"""Tests for trailing windows: ties across chunk boundaries, shuffle row count and row width."""

from __future__ import annotations

import re
from datetime import timedelta
from decimal import Decimal

from pyspark.sql.functions import lit

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.data import at, frame, make_hourly_ticks, make_tick, create_ticks_df
from tests.support.sessions import measured_work, session_with
from tickloom.functions.clock import DAY
from tickloom.operators.indicators import rolling_24h_stats
from tickloom.operators.ordered import sum_fold
from tickloom.operators.temporal import aggregate_trailing_window


def expected_trailing_stats(ticks):
    for tick in ticks:
        window_start, window_end = (
            tick["tick_time"] - timedelta(days=1),
            tick["tick_time"],
        )
        symbol_ticks = (t for t in ticks if t["symbol"] == tick["symbol"])
        window_ticks = [
            t for t in symbol_ticks if window_start <= t["tick_time"] <= window_end
        ]
        prices = [t["price_usd"] for t in window_ticks if t["price_usd"] is not None]
        high_low = max(prices, default=None), min(prices, default=None)
        mean = float(sum(prices)) / len(window_ticks) if prices else None
        yield tick["id"], tick["symbol"], window_end, len(window_ticks), *high_low, mean


def test_window_includes_ties_duplicates_and_nulls_across_chunk_boundaries(
    either_session,
):
    hours = [0, 5, 5, 5, 6, 23, 24, 29, 29, 30, 53, 80]
    ticks = [
        make_tick(n, at(hours=hours[n % 12]), Decimal(n * 37 % 101 + 1).scaleb(-8))
        for n in range(360)
    ]
    ticks += [make_tick(400 + n, at(hours=2, minutes=n // 2), n) for n in range(60)]
    ticks += [ticks[1]] * 40 + [
        row | {"id": None, "symbol": None} for row in ticks[:30]
    ]
    ticks += [
        make_tick(500, at(hours=5), 0, symbol) | {"price_usd": None} for symbol in "AB"
    ]
    actual = collect_rows(rolling_24h_stats(create_ticks_df(either_session, ticks)))

    def sort_by_key(rows):
        return sorted(rows, key=lambda row: repr(row[:3]))

    for row, expected in zip(
        *map(sort_by_key, (actual, expected_trailing_stats(ticks))), strict=True
    ):
        assert_same_rows([row], [expected])


def test_null_timestamps_form_separate_window(spark):
    ticks_df = create_ticks_df(
        spark, [make_tick(1, None, 2), make_tick(2, None, 4), make_tick(3, at(), 9)]
    )
    actual = collect_rows(
        rolling_24h_stats(ticks_df), "id", "high_24h", "low_24h", "mean_24h"
    )
    assert sorted(actual) == [(1, 4, 2, 3.0), (2, 4, 2, 3.0), (3, 9, 9, 9.0)]
    assert collect_rows(rolling_24h_stats(create_ticks_df(spark, []))) == []


def test_probe_timestamps_can_fall_between_data_points(either_session):
    points_df = create_ticks_df(either_session, make_hourly_ticks([1] * 30) * 4)
    times = [at(hours=-1), at(), at(hours=24), at(hours=30, minutes=30), at(days=3)]
    columns = {"id": "bigint", "symbol": "string", "tick_time": "timestamp_ntz"}
    probes_df = frame(
        either_session, columns, [(n, "A", time) for n, time in enumerate(times)]
    )
    result_df = aggregate_trailing_window(
        points_df, probes_df, "tick_time", DAY, {"seen": sum_fold(lit(1))}
    )
    assert dict(collect_rows(result_df, "id", "seen")) == {
        0: None,
        1: 4,
        2: 100,
        3: 92,
        4: None,
    }


def test_each_tick_is_shuffled_as_two_rows_with_one_price_column(spark):
    session = session_with(spark, {"spark.sql.shuffle.partitions": "1"})
    stats_df = rolling_24h_stats(
        create_ticks_df(session, make_hourly_ticks(range(500)))
    )
    with measured_work(spark) as metrics:
        assert len(collect_rows(stats_df)) == 500
    assert metrics.most_shuffled == 2 * 500
    plan = stats_df._jdf.queryExecution().optimizedPlan().toString()
    assert len(set(re.findall(r"price_usd#\d+ AS (_\w+)", plan))) <= 1
