"""Compare iteratively defined queries with plain Python reference implementations."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.data import (
    at,
    make_hourly_ticks,
    group_ticks_by_symbol,
    read_table_rows,
    make_tick,
    create_ticks_df,
)
from tests.support.sessions import (
    SMALL_CHUNK_NO_BROADCAST_CONF,
    measured_work,
    run_cases_concurrently,
    session_with,
)
from tickloom.operators.clipping import compute_clipped_daily_average
from tickloom.operators.skew import CHUNK_ROWS_SETTING
from tickloom.operators.trailing_alerts import trailing_move_alerts
from tickloom.queries import alerts, models, series
from tickloom.queries.common import AS_OF

ONE_DAY = timedelta(days=1)


def smoothed(ticks):
    results = {}
    for symbol, rows in group_ticks_by_symbol(ticks).items():
        ema = float(rows[0]["price_usd"])
        time = rows[0]["tick_time"]
        for row in rows:
            alpha = -math.expm1(-math.log(2) * ((row["tick_time"] - time) / ONE_DAY))
            ema = ema + alpha * (float(row["price_usd"]) - ema)
            time = row["tick_time"]
            results[symbol, time.date()] = (row["price_usd"], ema)
    return [(*group_key, *values) for group_key, values in results.items()]


def replayed(ticks, percent=5):
    triggered_alerts = []
    for rows in group_ticks_by_symbol(
        row for row in ticks if row["price_usd"] > 0
    ).values():
        anchor_price = rows[0]["price_usd"]
        alert_count = 0
        for row in rows:
            price = row["price_usd"]
            if abs(price - anchor_price) * 100 >= anchor_price * percent:
                alert_count += 1
                alert_type = "ABOVE" if price > anchor_price else "BELOW"
                tick_fields = row["id"], row["symbol"], row["tick_time"], price
                triggered_alerts.append(
                    (*tick_fields, alert_type, anchor_price, alert_count)
                )
                anchor_price = price
    return triggered_alerts


def clipped(ticks):
    daily_prices = defaultdict(list)
    for row in ticks:
        daily_prices[row["symbol"], row["tick_time"].date()].append(
            Fraction(row["price_usd"])
        )
    results = []
    for group_key, prices in daily_prices.items():
        inliers, prev_inliers = prices, None
        while inliers != prev_inliers:
            mean = sum(inliers) / len(inliers)
            variance = sum((price - mean) ** 2 for price in inliers) / len(inliers)
            inliers, prev_inliers = [
                price for price in inliers if (price - mean) ** 2 <= 9 * variance
            ], inliers
        dropped_count = len(prices) - len(inliers)
        results.append(
            (
                *group_key,
                len(inliers),
                dropped_count,
                float(mean),
                max(inliers),
                min(inliers),
            )
        )
    return results


def trends(ticks):
    recent_ticks = (
        t
        for t in ticks
        if t["price_usd"] > 0 and t["tick_time"] >= AS_OF - 30 * ONE_DAY
    )
    results = []
    for symbol, rows in group_ticks_by_symbol(recent_ticks).items():
        if len({row["tick_time"].date() for row in rows}) >= 3:
            day_offsets = [
                (row["tick_time"] - rows[-1]["tick_time"]) / ONE_DAY for row in rows
            ]
            slope, intercept = np.polyfit(
                day_offsets, [math.log(row["price_usd"]) for row in rows], 1
            )
            results.append(
                (symbol, len(rows), math.exp(slope), math.exp(intercept + slope))
            )
    return results


REFERENCE_IMPLEMENTATIONS = {
    series.exponential_averages: smoothed,
    alerts.trailing_move_alerts: replayed,
    series.clipped_daily_average: clipped,
    models.price_trend_fit: trends,
}
RUN_CONFIGS = {
    "medium": ("medium_dir", {}),
    "awkward": ("awkward_dir", {}),
    "awkward_chunked": ("awkward_dir", SMALL_CHUNK_NO_BROADCAST_CONF),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module")
def results(request, spark):
    data_dirs = {
        run_name: request.getfixturevalue(dataset)
        for run_name, (dataset, _) in RUN_CONFIGS.items()
    }

    def run_case(case):
        query, run_name = case
        actual = collect_rows(
            query(session_with(spark, RUN_CONFIGS[run_name][1]), data_dirs[run_name])
        )
        return actual, REFERENCE_IMPLEMENTATIONS[query](
            read_table_rows(data_dirs[run_name], "price_ticks")
        )

    return run_cases_concurrently(request, run_case)


@pytest.mark.parametrize(
    "case",
    [
        (query, run_name)
        for run_name in RUN_CONFIGS
        for query in REFERENCE_IMPLEMENTATIONS
    ],
    ids=lambda case: f"{case[0].__name__}-{case[1]}",
)
def test_query_matches_reference_implementation(results, case):
    assert_same_rows(*results[case].result())


def test_exact_five_percent_move_triggers_alert_and_resets_anchor_price(spark):
    ticks_df = create_ticks_df(
        spark, make_hourly_ticks([100, "104.99999999", 105, 0, 100, "99.75"])
    )
    assert sorted(
        collect_rows(trailing_move_alerts(ticks_df), "id", "alert_type", "anchor_price")
    ) == [
        (3, "ABOVE", 100),
        (6, "BELOW", 105),
    ]


def test_anchor_price_carries_across_chunks_without_alerts(crowded):
    rng = random.Random(5)
    random_walk = np.cumsum([rng.choice([-3, -1, 0, 1, 3]) for _ in range(1500)]) + 1000
    ticks = make_hourly_ticks(random_walk)
    percent = Decimal("2.5")
    alerts_df = trailing_move_alerts(create_ticks_df(crowded, ticks), percent)
    assert_same_rows(collect_rows(alerts_df), replayed(ticks, percent))


def test_monotonically_increasing_hot_series_is_distributed_across_tasks(spark):
    conf = {
        CHUNK_ROWS_SETTING: "200",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    # The first half rises so slowly that the next alert for all its chunks is in the same later chunk.
    ticks = make_hourly_ticks(
        [100_000 + n for n in range(4000)] + [200_000 + 70 * n for n in range(4000)]
    )
    with measured_work(spark) as metrics:
        actual = collect_rows(
            trailing_move_alerts(create_ticks_df(session_with(spark, conf), ticks))
        )
    assert_same_rows(actual, replayed(ticks))
    assert metrics.most_shuffled < len(ticks) / 3


def test_sigma_clipping_keeps_boundary_prices_and_iterates_to_convergence(
    either_session,
):
    boundary_prices = ["0.1"] * 36 + ["0.7"] * 4
    three_pass_prices = ["10"] * 20 + ["11"] * 20 + ["40", "900", "50000"]
    ticks = [
        make_tick(n, at(seconds=n), price, "EDGE")
        for n, price in enumerate(boundary_prices)
    ]
    ticks += [
        make_tick(100 + n, at(seconds=n), price)
        for n, price in enumerate(three_pass_prices)
    ]
    result_df = compute_clipped_daily_average(create_ticks_df(either_session, ticks))
    assert_same_rows(
        collect_rows(result_df, "symbol", "dropped_ticks", "clipped_average"),
        [("EDGE", 0, 0.16), ("A", 3, 10.5)],
    )
