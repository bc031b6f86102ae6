"""Small cases on the boundaries of each query's definition, with results worked out by hand.

``at()`` is midnight on Saturday 2024-03-09, and the reports take ``at(5, 12)`` as the present.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.data import at, make_hourly_ticks, make_tick, write_dataset
from tests.support.sessions import run_cases_concurrently
from tickloom.queries import (
    alerts,
    collectors,
    exchanges,
    ingest,
    reports,
    series,
    summaries,
)

# For each query, a function that gives its input (ticks, or tables by name) and its result.
CASES = {}

EXCHANGES = [
    (n, f"Desk {n}", None, None, active)
    for n, active in enumerate([True] * 3 + [False], 1)
]


def register_case(query):
    return lambda build: CASES.setdefault(query, build)


def day(offset=0):
    return at(offset).date()


def feed(*quotes):
    """Quotes of symbol A as (exchange, time, price, volume), each delivered twice."""
    rows = [
        (n, desk, "A", time, Decimal(p), v)
        for n, (desk, time, p, v) in enumerate(quotes)
    ]
    return {"exchange_prices": rows * 2, "exchanges": EXCHANGES}


def make_daily_bar(number, offset, *prices):
    return number, "A", day(offset), *map(Decimal, (*prices, 1))


@register_case(alerts.alert_backtest)
def equality_meets_a_rule_and_a_first_tick_crosses():
    rules = [("A", "ABOVE", 5), ("A", "BELOW", 4), ("A", "above", 1), ("B", "BELOW", 9)]
    rules = [
        (n, symbol, kind, Decimal(target))
        for n, (symbol, kind, target) in enumerate(rules)
    ]
    tables = {"price_ticks": make_hourly_ticks([5, 6, 4, 0, 5]), "price_alerts": rules}
    return tables, [(0, 5, 3, 2), (1, 5, 2, 1), (2, 5, 0, 0), (3, 0, 0, 0)]


@register_case(series.fill_change_24h)
def a_base_is_from_24_to_26_hours_older():
    ticks = [
        make_tick(1, at(), 9),
        make_tick(2, at(), 3),
        make_tick(3, at(1, seconds=-1), 4),
        make_tick(4, at(1), 4),
    ]
    ticks += [
        make_tick(5, at(1, 2), 4, change_24h=Decimal(7)),
        make_tick(6, at(1, 2, 0, 1), 4),
    ]
    filled = [(4, "A", 2, Decimal("33.3333"), "derived"), (5, "A", 2, 7, "reported")]
    return ticks, filled + [(n, "A", None, None, "unknown") for n in (1, 2, 3, 6)]


@register_case(series.time_weighted_average)
def only_the_last_tick_of_a_second_has_weight():
    ticks = [
        make_tick(1, at(0, 12), 99),
        make_tick(2, at(0, 12), 10),
        make_tick(3, at(0, 21), 2),
    ]
    ticks += [make_tick(4, at(1, 23, 59, 59), 7)]
    return ticks, [("A", day(), 43200, 8.0), ("A", day(1), 1, 7.0)]


@register_case(series.chart_downsample)
def a_pixel_keeps_its_ends_and_its_earliest_extremes():
    points = [
        (0, 5),
        (1, 9),
        (2, 6),
        (3, 9),
        (4, 1),
        (5, 1),
        (9, 4),
        (10, 4),
        (11999, 4),
    ]
    ticks = [
        make_tick(n, at(seconds=second), price)
        for n, (second, price) in enumerate(points)
    ]
    pixels = {0: 0, 1: 0, 4: 0, 6: 0, 7: 1, 8: 1199}
    return ticks, [
        (n, "A", p, at(seconds=points[n][0]), points[n][1]) for n, p in pixels.items()
    ]


@register_case(series.frozen_price_runs)
def a_run_needs_three_ticks_and_three_hours():
    points = [
        (0, 1),
        (0, 1),
        (180, 1),
        (181, 2),
        (182, 2),
        (360, 2),
        (361, 1),
        (900, 1),
    ]
    ticks = [
        make_tick(n, at(minutes=minute), price)
        for n, (minute, price) in enumerate(points)
    ]
    return ticks, [(0, "A", at(), at(0, 3), 1, 3)]


@register_case(series.price_outliers)
def an_outlier_strictly_exceeds_both_limits():
    ticks = make_hourly_ticks([100, 100, 100, 105, "94.99"])
    ticks += make_hourly_ticks([99, 99, 100, 101, 110, 89, 101], "B", 11)
    return ticks + make_hourly_ticks([1, 900], "C", 21), [
        (5, "A", at(0, 4), Decimal("94.99"), 100.0, 0.0),
        (16, "B", at(0, 5), 89, 100.0, 1.0),
    ]


@register_case(series.rolling_24h_stats)
def a_range_includes_both_ends_and_all_ties():
    ticks = [
        make_tick(1, at(), 9),
        make_tick(2, at(1), 0),
        make_tick(3, at(1), 3),
        make_tick(4, at(1, 0, 0, 1), 6),
    ]
    stats = [(1, 9, 9, 9.0), (3, 9, 0, 4.0), (3, 9, 0, 4.0), (3, 6, 0, 3.0)]
    return ticks, [(t["id"], "A", t["tick_time"], *own) for t, own in zip(ticks, stats)]


@register_case(series.moving_average_crossings)
def equal_means_are_not_above_and_empty_dates_are_skipped():
    closes = [300] * 30 + [510, 90]
    ticks = [make_tick(n, at(2 * n), close) for n, close in enumerate(closes)]
    means = [(None, None, None)] * 6 + [(300.0, None, None)] * 23
    means += [(300.0, 300.0, None), (330.0, 307.0, "up"), (300.0, 300.0, "down")]
    return ticks, [("A", day(2 * n), closes[n], *own) for n, own in enumerate(means)]


@register_case(series.realized_volatility)
def returns_skip_zeros_and_belong_to_the_later_date():
    ticks = [
        make_tick(1, at(), 1),
        make_tick(2, at(1), 0),
        make_tick(3, at(1, 1), 8),
        make_tick(4, at(1, 2), "0.5"),
    ]
    return ticks, [("A", day(1), 2, 5 * math.log(2))]


@register_case(series.price_volume_correlation)
def a_correlation_needs_both_sides_to_vary():
    rows = [
        ("A", 0, 0),
        ("A", 1, 2),
        ("A", 2, 1),
        ("A", 50, None),
        ("B", 1, 4),
        ("B", 2, 4),
    ]
    rows += [("C", 1, None)]
    ticks = [make_tick(n, at(), p, s, volume_24h=v) for n, (s, p, v) in enumerate(rows)]
    return ticks, [("A", 3, 0.5), ("B", 2, None), ("C", 0, None)]


@register_case(series.top_daily_movers)
def ten_gainers_are_ranked_by_size_and_then_by_code_point():
    moves = {name: (100, 101) for name in "aBCDEFGHIJ"} | {"z": (1, 2), "down": (3, 2)}
    moves |= {"zero": (0, 5), "tiny": (1000, "1000.0004"), "huge": (1, 10_001)}
    ticks = [
        t
        for n, (name, own) in enumerate(moves.items())
        for t in make_hourly_ticks(own, name, 2 * n)
    ]
    gains = [
        (day(), "gain", place, name, 1) for place, name in enumerate("BCDEFGHIJ", 2)
    ]
    loss = day(), "loss", 1, "down", Decimal("-33.3333")
    return ticks, [(day(), "gain", 1, "z", 100), *gains, loss]


@register_case(series.market_cap_share)
def the_last_positive_value_counts_and_ties_share_a_rank():
    caps = [("A", 7), ("A", 40), ("A", 0), ("A", None), ("B", 40), ("C", 20), ("D", -1)]
    ticks = [
        make_tick(n, at(), 1, symbol, market_cap=cap)
        for n, (symbol, cap) in enumerate(caps)
    ]
    return ticks, [
        (day(), "A", 40, 40.0, 1),
        (day(), "B", 40, 40.0, 1),
        (day(), "C", 20, 20.0, 3),
    ]


@register_case(collectors.collection_health)
def failed_and_unknown_runs_cover_no_hour():
    runs = [(0, "SUCCESS", 5, 1), (0, "PARTIAL", None, 2), (1, "FAILED", 0, 9)]
    runs += [(2, "success", 1, 4)]
    logs = [
        (n, 7, at(0, h), s, None, r, Decimal(t)) for n, (h, s, r, t) in enumerate(runs)
    ]
    return {"collection_logs": [*logs, (9, 7, at(1), "FAILED")]}, [
        (7, day(), 4, 1, 1, 1, 1, 6, 3.0, 9),
        (7, day(1), 1, 0, 0, 1, 0, 0, None, None),
    ]


@register_case(collectors.collection_outages)
def a_pause_continues_an_outage_and_a_partial_run_ends_it():
    runs = [
        (0, "FAILED", None),
        (9, "FAILED", ""),
        (9, "FAILED", "late"),
        (9, "PARTIAL", "some"),
    ]
    logs = [
        (n, 7, at(d), *rest)
        for n, (d, *rest) in enumerate([*runs, (10, "FAILED", None)])
    ]
    outages = [(0, 7, at(), at(9), 3, "", at(9)), (4, 7, at(10), at(10), 1, None, None)]
    return {"collection_logs": logs}, outages


@register_case(exchanges.exchange_daily_bars)
def inactive_exchanges_and_zero_prices_count_once_per_id():
    tables = feed(
        (4, at(), 3, 10), (4, at(), 0, None), (4, at(0, 1), 2, 5), (9, at(), 1, 1)
    )
    measures = 3, 2, 3, 0, Decimal("1.66666667"), 15, -1, Decimal("-33.3333")
    return tables, [(4, "A", day(), "Desk 4", *measures)]


@register_case(exchanges.cross_exchange_spread)
def the_last_usable_quotes_are_compared_and_the_lowest_id_wins_a_tie():
    first = [
        (3, at(), 1, 1),
        (3, at(0, 0, 59), 10, 1),
        (2, at(), 10, 1),
        (1, at(), 8, 1),
    ]
    tables = feed(*first, (1, at(0, 0, 1), 0, 1), (4, at(), 99, 1), (1, at(0, 1), 5, 1))
    return tables, [("A", at(), 3, 8, 1, 10, 2, 25.0)]


@register_case(exchanges.consolidated_price)
def only_positive_volumes_weigh():
    first = [(1, at(), 10, 3), (2, at(), 30, 1), (3, at(), 90, -5), (4, at(), 1, 1)]
    tables = feed(*first, (1, at(0, 1), 1, 0), (2, at(0, 1), 2, None))
    return tables, [("A", at(), 3, 30.0, 15.0), ("A", at(0, 1), 2, 1.5, None)]


@register_case(exchanges.exchange_premium)
def a_base_is_positive_and_at_most_two_hours_old():
    quotes = [(4, at(), 110, 1), (4, at(0, 2), 70, 1), (4, at(0, 2, 0, 1), 1, 1)]
    tables = feed(*quotes, (1, at(seconds=-1), 1, 1)) | {
        "price_ticks": make_hourly_ticks([100, 0])
    }
    return tables, [(4, "A", 3, 2, -10.0, 30.0), (1, "A", 1, 0, None, None)]


@register_case(ingest.constraint_violations)
def limits_are_exact_and_a_null_breaks_only_one_rule():
    fits = "999999999999.999999994"
    too_large = "999999999999.999999995"
    names = [(1, "😀" * 100), (2, "n" * 101), (3, "x"), (4, "x"), (5, "x ")]
    rules = [
        (1, "A", "ABOVE", fits),
        (2, "A", "above", too_large),
        (2, "A", None, "1."),
    ]
    tables = {
        "alert_imports": rules,
        "exchange_prices": [(1, 1, "A", None, Decimal(1))],
        "exchange_updates": [(*own, None, None, True, at()) for own in names],
    }
    return tables, [
        ("alert_imports", 2, "enum", "alert_type", 1),
        ("alert_imports", 2, "decimal", "target_price", 1),
        ("alert_imports", 2, "not_null", "alert_type", 1),
        ("alert_imports", 2, "primary_key", "id", 2),
        ("exchange_prices", 1, "not_null", "tick_time", 1),
        ("exchange_updates", 2, "length", "name", 1),
        *(("exchange_updates", n, "unique", "name", 1) for n in (3, 4)),
    ]


@register_case(summaries.reconcile_summaries)
def the_last_digit_of_one_price_makes_a_bar_stale():
    ticks = [make_tick(n, at(n), 5) for n in range(3)]
    bars = [
        make_daily_bar(1, 0, 5, 5, 5, 5),
        make_daily_bar(2, 1, 5, 5, "5.00000001", 5),
        make_daily_bar(3, 3, 2, 2, 2, 2),
    ]
    found = [("current", 1, 5, 5), ("stale", 1, 5, 5)]
    found += [("missing", 1, None, 5), ("no_ticks", 0, 2, None)]
    tables = {"price_ticks": ticks, "daily_summaries": bars}
    return tables, [("A", day(n), *own) for n, own in enumerate(found)]


@register_case(summaries.period_bars)
def weeks_start_on_monday_and_cross_months():
    bars = [
        make_daily_bar(1, -9, 0, 2, 9, 0),
        make_daily_bar(2, -6, 4, 3, 4, 3),
        make_daily_bar(3, -5, 8, 5, 8, 1),
    ]
    return {"daily_summaries": bars}, [
        ("A", "week", day(-12), 0, 3, 9, 0, 2, None),
        ("A", "week", day(-5), 8, 5, 8, 1, 1, Decimal("-37.5")),
        ("A", "month", day(-37), 0, 2, 9, 0, 1, None),
        ("A", "month", day(-8), 4, 5, 8, 1, 2, 25),
    ]


@register_case(summaries.intraday_bars)
def an_interval_includes_its_start_and_not_its_end():
    ticks = [
        make_tick(1, at(0, 3, 44, 59), 2),
        make_tick(2, at(0, 3, 45), 1),
        make_tick(3, at(0, 4), 5),
    ]
    return ticks, [
        ("A", 15, at(0, 3, 30), 2, 2, 2, 2, 1),
        ("A", 15, at(0, 3, 45), 1, 1, 1, 1, 1),
        ("A", 60, at(0, 3), 2, 1, 2, 1, 2),
        ("A", 240, at(), 2, 1, 2, 1, 2),
        *(("A", width, at(0, 4), 5, 5, 5, 5, 1) for width in (15, 60, 240)),
    ]


def make_ticks_around_cutoff(days, *points):
    """A stray tick just before a report's cutoff, then (minutes after it, price) points."""
    cutoff = [
        make_tick(n, at(5 - days, 12, minute), price)
        for n, (minute, price) in enumerate(points)
    ]
    return [make_tick(-1, at(5 - days, 12, 0, -1), 999), *cutoff]


@register_case(reports.report_volatility)
def the_deviation_is_that_of_the_population():
    ticks = make_ticks_around_cutoff(30, (0, 0), (1, 4), (720, 3))
    return ticks, [("A", day(-25), 2.0, 2), ("A", day(-24), 0.0, 3)]


@register_case(reports.report_hourly_profile)
def hours_pool_across_dates_and_the_future_counts():
    ticks = make_ticks_around_cutoff(7, (0, 1), (59, 1), (9 * 1440, 0), (60, 5))
    return ticks, [("A", 12, Decimal("0.666666666667"), 3), ("A", 13, 5, 1)]


@register_case(reports.report_change_heatmap)
def sunday_is_one_and_no_change_follows_a_zero():
    ticks = make_ticks_around_cutoff(
        30, (0, 10), (1, 15), (2, 0), (60, 4), (5 * 1440, 5)
    )
    return ticks, [("A", 3, 12, -25.0), ("A", 1, 12, 25.0)]


@register_case(reports.report_daily_avg_change)
def the_first_tick_in_range_has_no_change():
    return make_ticks_around_cutoff(30, (0, 10), (720, 20), (720, 15)), [
        ("A", day(-24), 37.5)
    ]


@register_case(reports.report_daily_high_low)
def extremes_start_at_the_cutoff_and_include_zero():
    ticks = make_ticks_around_cutoff(84, (0, 6), (719, 0), (720, 7))
    return ticks, [("A", day(-79), 6, 0), ("A", day(-78), 7, 7)]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("worked")

    def run(query):
        given, _ = CASES[query]()
        tables = given if isinstance(given, dict) else {"price_ticks": given}
        return collect_rows(query(spark, write_dataset(root / query.__name__, tables)))

    return run_cases_concurrently(request, run)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda q: f"{q.__name__}-{CASES[q].__name__}"
)
def test_worked_case(results, case):
    assert_same_rows(results[case].result(), CASES[case]()[1])
