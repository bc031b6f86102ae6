"""Unit tests for the operators, with inputs small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.data import at, frame, make_hourly_ticks, make_tick, create_ticks_df
from tickloom.operators import (
    alerts,
    bars,
    indicators,
    quality,
    quotes,
    reports,
    resampling,
    ticks,
)
from tickloom.sources.datasets import read_table

# Synthetic pages, each mapped to its expected price or reject reason.
PAGES = {
    "<b>$90,193.20</b>": Decimal("90193.20"),
    "$1,234,567.89": Decimal("1234567.89"),
    '{"price":7.5} $2.00': 2,
    '{"price":""} $1.50': Decimal("1.5"),
    '{"price":"1.5"} {"price":"2.5"}': Decimal("1.5"),
    '{"price":"0"}': 0,
    "$90.": 90,
    '{"price":"n/a"} $1.50': "malformed",
    '{"price":"-5"}': "malformed",
    '{"price":"1,000.5"}': "malformed",
    '{"price":"1234567890123"}': "overflow",
    "$90": "no_price",
    None: "no_price",
}


def test_parse_pages_returns_price_or_reject_reason(spark):
    pages_df = frame(spark, "page_snapshots", [{"html": html} for html in PAGES])
    parsed_rows = collect_rows(
        quotes.parse_pages(pages_df), "html", "reject_reason", "price_usd"
    )
    assert {html: reason or price for html, reason, price in parsed_rows} == PAGES


def test_invalid_optional_field_does_not_reject_page(spark):
    html = '{"price":"1","percent_change_24h":-2.63456,"market_cap":abc,"volume_24h":449.5}'
    parsed_df = quotes.parse_pages(frame(spark, "page_snapshots", [{"html": html}]))
    assert collect_rows(
        parsed_df, "reject_reason", "change_24h", "market_cap", "volume_24h"
    ) == [(None, Decimal("-2.6346"), None, 450)]


def test_highest_id_breaks_timestamp_ties_but_last_ticks_of_day_keeps_both(spark):
    ticks_df = create_ticks_df(
        spark,
        [
            make_tick(9, at(), 1),
            make_tick(2, at(hours=1), 3),
            make_tick(1, at(hours=1), 2),
        ],
    )
    assert collect_rows(ticks.current_prices(ticks_df), "id", "price_usd") == [(2, 3)]
    assert collect_rows(bars.daily_bars(ticks_df)) == [
        ("A", at().date(), 1, 3, 3, 1, 2, 0, 2, 200)
    ]
    assert sorted(collect_rows(ticks.last_ticks_of_day(ticks_df), "id")) == [(1,), (2,)]


def test_price_change_spans_gaps_and_is_null_after_zero_price(spark):
    rows = [
        *make_hourly_ticks([100, 110]),
        *(make_tick(n, at(days=n), p) for n, p in enumerate([99, 0, 5], 3)),
    ]
    changes_df = ticks.with_changes(create_ticks_df(spark, rows)).orderBy("id")
    assert collect_rows(changes_df, "price_change") == [
        (None,),
        (10,),
        (-10,),
        (-100,),
        (None,),
    ]


def test_lookback_window_includes_cutoff_and_future_ticks(spark):
    times = [at(hours=12, seconds=-1), at(hours=12), at(days=9)]
    ticks_df = create_ticks_df(
        spark, [make_tick(n, time, n + 1) for n, time in enumerate(times)]
    )
    now = at(days=3, hours=12)
    assert collect_rows(ticks.filter_trailing_days(ticks_df, now, 3), "id") == [
        (1,),
        (2,),
    ]
    first_candle = min(collect_rows(reports.daily_candles(ticks_df, now, 3)))
    assert first_candle == ("A", date(2024, 3, 9), 2, 2, 1, 2, 2, 3)


def test_price_equal_to_target_fires_both_alert_types_for_active_rules_only(spark):
    rules = [
        dict(
            id=0,
            symbol="A",
            alert_type=alert_type,
            target_price=Decimal(target),
            is_active=is_active,
        )
        for alert_type in ("ABOVE", "BELOW", "above")
        for target in (99, 100, 101)
        for is_active in (True, False, None)
    ]
    prices_df = ticks.current_prices(
        create_ticks_df(spark, make_hourly_ticks([5, 100]))
    )
    firing_rules_df = alerts.find_firing_rules(
        frame(spark, "price_alerts", rules), prices_df
    )
    assert sorted(collect_rows(firing_rules_df, "alert_type", "target_price")) == [
        ("ABOVE", 99),
        ("ABOVE", 100),
        ("BELOW", 100),
        ("BELOW", 101),
    ]


def test_collection_gap_requires_full_clock_hour_without_ticks(spark):
    times = [at(hours=10, seconds=5), at(hours=11, minutes=59), at(hours=13)]
    gaps_df = quality.find_collection_gaps(
        create_ticks_df(spark, [make_tick(n, t, 1) for n, t in enumerate(times)])
    )
    assert collect_rows(gaps_df) == [("A", times[1], times[2], 1)]


def test_max_drawdown_returns_earliest_on_tie(spark):
    drawdown_df = indicators.max_drawdown(
        create_ticks_df(spark, make_hourly_ticks([9, 8, 9, 3, 5, 9, 30, 10]))
    )
    assert_same_rows(
        collect_rows(drawdown_df),
        [("A", 200 / 3, at(), 9, at(hours=3), 3, at(hours=5))],
    )


def test_resample_hourly_forward_fills_for_exactly_one_day(spark):
    grid_df = resampling.resample_hourly(
        create_ticks_df(spark, [make_tick(1, at(), 1), make_tick(2, at(5, 0, 0, 1), 2)])
    )
    assert sorted(collect_rows(grid_df.groupBy("tick_id").count())) == [
        (1, 25),
        (2, 24),
    ]


def test_intraday_bars_rejects_non_divisible_widths(spark):
    with pytest.raises(ValueError, match="widths"):
        bars.intraday_bars(create_ticks_df(spark, []), widths=[10, 15])


@pytest.mark.parametrize(
    "operator",
    [
        bars.daily_bars,
        ticks.current_prices,
        ticks.with_changes,
        indicators.exponential_averages,
        indicators.max_drawdown,
        resampling.downsample_for_chart,
        lambda df, **kwargs: reports.daily_candles(df, at(), **kwargs),
        lambda df, **kwargs: reports.compute_hourly_changes(df, at(), **kwargs),
    ],
)
def test_table_without_series_keys_is_treated_as_single_series(
    spark, small_dir, operator
):
    ticks_df = read_table(spark, small_dir, "price_ticks")
    is_first_symbol = ticks_df.symbol == ticks_df.first().symbol
    unkeyed_df = operator(ticks_df.where(is_first_symbol).drop("symbol"), keys=())
    keyed_df = operator(ticks_df).where(f"symbol = '{ticks_df.first().symbol}'")
    assert_same_rows(collect_rows(unkeyed_df), collect_rows(keyed_df.drop("symbol")))
