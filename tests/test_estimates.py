"""Approximate results stay within their stated error bounds relative to an exact computation."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, floor, lit

from tests.support.compare import assert_same_rows, collect_records, collect_rows
from tests.support.data import (
    at,
    make_hourly_ticks,
    group_ticks_by_symbol,
    read_table_rows,
    make_tick,
    create_ticks_df,
    write_dataset,
)
from tickloom.functions.clock import moment, interval_seconds
from tickloom.operators import sketches
from tickloom.operators.resampling import sample_per_series
from tickloom.operators.similarity import find_comovement_groups, find_correlated_peers
from tickloom.plans.exchanges import EXCHANGE_COVERAGE, update_coverage
from tickloom.queries import estimates, models
from tickloom.sources.datasets import read_table


def clustered_ticks():
    """Generate ticks for correlated sectors, a chain of near neighbours and independent symbols."""
    rng = np.random.default_rng(1)
    sectors = rng.normal(size=(8, 40))
    returns = [sector + rng.normal(0, 0.4, 40) for sector in sectors for _ in range(25)]
    chain_returns = rng.normal(size=40)
    for _ in range(40):
        chain_returns = 0.9 * chain_returns + 0.44 * rng.normal(size=40)
        returns.append(chain_returns)
    returns += list(rng.normal(size=(60, 40)))
    prices = 100 * np.exp(np.cumsum(returns, axis=1) / 50)
    return [
        make_tick(n * 40 + day, at(days=day), round(price, 6), f"S{n * 7 % 300:03}")
        for (n, day), price in np.ndenumerate(prices)
    ]


@pytest.fixture(scope="module")
def clustered_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("clustered"), {"price_ticks": clustered_ticks()}
    )


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(values, approx_values, quantiles, rank_error):
    assert list(approx_values) == sorted(approx_values)
    for estimate, probability in zip(approx_values, quantiles.values(), strict=True):
        assert estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (probability + rank_error) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (probability - rank_error) * len(values) - 1
        )


def test_price_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    series = group_ticks_by_symbol(read_table_rows(data_dir, "price_ticks"))
    for symbol, count, *approx_values in collect_rows(
        estimates.approx_price_quantiles(spark, data_dir)
    ):
        prices = [row["price_usd"] for row in series.pop(symbol)]
        assert count == len(prices)
        assert_quantiles(prices, approx_values, sketches.PRICE_QUANTILES, 0.01)
    assert not series


def test_price_quantiles_stay_within_rank_error_beyond_double_precision(spark):
    prices = [
        Decimal("999999999999.5") + Decimal(n * 7 % 1000).scaleb(-8)
        for n in range(1000)
    ]
    ((_, _, *approx_values),) = collect_rows(
        sketches.estimate_price_quantiles(
            create_ticks_df(spark, make_hourly_ticks(prices))
        )
    )
    assert_quantiles(prices, approx_values, sketches.PRICE_QUANTILES, 0.01)


def test_arrival_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    delays_by_date = defaultdict(list)
    for row in read_table_rows(data_dir, "price_ticks"):
        if row["created_at"]:
            tick_time, created_at = (
                row[c].replace(microsecond=0) for c in ("tick_time", "created_at")
            )
            delays_by_date[tick_time.date()].append(
                (created_at - tick_time).total_seconds()
            )
    for day, count, *approx_values, max_delay in collect_rows(
        estimates.approx_arrival_delay(spark, data_dir)
    ):
        delays = delays_by_date.pop(day)
        assert (count, max_delay) == (len(delays), max(delays))
        assert_quantiles(delays, approx_values, sketches.DELAY_QUANTILES, 0.0005)
    assert not delays_by_date


def test_weekly_coverage_approximates_exact_distinct_counts(spark, data_dir):
    exact_coverage = defaultdict(set)
    for row in read_table_rows(data_dir, "exchange_prices"):
        if row["exchange_id"] is not None and (time := row["tick_time"]):
            week_start = time.date() - timedelta(days=time.weekday())
            for exchange in (row["exchange_id"], None):
                exact_coverage[exchange, week_start].add(
                    (row["symbol"], time.date(), time.hour)
                )
    for *group_key, symbol_count, hour_count in collect_rows(
        estimates.approx_exchange_coverage(spark, data_dir)
    ):
        symbol_hours = exact_coverage.pop(tuple(group_key))
        assert symbol_count == pytest.approx(
            len({symbol for symbol, _, _ in symbol_hours}), rel=0.05
        )
        assert hour_count == pytest.approx(len(symbol_hours), rel=0.05)
    assert not exact_coverage


def test_high_cardinality_coverage_is_independent_of_duplicates_and_batching(
    spark, store
):
    feed = spark.range(60_000).select(
        lit(1).cast("long").alias("exchange_id"),
        col("id").cast("string").alias("symbol"),
        (moment(at()) + interval_seconds(3) * col("id")).alias("tick_time"),
    )
    ((batch_estimate, _),) = collect_rows(
        sketches.estimate_coverage(sketches.build_coverage_sketches(feed))
    )
    update_coverage(store, feed.where("symbol < '4'"))
    update_coverage(store, feed.where("symbol > '2'").repartition(3))
    ((incremental_estimate, _),) = collect_rows(
        sketches.estimate_coverage(store.read(EXCHANGE_COVERAGE))
    )
    assert incremental_estimate == batch_estimate == pytest.approx(60_000, rel=0.05)


def test_sample_covers_all_symbols_and_is_representative_and_weighted(spark, data_dir):
    samples = group_ticks_by_symbol(
        collect_records(estimates.sample_scatter_ticks(spark, data_dir))
    )
    series = group_ticks_by_symbol(read_table_rows(data_dir, "price_ticks"))
    assert samples.keys() == series.keys()
    for symbol, rows in series.items():
        sample = samples[symbol]
        assert len({row["id"] for row in sample}) == len(sample) == min(500, len(rows))
        assert {row["weight"] for row in sample} == {len(rows) / len(sample)}
        for column in ("tick_time", "price_usd"):
            population, sampled = (
                sorted(row[column] for row in group) for group in (rows, sample)
            )
            cdfs = [
                np.searchsorted(values, population, "right") / len(values)
                for values in (population, sampled)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.15


def test_sample_is_independent_of_row_order_and_partitioning(
    spark, crowded, medium_dir
):
    shuffled = read_table(crowded, medium_dir, "price_ticks").repartition(
        5, "price_usd"
    )
    expected = sample_per_series(read_table(spark, medium_dir, "price_ticks"), size=20)
    assert_same_rows(
        collect_rows(sample_per_series(shuffled, size=20)), collect_rows(expected)
    )


def all_correlations(ticks):
    """Return exact pairwise correlations of daily log returns as {symbol: {peer: correlation}}.

    Only positive prices are used. Symbols whose returns are all zero have no correlations.
    """
    closes = {
        symbol: {row["tick_time"].date(): float(row["price_usd"]) for row in rows}
        for symbol, rows in group_ticks_by_symbol(
            row for row in ticks if row["price_usd"] > 0
        ).items()
    }
    date_pairs = [
        (day - timedelta(days=1), day) for day in sorted(set().union(*closes.values()))
    ]
    log_returns = {
        symbol: [
            math.log(prices[b] / prices[a]) if a in prices and b in prices else 0
            for a, b in date_pairs
        ]
        for symbol, prices in closes.items()
    }
    varying_symbols = [symbol for symbol, vector in log_returns.items() if any(vector)]
    matrix = (
        np.corrcoef([log_returns[symbol] for symbol in varying_symbols])
        if len(varying_symbols) > 1
        else []
    )
    correlations = {symbol: {} for symbol in closes}
    for symbol, row in zip(varying_symbols, matrix):
        correlations[symbol] = {
            peer: value for peer, value in zip(varying_symbols, row) if peer != symbol
        }
    return correlations


def assert_peers(result, ticks, tolerance, share):
    exact_correlations = all_correlations(ticks)
    rows = collect_rows(result)
    expected_ranks = [
        (symbol, n + 1)
        for symbol, peers in exact_correlations.items()
        for n in range(min(5, len(peers)))
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected_ranks)
    assert len({(symbol, peer) for symbol, _, peer, _ in rows}) == len(rows)
    num_within_tolerance = 0
    for symbol, rank, peer, correlation in rows:
        assert correlation == pytest.approx(exact_correlations[symbol][peer], abs=1e-9)
        num_within_tolerance += (
            correlation
            >= sorted(exact_correlations[symbol].values())[-rank] - tolerance - 1e-9
        )
    assert num_within_tolerance >= share * len(rows)


with_clusters = pytest.mark.parametrize(
    "data_dir",
    ["medium_dir", "clustered_dir", "awkward_dir", "empty_dir"],
    indirect=True,
)


@with_clusters
def test_correlated_peers_approximate_exact_top_k(spark, data_dir):
    peers = estimates.approx_correlated_peers(spark, data_dir)
    assert_peers(
        peers, read_table_rows(data_dir, "price_ticks"), tolerance=0.05, share=0.9
    )


@pytest.mark.parametrize("symbols", [1, 3, 300])
def test_correlated_peers_match_exact_top_k_with_zero_tolerance(crowded, symbols):
    ticks = clustered_ticks()[: symbols * 40]
    ticks_df = create_ticks_df(crowded, ticks)
    peers = find_correlated_peers(
        ticks_df, tolerance=0, good_share=1, audited_symbols=symbols
    )
    assert_peers(peers, ticks, tolerance=0, share=1)


def create_sector_ticks_df(spark, num_symbols, num_days=100):
    """Create daily ticks for 60 sectors with an intra-sector correlation of about 0.85."""
    rng = np.random.default_rng(0)
    returns = rng.normal(size=(60, num_days))[np.arange(num_symbols) % 60]
    prices = 100 * np.exp(
        np.cumsum(returns + rng.normal(0, 0.4, returns.shape), axis=1) / 50
    )
    table = pa.table({"id": np.arange(prices.size), "price": prices.ravel()})
    return spark.createDataFrame(table).select(
        "id",
        floor(col("id") / num_days).cast("string").alias("symbol"),
        (moment(at()) + interval_seconds(86400) * (col("id") % num_days)).alias(
            "tick_time"
        ),
        col("price").cast("decimal(20,8)").alias("price_usd"),
    )


def test_peer_search_scales_near_linearly(spark):
    accumulators = {
        num_symbols: spark.sparkContext.accumulator(0) for num_symbols in (2000, 8000)
    }
    for num_symbols, accumulator in accumulators.items():
        peers = find_correlated_peers(
            create_sector_ticks_df(spark, num_symbols), meter=accumulator
        )
        assert peers.where("symbol % 60 = peer % 60").count() >= 0.95 * 5 * num_symbols
    assert accumulators[8000].value <= 5 * accumulators[2000].value


def test_grouping_well_separated_sectors_prunes_most_pairs(spark):
    accumulator = spark.sparkContext.accumulator(0)
    groups = find_comovement_groups(
        create_sector_ticks_df(spark, 6000), meter=accumulator
    )
    assert set(collect_rows(groups, "group_size")) == {(100,)}
    assert accumulator.value < 0.1 * 6000**2


@with_clusters
def test_comovement_groups_match_brute_force_connected_components(spark, data_dir):
    exact_correlations = all_correlations(read_table_rows(data_dir, "price_ticks"))
    group_by_symbol = {}
    for root in sorted(exact_correlations):
        stack = [root]
        while stack:
            if (symbol := stack.pop()) not in group_by_symbol:
                group_by_symbol[symbol] = root
                stack += [
                    peer
                    for peer, value in exact_correlations[symbol].items()
                    if value >= 0.7
                ]
    sizes = Counter(group_by_symbol.values())
    expected = [
        (symbol, group, sizes[group]) for symbol, group in group_by_symbol.items()
    ]
    assert_same_rows(collect_rows(models.comovement_groups(spark, data_dir)), expected)


def test_identical_series_form_one_group(spark, tmp_path):
    closes = list(enumerate([5, 6, 4, 7, 7, 3]))
    ticks = [
        make_tick(n * 9 + d, at(d), p, f"S{n:03}")
        for n in range(400)
        for d, p in closes
    ]
    groups = models.comovement_groups(
        spark, write_dataset(tmp_path, {"price_ticks": ticks})
    )
    assert collect_rows(groups, "group_symbol", "group_size") == [("S000", 400)] * 400
