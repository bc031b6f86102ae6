"""Model tests using held-out dates, synthetic data with known structure and reference solutions."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.support.compare import assert_same_rows, collect_records, collect_rows
from tests.support.data import (
    at,
    frame,
    make_hourly_ticks,
    group_ticks_by_symbol,
    read_table_rows,
    make_tick,
    create_ticks_df,
    write_dataset,
)
from tests.support.sessions import (
    SMALL_CHUNK_NO_BROADCAST_CONF,
    run_cases_concurrently,
    session_with,
)
from tickloom.models import direction, failures, hourly_patterns, regimes, volatility
from tickloom.models.exchange_bias import fit_exchange_bias
from tickloom.models.linear import LinearModel
from tickloom.models.training import load_json
from tickloom.queries import models
from tickloom.session import materialize
from tickloom.sources.datasets import read_table

# Maps each ML query to its prediction column and that column's upper bound.
PREDICTIONS = {
    models.volatility_forecast: ("forecast", 100),
    models.next_day_direction: ("probability", 1),
    models.run_failure_model: ("risk", 1),
    models.hourly_pattern_clusters: ("distance", math.sqrt(2)),
    models.volatility_regimes: ("confidence", 1),
}


def as_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def odd_results(request, spark, awkward_dir, empty_dir):
    def run_query(query):
        small_chunk_session = session_with(spark, SMALL_CHUNK_NO_BROADCAST_CONF)
        runs = (
            (spark, awkward_dir),
            (small_chunk_session, awkward_dir),
            (spark, empty_dir),
        )
        return [collect_records(query(session, data_dir)) for session, data_dir in runs]

    return run_cases_concurrently(request, run_query)


@pytest.mark.parametrize("case", PREDICTIONS, ids=lambda query: query.__name__)
def test_predictions_on_edge_case_data_are_in_range_and_deterministic(
    odd_results, case
):
    default_result, small_chunk_result, empty_result = odd_results[case].result()
    column, upper_bound = PREDICTIONS[case]
    assert default_result and all(
        0 <= row[column] <= upper_bound for row in default_result
    )
    assert_same_rows(
        *(
            [tuple(row.values()) for row in rows]
            for rows in (default_result, small_chunk_result)
        )
    )
    assert empty_result == []


def test_volatility_forecast_outperforms_naive_baselines(spark, medium_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    result = models.volatility_forecast(spark, medium_dir, model_dir=model_dir)
    pdf = as_pandas(result)
    mae = (pdf.forecast - pdf.actual).abs().mean()
    assert len(pdf) >= 300
    assert mae < min((pdf.previous - pdf.actual).abs().mean(), pdf.actual.mean())
    assert pdf.forecast.rank().corr(pdf.actual.rank()) >= 0.3

    examples = volatility.volatility_examples(
        read_table(spark, medium_dir, "price_ticks")
    )
    rescored = volatility.forecast_volatility(
        LinearModel.load(spark, model_dir), examples
    )
    held_out = rescored.where("price_date >= '2024-03-01'").dropna()
    assert_same_rows(collect_rows(held_out), collect_rows(result))
    assert not rescored.where("price_date = '2024-03-15'").isEmpty()


def test_volatility_requires_consecutive_dates_with_at_least_two_prices(
    spark, medium_dir
):
    ticks = pd.read_parquet(f"{medium_dir}/price_ticks.parquet").query("price_usd > 0")
    prices = ticks.price_usd.astype(float).groupby(
        [ticks.symbol, ticks.tick_time.dt.date]
    )
    daily_volatility = (prices.std(ddof=0) / prices.mean())[
        prices.size() >= 2
    ].to_dict()
    expected = [
        (symbol, day, daily_volatility[prev_key], value)
        for (symbol, day), value in daily_volatility.items()
        if day >= date(2024, 3, 1)
        and (prev_key := (symbol, day - date.resolution)) in daily_volatility
    ]
    actual = models.volatility_forecast(spark, medium_dir).drop("forecast")
    assert_same_rows(collect_rows(actual), expected)


def test_direction_model_outperforms_constant_baseline_and_generalizes(
    spark, medium_dir
):
    result = models.next_day_direction(spark, medium_dir)
    pdf = as_pandas(result)
    brier_scores = ((pdf.probability - pdf.went_up) ** 2).groupby(pdf.data_split).mean()
    assert brier_scores["train"] < pdf.went_up[pdf.data_split == "train"].var(ddof=0)
    assert brier_scores["test"] <= 0.28

    series = group_ticks_by_symbol(
        row
        for row in read_table_rows(medium_dir, "price_ticks")
        if row["price_usd"] > 0
    )
    closes = {
        (s, row["tick_time"].date()): row["price_usd"]
        for s in series
        for row in series[s]
    }
    expected = [
        (
            symbol,
            day,
            "train" if day < date(2024, 3, 1) else "test",
            close > closes[prev_key],
        )
        for (symbol, day), close in closes.items()
        if (prev_key := (symbol, day - date.resolution)) in closes
    ]
    assert_same_rows(collect_rows(result.drop("probability")), expected)


@pytest.mark.parametrize(
    ("examples_of", "label"),
    [
        (volatility.volatility_examples, "actual"),
        (direction.direction_examples, "went_up"),
    ],
)
def test_price_features_do_not_leak_same_day_or_future_data(
    spark, medium_dir, examples_of, label
):
    ticks = read_table(spark, medium_dir, "price_ticks")
    with_future, without_future = (
        collect_rows(
            examples_of(input_ticks).where("price_date = '2024-03-05'").drop(label)
        )
        for input_ticks in (ticks, ticks.where("tick_time < '2024-03-05'"))
    )
    assert with_future
    assert_same_rows(with_future, without_future)


def test_unsuccessful_runs_get_higher_risk_scores(spark, medium_dir):
    pdf = as_pandas(models.run_failure_model(spark, medium_dir))
    failure_scores = pdf.risk[pdf.went_wrong].to_numpy()
    success_scores = pdf.risk[~pdf.went_wrong].to_numpy()
    assert (np.sign(failure_scores[:, None] - success_scores).mean() + 1) / 2 >= 0.7
    runs = read_table_rows(medium_dir, "collection_logs")
    assert sorted(zip(pdf.id, pdf.went_wrong)) == sorted(
        (run["id"], run["status"] != "SUCCESS")
        for run in runs
        if run["collection_time"] >= datetime(2024, 3, 1)
    )


def test_failure_features_exclude_current_run_and_same_second_retries(spark):
    def collect_features(later_status):
        runs = [
            (1, 7, at(), "FAILED"),
            *((n, 7, at(hours=1), later_status) for n in (0, 2)),
        ]
        examples = failures.build_failure_examples(
            frame(spark, "collection_logs", runs)
        )
        return collect_rows(examples.orderBy("id"), *failures.FEATURES)

    retried, first, retry = collect_features("SUCCESS")
    assert retried == retry != first
    assert collect_features("FAILED") == [retried, first, retry]


def test_profiles_are_assigned_to_nearest_saved_centroid(spark, medium_dir, tmp_path):
    profiles = {}
    positive_ticks = (
        row
        for row in read_table_rows(medium_dir, "price_ticks")
        if row["price_usd"] > 0
    )
    for symbol, rows in group_ticks_by_symbol(positive_ticks).items():
        returns_by_hour = [[] for _ in range(24)]
        for prev_row, row in zip(rows, rows[1:]):
            if (row["tick_time"] - prev_row["tick_time"]).total_seconds() <= 7200:
                abs_log_return = abs(math.log(row["price_usd"] / prev_row["price_usd"]))
                returns_by_hour[row["tick_time"].hour].append(abs_log_return)
        medians = np.array([np.median(returns or [0]) for returns in returns_by_hour])
        if medians.any():
            profiles[symbol] = medians / medians.sum()

    model_dir = str(tmp_path / "model")
    rows = collect_rows(models.hourly_pattern_clusters(spark, medium_dir, model_dir))
    assert sorted(symbol for symbol, _, _ in rows) == sorted(profiles)
    centroids = [
        np.mean([profiles[s] for s, n, _ in rows if n == k], axis=0) for k in range(4)
    ]
    assert np.allclose(
        list(load_json(spark, model_dir)["mean_profiles"].values()), centroids
    )
    for symbol, cluster, distance in rows:
        distances = np.linalg.norm(profiles[symbol] - centroids, axis=1)
        assert (
            distance
            == pytest.approx(distances[cluster])
            == pytest.approx(distances.min())
        )


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_distinct_profiles_get_separate_clusters_even_if_rare_or_nearly_equal(
    spark, kinds
):
    offsets = [0] * 300 + list(range(kinds))
    rows = [
        (str(n), [0.5 + k * 1e-12, 0.5 - k * 1e-12] + [0.0] * 22)
        for n, k in enumerate(offsets)
    ]
    profiles = spark.createDataFrame(rows, "symbol string, profile array<double>")
    clusters, centroids = hourly_patterns.cluster_profiles(profiles)
    assert len(centroids) == len(set(collect_rows(clusters, "cluster_no"))) == kinds


@pytest.mark.parametrize("count", [1, 3, 4])
def test_at_most_k_profiles_form_singleton_clusters(spark, count):
    rows = [(str(n), np.eye(24)[n].tolist()) for n in range(count)]
    profiles = spark.createDataFrame(rows, "symbol string, profile array<double>")
    clusters, _ = hourly_patterns.cluster_profiles(profiles)
    assert sorted(collect_rows(clusters, "cluster_no", "distance")) == [
        (n, 0) for n in range(count)
    ]


def test_injected_high_volatility_period_is_detected_at_any_price_level(spark):
    rng = np.random.default_rng(2)
    multipliers = np.repeat([1] * 20 + [4] * 10 + [1] * 20, 24)
    ticks = []
    for n, (base_price, base_volatility) in enumerate(
        [(0.01, 0.002), (5, 0.01), (90000, 0.0005)]
    ):
        prices = base_price * np.exp(
            np.cumsum(rng.normal(0, base_volatility * multipliers))
        )
        ticks += make_hourly_ticks(
            [f"{price:.8f}" for price in prices], f"S{n}", first_id=n * 10_000
        )
    activity = materialize(
        regimes.compute_daily_activity(create_ticks_df(spark, ticks))
    )
    periods = regimes.predict_regime_periods(regimes.train_regimes(activity), activity)
    expected_periods = [("calm", 0, 19), ("turbulent", 20, 29), ("calm", 30, 49)]
    assert_same_rows(
        collect_rows(periods, "symbol", "regime", "started_on", "ended_on"),
        [
            (f"S{n}", regime, at(a).date(), at(b).date())
            for n in range(3)
            for regime, a, b in expected_periods
        ],
    )


def test_regimes_classify_volatile_and_flat_series_and_cover_all_dates(spark, tmp_path):
    ticks = make_hourly_ticks([1, 2] * 120, "HOURLY") + make_hourly_ticks(
        [7] * 240, "FLAT", 1000
    )
    ticks += [
        make_tick(2000 + day, at(day), 10 ** (day % 2), "TENFOLD") for day in range(10)
    ]
    ticks += make_hourly_ticks(
        [5] * 241 + [1, 2] * 119, "WAKES", 3000
    ) + make_hourly_ticks([0] * 30, "ZERO", 4000)
    periods = models.volatility_regimes(
        spark, write_dataset(tmp_path, {"price_ticks": ticks})
    )
    assert sorted(
        collect_rows(periods, "symbol", "regime", "started_on", "day_count")
    ) == [
        ("FLAT", "calm", at().date(), 10),
        ("HOURLY", "turbulent", at().date(), 10),
        ("TENFOLD", "turbulent", at().date(), 10),
        ("WAKES", "calm", at().date(), 10),
        ("WAKES", "turbulent", at(10).date(), 10),
        ("ZERO", "calm", at().date(), 2),
    ]


def least_squares_biases(feed, exchanges):
    """Jointly fit symbol-hour price levels and exchange biases with dense least squares."""
    exchange_ids = {row["id"] for row in exchanges}
    valid_quotes = (
        q
        for q in feed
        if q["exchange_id"] in exchange_ids and q["tick_time"] and q["price_usd"]
    )
    quotes = pd.DataFrame(
        q for q in valid_quotes if q["price_usd"] > 0
    ).drop_duplicates("id")
    exchange_dummies = pd.get_dummies(quotes.exchange_id, dtype=float)
    symbol_hour_dummies = pd.get_dummies(
        quotes.tick_time.dt.strftime("%F %H ") + quotes.symbol, dtype=float
    )
    fit = np.linalg.lstsq(
        np.hstack([exchange_dummies, symbol_hour_dummies]),
        np.log(quotes.price_usd.astype(float)),
    )
    biases = fit[0][: exchange_dummies.shape[1]]
    quote_counts = exchange_dummies.to_numpy().T @ symbol_hour_dummies.to_numpy()
    same_component = np.linalg.matrix_power(
        quote_counts @ quote_counts.T > 0, len(biases)
    )
    factors = np.exp(biases - same_component @ biases / same_component.sum(axis=1))
    return list(
        zip(
            exchange_dummies.columns,
            exchange_dummies.sum().astype(int),
            factors.tolist(),
        )
    )


@pytest.mark.parametrize("dataset", ["small_dir", "awkward_dir"])
def test_exchange_biases_match_least_squares_solution(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    tables = read_table_rows(data_dir, "exchange_prices"), read_table_rows(
        data_dir, "exchanges"
    )
    fitted = models.exchange_bias_fit(spark, data_dir)
    assert_same_rows(collect_rows(fitted), least_squares_biases(*tables))


def test_exchange_biases_are_normalized_per_connected_component(spark):
    chain = [(1, "A", 10), (2, "A", 20), (2, "B", 3), (3, "B", 6), (3, "B", 6)]
    pair = [(4, "C", 1), (5, "C", 9)]
    isolated = [(6, "D", 5), (6, "D", 7)]
    quotes = [
        (n, e, s, at(), Decimal(p))
        for n, (e, s, p) in enumerate(chain + pair + isolated)
    ]
    exchanges = frame(spark, "exchanges", [(n, f"Desk {n}") for n in range(8)])
    fitted = fit_exchange_bias(frame(spark, "exchange_prices", quotes), exchanges)
    expected = [
        (1, 1, 0.5),
        (2, 2, 1.0),
        (3, 2, 2.0),
        (4, 1, 1 / 3),
        (5, 1, 3.0),
        (6, 2, 1.0),
    ]
    assert_same_rows(collect_rows(fitted), expected)


def test_exchange_bias_fit_returns_no_rows_for_empty_input(spark, empty_dir):
    assert models.exchange_bias_fit(spark, empty_dir).isEmpty()
