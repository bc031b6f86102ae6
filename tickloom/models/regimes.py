"""Detect calm and turbulent volatility regimes with a two-state hidden Markov model.

Each date's observation is the log ratio of its median absolute return to the symbol's baseline.
The median uses every return but is robust to outliers. The ratio makes symbols comparable, so one
model is trained on all of them by expectation maximization (Baum-Welch). Each iteration processes
the symbols in parallel and returns only 12 sufficient statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lag,
    least,
    lit,
    median,
    sort_array,
    sqrt,
    struct,
    when,
)

from tickloom.functions.clock import HOUR, MINUTE, seconds_between
from tickloom.models.training import load_json, save_json, sum_over_batches
from tickloom.operators.indicators import with_log_returns
from tickloom.operators.ordered import OrderedRows
from tickloom.operators.ticks import price_date
from tickloom.session import materialize

# Cap the baseline hourly return so that a persistently volatile symbol is not treated as calm.
_MAX_BASELINE_MOVE = 0.03

# Observations are clipped to this range. A date with no price movement gets the lower bound.
_OBSERVATION_RANGE = (-0.7, 2.0)

# Bounds on the state means: calm is at most the baseline, turbulent at least about 1.5 times it.
_LEAST_MEANS = (-np.inf, 0.4)
_GREATEST_MEANS = (0.0, np.inf)

# An observation's weight grows with the date's return count and saturates at this value.
_FULL_WEIGHT_MOVES = 24

# The initial state distribution favors the calm regime.
_INITIAL_PROBABILITIES = (0.75, 0.25)

_DECIMAL_PLACES = 6


@dataclass(frozen=True)
class RegimeModel:
    """Emission means and self-transition probabilities (calm first), with a shared variance."""

    means: tuple[float, float] = (-0.2, 0.6)
    stays: tuple[float, float] = (0.93, 0.8)
    variance: float = 1.2

    @property
    def transitions(self) -> np.ndarray:
        calm, turbulent = self.stays
        return np.array([[calm, 1 - calm], [1 - turbulent, turbulent]])

    def save(self, spark: SparkSession, folder: str) -> None:
        save_json(spark, folder, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RegimeModel:
        params = load_json(spark, folder)
        return cls(tuple(params["means"]), tuple(params["stays"]), params["variance"])


def compute_daily_activity(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's daily return count and median absolute return as sorted ``dates``.

    Every date with ticks is included. Returns are scaled to one hour, since longer gaps between
    ticks allow larger price changes.
    """
    day_keys = ["symbol", "price_date"]
    elapsed_hours = (
        greatest(seconds_between("previous_time", "tick_time"), lit(MINUTE)) / HOUR
    )
    scaled_return = (F.abs("log_return") / sqrt(elapsed_hours)).alias("size")
    returns = materialize(
        with_log_returns(ticks).select("id", "symbol", price_date(), scaled_return)
    )
    medians = (
        OrderedRows.of(returns, day_keys, ["size", "id"]).with_median("median").frame()
    )
    daily_stats = medians.groupBy(*day_keys).agg(
        count("*").alias("moves"), F.max("median").alias("size")
    )
    dates = (
        ticks.select("symbol", price_date())
        .distinct()
        .join(daily_stats, day_keys, "left")
        .fillna(0)
    )
    daily_record = struct("price_date", "moves", "size")
    baseline = median(when(col("size") > 0, col("size")))
    return dates.groupBy("symbol").agg(
        sort_array(collect_list(daily_record)).alias("dates"),
        least(baseline, lit(_MAX_BASELINE_MOVE)).alias("usual"),
    )


def _build_observations(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded observations, weights and a validity mask, each with one row per symbol."""
    lengths = batch["dates"].value_lengths().to_numpy()
    _, counts, medians = (
        v.to_numpy(zero_copy_only=False) for v in batch["dates"].flatten().flatten()
    )
    valid_mask = np.arange(lengths.max()) < lengths[:, None]
    values, weights = np.zeros((2, *valid_mask.shape))
    ratios = medians / np.repeat(batch["usual"], lengths)
    values[valid_mask] = np.log(ratios.clip(*np.exp(_OBSERVATION_RANGE)))
    weights[valid_mask] = counts * _FULL_WEIGHT_MOVES / (counts + _FULL_WEIGHT_MOVES)
    return values, weights, valid_mask


def _forward_backward(
    model: RegimeModel, values: np.ndarray, weights: np.ndarray, valid_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each date's posterior state probabilities and the expected transition counts."""
    neg_log_likelihood = (
        weights[..., None]
        * (values[..., None] - model.means) ** 2
        / (2 * model.variance)
    )
    emissions = np.exp(
        np.maximum(
            neg_log_likelihood.min(axis=2, keepdims=True) - neg_log_likelihood, -30
        )
    )
    transitions = model.transitions

    def normalize(probabilities: np.ndarray) -> np.ndarray:
        return probabilities / probabilities.sum(axis=-1, keepdims=True)

    forward = np.empty_like(emissions)
    backward = np.ones_like(emissions)
    prior = np.array(_INITIAL_PROBABILITIES)
    for day in range(values.shape[1]):
        forward[:, day] = normalize(prior * emissions[:, day])
        prior = forward[:, day] @ transitions
    for day in range(values.shape[1] - 1, 0, -1):
        backward[:, day - 1] = normalize(
            (emissions[:, day] * backward[:, day]) @ transitions.T
        )
    pair_posteriors = (
        forward[:, :-1, :, None] * transitions * (emissions * backward)[:, 1:, None, :]
    )
    pair_posteriors /= pair_posteriors.sum(axis=(2, 3), keepdims=True)
    return normalize(forward * backward), pair_posteriors[valid_mask[:, 1:]].sum(axis=0)


def _run_em_step(model: RegimeModel, activity: DataFrame) -> RegimeModel:
    def compute_stats(batch: pa.RecordBatch) -> np.ndarray:
        values, weights, valid_mask = _build_observations(batch)
        posteriors, transition_counts = _forward_backward(
            model, values, weights, valid_mask
        )
        terms = (weights > 0, weights, weights * values, weights * values**2)
        return np.vstack(
            [
                *(np.einsum("sd,sdk->k", term, posteriors) for term in terms),
                transition_counts,
            ]
        )

    stats = sum_over_batches(activity, compute_stats, (6, 2))
    # One pseudo-observation per state at the initial values avoids degenerate fits on short series.
    (date_counts, total_weight, weighted_sum, sum_squares), prior = (
        stats[:4],
        RegimeModel(),
    )
    means = np.clip(
        (weighted_sum + prior.means) / (total_weight + 1), _LEAST_MEANS, _GREATEST_MEANS
    )
    transition_counts = stats[4:] + prior.transitions
    squared_error = (
        sum_squares - 2 * means * weighted_sum + means**2 * total_weight
    ).sum()
    self_transitions = transition_counts.diagonal() / transition_counts.sum(axis=1)
    return RegimeModel(
        means=tuple(means.round(_DECIMAL_PLACES).tolist()),
        stays=tuple(
            self_transitions.clip(0.001, 0.999).round(_DECIMAL_PLACES).tolist()
        ),
        variance=round(
            float((squared_error + prior.variance) / (date_counts.sum() + 1)),
            _DECIMAL_PLACES,
        ),
    )


def train_regimes(activity: DataFrame, tolerance: float = 0.01) -> RegimeModel:
    """Fit the model to materialized :func:`compute_daily_activity` output until convergence."""
    model = RegimeModel()
    while True:
        previous = model
        model = _run_em_step(model, activity)
        deltas = np.subtract(
            (*model.means, *model.stays), (*previous.means, *previous.stays)
        )
        if np.abs(deltas).max() < tolerance:
            return model


def predict_regime_periods(model: RegimeModel, activity: DataFrame) -> DataFrame:
    """Segment each symbol's history into alternating 'calm' and 'turbulent' periods.

    ``day_count`` counts a period's dates with ticks, ``hourly_move_percent`` is the mean of their
    median absolute returns, and ``confidence`` is the assigned regime's mean posterior probability.
    """

    def add_posteriors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, weights, valid_mask = _build_observations(batch)
            posteriors, _ = _forward_backward(model, values, weights, valid_mask)
            dates = pa.RecordBatch.from_struct_array(batch["dates"].flatten())
            symbols = batch["symbol"].take(np.nonzero(valid_mask)[0])
            turbulent_prob = pa.array(posteriors[valid_mask, 1])
            yield dates.append_column("symbol", symbols).append_column(
                "turbulence", turbulent_prob
            )

    daily_posteriors = activity.mapInArrow(
        add_posteriors,
        "price_date date, moves long, size double, symbol string, turbulence double",
    )
    probability = col("turbulence")
    regime = col("regime")
    by_date = Window.partitionBy("symbol").orderBy("price_date")
    return (
        daily_posteriors.withColumn(
            "regime", when(probability > 0.5, "turbulent").otherwise("calm")
        )
        .withColumn("is_turn", regime != lag(regime).over(by_date))
        .withColumn("period", count_if("is_turn").over(by_date))
        .groupBy("symbol", "period", "regime")
        .agg(
            F.min("price_date").alias("started_on"),
            F.max("price_date").alias("ended_on"),
            count("*").alias("day_count"),
            F.round(100 * avg("size"), _DECIMAL_PLACES).alias("hourly_move_percent"),
            F.round(avg(greatest(probability, 1 - probability)), _DECIMAL_PLACES).alias(
                "confidence"
            ),
        )
        .drop("period")
    )
