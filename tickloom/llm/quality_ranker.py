"""A quality classifier trained on pairwise preferences with the Bradley-Terry model (1952).

A document's *strength* is a weighted sum of its text features, and the probability that one
document is preferred to another is the sigmoid of their difference in strength. Strengths are only
identifiable up to a constant, so the decision threshold is a quantile of the corpus's strengths.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, explode, greatest, least, lit

from tickloom.llm.rows import bounded_sample
from tickloom.llm.texts import (
    LOWERCASE_TABLE,
    TokenizedTexts,
    get_utf8_buffer,
    with_text_fields,
)
from tickloom.operators.skew import lookup_join
from tickloom.session import materialize

# Maximum number of labelled documents or preference pairs used to fit a ranker.
MAX_TRAINING_ROWS = 50_000

# Strengths are quantized to this step and clipped to this bound to limit the histogram size.
_STEP, _MAX_STRENGTH = 2.0**-10, 64.0

_L2_PENALTY = 1e-3

# Byte classes whose frequencies are used as features. Other bytes, mostly letters, map to class 0.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,",
    "!?",
    "#*$%&",
    "|<>",
    "\"'()+-/:;=@[\\]^_`{}~",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)


def _ngram_repeat_ratios(words: TokenizedTexts) -> list[np.ndarray]:
    """Return the fraction of each text's word 1-, 2- and 4-grams that repeat an earlier one."""
    text_idx, counts = words.owner, words.counts
    remaining_words = words.bounds[1:][text_idx] - np.arange(len(text_idx))
    keys = (
        text_idx * len(text_idx) + words.values.dictionary_encode().indices.to_numpy()
    )
    ratios = []
    for n in (1, 2, 4):
        ngram_ids = (
            pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        # Ids are assigned in order of appearance, so a repeat never increases the running maximum.
        is_repeat = np.diff(np.maximum.accumulate(ngram_ids), prepend=-1) == 0
        repeats = np.bincount(
            text_idx[is_repeat & (remaining_words >= n)], minlength=len(counts)
        )
        ratios.append(repeats / np.maximum(counts - n + 1, 1))
        keys = ngram_ids * len(text_idx) + np.roll(ngram_ids, -n)
    return ratios


def _extract_features(texts: pa.Array) -> dict[str, pa.Array]:
    data, bounds = get_utf8_buffer(texts)
    sizes = np.diff(bounds)
    num_classes = len(_BYTE_CLASSES) + 1
    class_ids = np.frombuffer(data.translate(_BYTE_TO_CLASS), np.uint8)
    flat_idx = np.repeat(np.arange(len(texts)) * num_classes, sizes) + class_ids
    class_counts = np.bincount(flat_idx, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    words = TokenizedTexts.of(texts, LOWERCASE_TABLE)
    class_ratios = class_counts[:, 1:] / np.maximum(sizes, 1)[:, None]
    ratios = np.column_stack([class_ratios, *_ngram_repeat_ratios(words)])
    length_features = (
        np.log1p(words.counts),
        1 / np.sqrt(1 + words.counts),
        np.log1p(sizes / np.maximum(words.counts, 1)),
    )
    # Square roots let a linear model separate small ratios from zero as well as from large ones.
    matrix = np.column_stack([ratios, np.sqrt(ratios), *length_features]).astype(
        np.float32
    )
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * matrix.shape[1]
    return {"features": pa.ListArray.from_arrays(offsets, matrix.ravel())}


def with_features(docs: DataFrame) -> DataFrame:
    """Add character class, repetition and length ``features``, computed over each full text.

    Features depend only on the text, and a null text is treated as empty.
    """
    return with_text_fields(docs, _extract_features, "features array<float>")


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model. With no weights, all documents have the same strength."""

    weights: tuple[float, ...] = ()
    offset: float = 0.0

    def strength(self, features: Column) -> Column:
        terms = (features[index] * weight for index, weight in enumerate(self.weights))
        quantized = F.round(sum(terms, lit(self.offset)) / _STEP) * _STEP
        return greatest(least(quantized, lit(_MAX_STRENGTH)), lit(-_MAX_STRENGTH))


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    values = features.combine_chunks().flatten().to_numpy().astype(float)
    return values.reshape(len(features), len(values) // max(len(features), 1))


def _fit(winners: np.ndarray, losers: np.ndarray) -> Ranker:
    """Minimise the mean logistic loss of the feature differences using damped Newton steps."""
    if not len(winners):
        return Ranker()
    all_features = np.concatenate((winners, losers))
    scale = np.maximum(all_features.std(axis=0), 0.02)
    differences = (winners - losers) / scale

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + _L2_PENALTY / 2 * weights @ weights
        )

    weights, improvement = np.zeros(len(scale)), np.inf
    while improvement > 1e-12:
        error_prob = (1 - np.tanh(differences @ weights / 2)) / 2
        gradient = _L2_PENALTY * weights - error_prob @ differences / len(error_prob)
        hessian = (
            (differences.T * error_prob * (1 - error_prob))
            @ differences
            / len(error_prob)
        )
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(scale)), gradient)
        while (improvement := loss(weights) - loss(weights - step)) < 0:
            step /= 2
        weights -= step
    weights /= scale
    return Ranker(tuple(weights.tolist()), -float(all_features.mean(axis=0) @ weights))


def fit_to_preferences(
    doc_features: DataFrame, preferences: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> Ranker:
    """Fit a ranker on at most ``max_rows`` pairs of ``winner_id`` and ``loser_id``.

    Preferences may be duplicated, contradictory or heavily skewed towards one document. Pairs that
    reference an unknown document are ignored.
    """
    pairs = preferences.select("winner_id", "loser_id")
    ids = pairs.select(
        explode(array("winner_id", "loser_id")).alias("doc_id")
    ).distinct()
    referenced = lookup_join(
        doc_features.select("doc_id", "features"), materialize(ids), ["doc_id"]
    )
    referenced = materialize(
        referenced.groupBy("doc_id").agg(F.min("features").alias("features"))
    )
    for role in ("winner", "loser"):
        pairs = lookup_join(pairs, referenced.toDF(f"{role}_id", role), [f"{role}_id"])
    sample = bounded_sample(pairs, max_rows, "winner_id", "loser_id").toArrow()
    return _fit(
        _to_feature_matrix(sample["winner"]), _to_feature_matrix(sample["loser"])
    )


def fit_to_grades(
    graded_docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS, seed: int = 0
) -> Ranker:
    """Fit a ranker on at most ``max_rows`` rows of ``doc_id``, ``features`` and numeric ``grade``.

    Generates ``max_rows`` preference pairs, each ranking a document above a random one with a lower
    grade. Null grades are ignored. If all grades are equal, the ranker has no weights.
    """
    labelled = graded_docs.where(col("grade").isNotNull()).select(
        "doc_id", "features", "grade"
    )
    sample = (
        bounded_sample(labelled, max_rows, "doc_id", "features")
        .toArrow()
        .sort_by("grade")
    )
    features = _to_feature_matrix(sample["features"])
    grades = sample["grade"].to_numpy()
    num_lower = np.searchsorted(grades, grades)
    if not num_lower.any():
        return Ranker()
    winners = np.resize(np.flatnonzero(num_lower), max_rows)
    return _fit(
        features[winners],
        features[np.random.default_rng(seed).integers(num_lower[winners])],
    )


def estimate_low_quality_fraction(
    doc_features: DataFrame, graded_docs: DataFrame, ranker: Ranker
) -> float:
    """Estimate the fraction of all documents whose ``grade`` would be 0 rather than 1.

    The fraction in the graded sample is adjusted by the difference between the corpus's and the
    sample's rates of negative strength. This removes most of the error of a small or biased sample.
    """
    is_negative = (ranker.strength(col("features")) < 0).cast("double")
    (negative_rate,) = doc_features.agg(avg(is_negative)).first()
    (bias_correction,) = graded_docs.agg(avg(1 - col("grade") - is_negative)).first()
    return float(np.clip((negative_rate or 0) + (bias_correction or 0), 0, 1))


def strength_quantile(
    doc_features: DataFrame, ranker: Ranker, fraction: float
) -> float:
    """Return the strength below which ``fraction`` of documents fall, using the full histogram.

    The result is the midpoint between two observed strengths, so ties are never split.
    """
    strengths = doc_features.groupBy(
        ranker.strength(col("features")).alias("strength")
    ).count()
    histogram = strengths.toArrow().sort_by("strength")
    values = histogram["strength"].to_numpy()
    counts = histogram["count"].to_numpy()
    if not len(values):
        return 0.0
    thresholds = np.concatenate(
        ([values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1])
    )
    cumulative_counts = np.append(0, np.cumsum(counts))
    return float(
        thresholds[
            np.abs(cumulative_counts - fraction * cumulative_counts[-1]).argmin()
        ]
    )


def classify(doc_features: DataFrame, ranker: Ranker, reject_share: float) -> DataFrame:
    """Add ``strength``, ``score`` and ``predicted``, which is 0 for the bottom ``reject_share``.

    The score is the probability of being preferred to a document exactly at that quantile, so it
    is at least 0.5 where ``predicted`` is 1. ``doc_features`` is read twice; materialize it first.
    """
    threshold = strength_quantile(doc_features, ranker, reject_share)
    return (
        doc_features.withColumn("strength", ranker.strength(col("features")))
        .withColumn("score", 1 / (1 + exp(threshold - col("strength"))))
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )
