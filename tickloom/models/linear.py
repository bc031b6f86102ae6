"""Linear models fitted with Spark ML, saved as JSON and scored as plain column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from tickloom.models.training import load_json, save_json

# Partial sums merge in arbitrary order. Round off the floating-point noise for reproducibility.
_DECIMAL_PLACES = 6


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of feature columns, with the logistic function applied if ``is_logistic``."""

    intercept: float
    weights: dict[str, float]
    is_logistic: bool = False

    def predict(self) -> Column:
        terms = (col(name) * weight for name, weight in self.weights.items())
        score = sum(terms, lit(self.intercept))
        return 1 / (1 + exp(-score)) if self.is_logistic else score

    def save(self, spark: SparkSession, folder: str) -> None:
        save_json(spark, folder, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LinearModel:
        return cls(**load_json(spark, folder))


def fit_linear(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    penalty: float,
    logistic: bool = False,
) -> LinearModel:
    """Fit a ridge or logistic regression. A constant label yields an intercept-only model."""
    train_df = examples.select(*features, label.cast("double").alias("label"))
    count, min_label, max_label = train_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        label_value = min_label or 0.0
        smoothed_log_odds = math.log(
            (count * label_value + 1) / (count * (1 - label_value) + 1)
        )
        return LinearModel(smoothed_log_odds if logistic else label_value, {}, logistic)
    if logistic:
        estimator = LogisticRegression(regParam=penalty, tol=1e-5)
    else:
        estimator = LinearRegression(regParam=penalty, solver="normal")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(train_df))
    weights = (round(float(weight), _DECIMAL_PLACES) for weight in model.coefficients)
    return LinearModel(
        round(model.intercept, _DECIMAL_PLACES), dict(zip(features, weights)), logistic
    )
