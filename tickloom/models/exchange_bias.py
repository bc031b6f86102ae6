"""Estimate each exchange's systematic price bias jointly with the unknown true prices.

A quote's log price is modeled as the fixed effect of its *cell* (a symbol and clock hour) plus the
bias of its exchange. Given the biases, each cell's optimal effect is a mean, so all cell effects
can be eliminated from the least-squares equations, leaving one equation per exchange.

The system is solved by matrix-free conjugate gradient, with one pass over the cells per iteration.
The solver's vectors are columns of a DataFrame with one row per exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, exp, lit, log

from tickloom.functions.clock import HOUR, time_bucket
from tickloom.operators.exchanges import get_valid_quotes
from tickloom.operators.graph import connected_components
from tickloom.operators.skew import lookup_join
from tickloom.session import materialize, materialize_result, run_concurrently

_RELATIVE_RESIDUAL = 1e-11

_CELL_KEYS = ("symbol", "hour")


def _sum_residuals(quote_stats: DataFrame, value_col: str) -> DataFrame:
    """Return each exchange's quote count and count-weighted sum of deviations from cell means."""
    cell_window = Window.partitionBy(*_CELL_KEYS)
    count = col("quote_count")
    cell_mean = F.sum(count * col(value_col)).over(cell_window) / F.sum(count).over(
        cell_window
    )
    return (
        quote_stats.withColumn("excess", count * (col(value_col) - cell_mean))
        .groupBy("exchange_id")
        .agg(F.sum(count).alias("quote_count"), F.sum("excess").alias("excess"))
    )


def _solve_biases(quote_stats: DataFrame) -> DataFrame:
    """Find one least-squares solution, preconditioning by quote counts for faster convergence."""
    count = col("quote_count")
    excess = col("excess")
    residual = col("residual")
    direction = col("direction")
    initial_state = {"bias": lit(0.0), "residual": excess, "direction": excess / count}
    state = materialize(_sum_residuals(quote_stats, "mean_log")).withColumns(
        initial_state
    )
    error, total_quotes = (
        n or 0 for n in state.agg(F.sum(residual**2 / count), F.sum(count)).first()
    )
    tolerance = _RELATIVE_RESIDUAL**2 * max(error, total_quotes * 1e-4)
    while error > tolerance:
        with_direction = lookup_join(
            quote_stats, state.select("exchange_id", direction), ["exchange_id"]
        )
        matvec = _sum_residuals(with_direction, "direction").drop("quote_count")
        state = materialize(state.drop("excess").join(matvec, "exchange_id"))
        step_size = error / state.agg(F.sum(direction * excess)).first()[0]
        updates = {
            "bias": col("bias") + step_size * direction,
            "residual": residual - step_size * excess,
        }
        state = state.withColumns(updates)
        previous_error = error
        error = state.agg(F.sum(residual**2 / count)).first()[0]
        state = state.withColumn(
            "direction", residual / count + error / previous_error * direction
        )
    return state.select("exchange_id", "quote_count", "bias")


def _find_exchange_components(quote_stats: DataFrame) -> DataFrame:
    min_exchange_id = F.min("exchange_id").over(Window.partitionBy(*_CELL_KEYS))
    edges = (
        quote_stats.select(min_exchange_id, "exchange_id")
        .toDF("left", "right")
        .distinct()
    )
    return connected_components(edges).withColumnRenamed("node", "exchange_id")


def fit_exchange_bias(feed: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Return the quote count and bias (``price_factor``) of each exchange with valid quotes.

    Only relative biases between exchanges that share cells, directly or transitively, are
    identifiable. Factors are therefore normalized to multiply to 1 within each connected component,
    and an isolated exchange gets 1.
    """
    spark = feed.sparkSession

    def fit() -> DataFrame:
        quote_stats = materialize(
            get_valid_quotes(feed, exchanges)
            .groupBy(
                "symbol", time_bucket("tick_time", HOUR).alias("hour"), "exchange_id"
            )
            .agg(
                F.count("*").alias("quote_count"),
                avg(log("price_usd")).alias("mean_log"),
            )
        )
        jobs = [
            lambda: _solve_biases(quote_stats),
            lambda: _find_exchange_components(quote_stats),
        ]
        biases, components = run_concurrently(spark, jobs)
        with_components = biases.join(components, "exchange_id", "left")
        with_components = with_components.withColumn(
            "component", coalesce("component", "exchange_id")
        )
        component_means = with_components.groupBy("component").agg(
            avg("bias").alias("centre")
        )
        factor = exp(col("bias") - col("centre")).alias("price_factor")
        return with_components.join(component_means, "component").select(
            "exchange_id", "quote_count", factor
        )

    return materialize_result(spark, fit)
