"""Numerically stable standard deviations and correlations for large, nearly equal values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    greatest,
    lit,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tickloom.operators.skew import lookup_join
from tickloom.session import materialize


def has_multiple_values(col_name: str) -> Column:
    """Check whether a group has at least two distinct values, using exact comparison."""
    return F.min(col_name) < F.max(col_name)


def population_stddev(col_name: str) -> Column:
    """Return a group's population standard deviation, or exactly 0 if all values are equal."""
    return when(has_multiple_values(col_name), stddev_pop(col_name)).otherwise(0.0)


def pearson_correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation, or null unless both columns vary.

    The columns must be null on the same rows.
    """
    correlation = try_divide(
        covar_pop(x_col, y_col), stddev_pop(x_col) * stddev_pop(y_col)
    )
    clamped = when(F.abs(correlation) > 1, signum(correlation)).otherwise(correlation)
    return when(has_multiple_values(x_col) & has_multiple_values(y_col), clamped)


def aggregate_dispersion(
    rows: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    dispersion_agg: Column,
    *other_aggs: Column,
    shared_digits: int,
) -> DataFrame:
    """Group by ``keys`` and compute ``dispersion_agg`` along with ``other_aggs``.

    ``dispersion_agg`` must be shift-invariant in ``value_cols``. Spark computes such statistics in
    doubles, which have 16 significant digits. The rare groups whose values agree in their first
    ``shared_digits`` digits are recomputed from exact offsets to the group minimum. If there are
    no such groups, the input is scanned only once.
    """

    def is_ill_conditioned(name: str) -> Column:
        min_value = F.min(name).cast("decimal(30,8)")
        max_value = F.max(name).cast("decimal(30,8)")
        return has_multiple_values(name) & (
            max_value - min_value < F.abs(min_value) * 10.0**-shared_digits
        )

    minimums = struct(
        *(F.min(name).cast("decimal(30,8)").alias(name) for name in value_cols)
    )
    needs_shift = greatest(lit(False), *map(is_ill_conditioned, value_cols))
    groups = materialize(
        rows.groupBy(*keys).agg(
            dispersion_agg, *other_aggs, when(needs_shift, minimums).alias("_least")
        )
    )
    unstable_groups = groups.where(col("_least").isNotNull())
    stable_groups = groups.where(col("_least").isNull()).drop("_least")
    if unstable_groups.isEmpty():
        return stable_groups
    unstable_groups = unstable_groups.drop(groups.columns[len(keys)])
    shifted = lookup_join(rows, unstable_groups, keys).withColumns(
        {name: col(name) - col("_least")[name] for name in value_cols}
    )
    return stable_groups.unionByName(
        shifted.groupBy(*unstable_groups.columns).agg(dispersion_agg).drop("_least")
    )
