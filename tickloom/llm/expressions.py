"""Array expressions not built into Spark, all subquadratic in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    concat,
    get,
    greatest,
    lit,
    log2,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even with repeated or nested references."""
    return transform(array(value), lambda bound: body(bound))[0]


def _powers_of_two(values: Column) -> Column:
    """Return the powers of two (1, 2, 4, ...) up to roughly the array length."""
    exponents = sequence(lit(0), log2(size(values) + 1).cast("int"))
    return transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative longs with a Hillis-Steele scan."""

    def scan_step(acc: Column, stride: Column) -> Column:
        shifted = concat(array_repeat(lit(0).cast("long"), stride), acc)
        return zip_with(acc, F.slice(shifted, 1, size(acc)), combine)

    return let(
        values.cast("array<long>"), lambda v: aggregate(_powers_of_two(v), v, scan_step)
    )


def count_at_most(sorted_values: Column, limit: Column) -> Column:
    """Count the elements of an ascending array that are at most ``limit``, using binary search."""

    def search_step(count: Column, step: Column) -> Column:
        return when(
            get(sorted_values, count + step - 1) <= limit, count + step
        ).otherwise(count)

    return aggregate(reverse(_powers_of_two(sorted_values)), lit(0), search_step)


def covered_length(spans: Column) -> Column:
    """Return the length of the union of ``spans``, an array of ``start``/``end`` structs."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        added_length = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["total"] + added_length).alias("total"), max_end.alias("reach")
        )

    zero = lit(0).cast("long")
    initial = struct(zero.alias("total"), zero.alias("reach"))
    return aggregate(sort_array(spans), initial, merge_span)["total"]
