"""Exact decimal arithmetic on prices.

Spark rounds a decimal quotient half away from zero at a scale derived from the operand types.
Rounding that quotient again can leave the last digit off by one, so operands are widened until
Spark's result scale equals the target scale and the value is rounded exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, lit, log, try_divide

PRICE_TYPE = "decimal(20,8)"
PRICE_SCALE = 8
PRECISE_PRICE_TYPE = "decimal(24,12)"
CHANGE_TYPE = "decimal(10,4)"


def _decimal_divide(total: Column, count: Column, scale: int) -> Column:
    return total.cast(f"decimal(38,{scale})") / count.cast("decimal(20,0)")


def mean_price(total: Column, count: Column) -> Column:
    """Return the mean price, ``total / count``, rounded to 8 decimal places."""
    return _decimal_divide(total, count, PRICE_SCALE).cast(PRICE_TYPE)


def precise_mean_price(total: Column, count: Column) -> Column:
    """Return the mean price, ``total / count``, rounded to 12 decimal places."""
    return _decimal_divide(total, count, 12).cast(PRECISE_PRICE_TYPE)


def mean_market_value(total: Column, count: Column, supply: int) -> Column:
    """Return the mean price times ``supply``, rounded only at the end to 12 decimal places.

    Whole dollars and the remainder are multiplied separately to avoid overflow in large groups.
    """
    remainder = total % count
    dollars = ((total - remainder) / count).cast("decimal(12,0)")
    fraction = _decimal_divide(remainder.cast("decimal(22,8)") * supply, count, 12)
    value = (dollars * supply).cast("decimal(33,12)") + fraction.cast("decimal(33,12)")
    return value.cast("decimal(33,12)")


def rounded_change(before: Column, after: Column) -> Column:
    """Return the dollar change rounded to 4 decimal places, or null on overflow."""
    return (after - before).try_cast(CHANGE_TYPE)


def rounded_percent(before: Column, after: Column) -> Column:
    """Return the percent change to 4 decimal places; null if ``before`` is zero or on overflow."""
    ratio_to_6_places = try_divide(
        (after - before).cast("decimal(38,8)"), before.cast(PRICE_TYPE)
    )
    return (ratio_to_6_places * 100).try_cast(CHANGE_TYPE)


def percent_change(before: Column, after: Column) -> Column:
    """Return the percent change as a double, or null if ``before`` is zero.

    The difference is computed exactly before it is cast to double.
    """
    return try_divide((after - before).cast("double") * 100, before.cast("double"))


def exact_ratio(part: Column, whole: Column) -> Column:
    """Return an exact sort key for ``part / whole``, given prices with ``0 < part <= whole``.

    The key holds the ratio's first 48 decimal places, computed by long division. Any two distinct
    ratios differ within the first 40.
    """
    scale_factor = lit(10**PRICE_SCALE)
    remainder = (part * scale_factor).cast("decimal(20,0)")
    divisor = (whole * scale_factor).cast("decimal(20,0)")
    digit_groups = []
    for _ in range(3):
        dividend = remainder * lit(10**16).cast("decimal(17,0)")
        digit_groups.append(call_function("div", dividend, divisor))
        remainder = dividend % divisor
    return array(*digit_groups)


def log_return(before: Column, after: Column) -> Column:
    """Compute the log return, ``ln(after / before)``, for two positive prices."""
    return log(try_divide(after.cast("double"), before.cast("double")))
