"""Strict parsing of raw text into typed values. Invalid input returns null and never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from tickloom.functions.decimals import CHANGE_TYPE, PRICE_TYPE

# Full-match patterns for prices, optional numeric fields and timestamps.
PRICE_PATTERN = r"\A[0-9]+(\.[0-9]*)?\z"
NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

_ROUNDS_TO_ZERO = 1e-9

# Fast path for optional numeric fields: common formats that cannot overflow and need only one cast.
_PLAIN_CHANGE_PATTERN = r"\A-?[0-9]{1,6}\.[0-9]{1,4}\z"
_PLAIN_AMOUNT_PATTERN = r"\A-?[0-9]{1,18}\z"


def parse_price(text: Column) -> Column:
    """Parse an unsigned decimal with no exponent, rounding half up to 8 decimal places."""
    return when(text.rlike(PRICE_PATTERN), text.try_cast(PRICE_TYPE))


def price_error_reason(text: Column, malformed: str = "malformed") -> Column:
    """Return the parse error for non-null ``text``: ``malformed``, 'overflow', or null if valid."""
    return when(~text.rlike(PRICE_PATTERN), malformed).when(
        text.isNotNull() & text.try_cast(PRICE_TYPE).isNull(), "overflow"
    )


def _parse_number(text: Column, decimal_type: str) -> Column:
    # Detect near-zero values as doubles so the decimal cast never sees inputs like 1e-999999999.
    is_zero = F.abs(text.try_cast("double")) < _ROUNDS_TO_ZERO
    value = when(is_zero, lit(0).cast(decimal_type)).otherwise(
        text.try_cast(decimal_type)
    )
    return when(text.rlike(NUMBER_PATTERN), value)


def parse_change(text: Column) -> Column:
    """Parse any decimal number, rounding half away from zero to 4 decimal places."""
    fast_path = when(text.rlike(_PLAIN_CHANGE_PATTERN), text.try_cast(CHANGE_TYPE))
    return fast_path.otherwise(_parse_number(text, CHANGE_TYPE))


def parse_amount(text: Column) -> Column:
    """Parse any decimal number as a BIGINT, rounding half away from zero."""
    fast_path = when(text.rlike(_PLAIN_AMOUNT_PATTERN), text.try_cast("long"))
    return fast_path.otherwise(_parse_number(text, "decimal(19,0)").try_cast("long"))


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``YYYY-MM-DD HH:MM:SS``."""
    return when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))
