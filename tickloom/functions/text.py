"""Lossless text serialization of values for delimited files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    replace,
    rpad,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

NULL_TEXT = "NULL"

# Escape sequences for line and field delimiters, and for characters that text readers drop.
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\N{BYTE ORDER MARK}": r"\m"}
_BACKSLASH = "\\"


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _format_double(value: Column) -> Column:
    """Format a double using its shortest round-trip digits, without scientific notation."""
    text = value.cast("string")
    digits = regexp_replace(text, r"[-.]|0*E.*", "")
    point_position = substring_index(text, "E", -1).try_cast("int") + 1
    padded = concat(repeat(lit("0"), 1 - point_position), digits)
    integer_length = greatest(point_position, lit(1))
    padded = rpad(padded, greatest(length(padded), integer_length + 1), "0")
    sign = when(value < 0, "-").otherwise("")
    plain_decimal = concat(sign, overlay(padded, lit("."), integer_length + 1, 0))
    return when(text.contains("E"), plain_decimal).otherwise(text)


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a value as a string, avoiding scientific notation and preserving nulls."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return _format_double(value)
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return to_json(value)
    # Unlike cast, try_cast formats decimals without an exponent regardless of ANSI mode.
    return value.try_cast("string")


def escape_field(text: Column) -> Column:
    """Backslash-escape text as a single TSV field that is distinct from the NULL marker."""
    escaped = _replace(text, _BACKSLASH, _BACKSLASH * 2)
    for character, escape in _ESCAPES.items():
        escaped = _replace(escaped, character, escape)
    return when(text == NULL_TEXT, _BACKSLASH + NULL_TEXT).otherwise(escaped)


def unescape_field(field: Column) -> Column:
    """Unescape a TSV field; the inverse of :func:`escape_field`."""
    backslash_placeholder = _BACKSLASH + "/"
    text = _replace(field, _BACKSLASH * 2, backslash_placeholder)
    for character, escape in _ESCAPES.items():
        text = _replace(text, escape, character)
    text = _replace(text, backslash_placeholder, _BACKSLASH)
    return when(field == _BACKSLASH + NULL_TEXT, NULL_TEXT).otherwise(text)
