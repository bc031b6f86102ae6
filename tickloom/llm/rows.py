"""Helpers for sampling rows and adding result columns while preserving the input columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

# Struct column that holds the input columns to avoid name collisions in joins.
ROW_COLUMN = "row"

_SAMPLE_RANGE = 2**62


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def _temp_column_name() -> str:
    return f"_fields_{uuid.uuid4().hex}"


def _flatten_struct(rows: DataFrame, struct_name: str) -> DataFrame:
    field_names = rows.schema[struct_name].dataType.names
    return rows.withColumns(
        {name: col(struct_name)[name] for name in field_names}
    ).drop(struct_name)


def with_struct_fields(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it once per row."""
    # Spark inlines a projected expression into every filter on it, but never a generator's output.
    temp_name = _temp_column_name()
    return _flatten_struct(
        rows.withColumn(temp_name, explode(array(struct_expr))), temp_name
    )


def with_computed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns in order, evaluated once per row; each may reference earlier ones."""
    for name, column in columns.items():
        rows = with_struct_fields(rows, struct(column.alias(name)))
    return rows


def pack_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack all columns into the ``ROW_COLUMN`` struct and add ``extra_columns`` alongside it."""
    aliased_columns = (column.alias(name) for name, column in extra_columns.items())
    return rows.select(struct("*").alias(ROW_COLUMN), *aliased_columns)


def unpack_rows(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the columns packed by :func:`pack_rows`, followed by ``result_columns``."""
    temp_name = _temp_column_name()
    return _flatten_struct(
        rows.select(f"{ROW_COLUMN}.*", struct(*result_columns).alias(temp_name)),
        temp_name,
    )


def bounded_sample(
    rows: DataFrame, max_rows: int, *key_columns: str | Column
) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest key hashes, regardless of partitioning."""
    key_hash = pmod(xxhash64(*key_columns), lit(_SAMPLE_RANGE))
    # Prefilter to keep the final top-k small regardless of the number of partitions.
    fraction = min(1.0, (2 * max_rows + 100) / max(rows.count(), 1))
    return (
        rows.where(key_hash < int(fraction * _SAMPLE_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )
