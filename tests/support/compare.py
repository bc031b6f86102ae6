"""Helpers for collecting and comparing results."""

from __future__ import annotations

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb

from tickloom.schemas import DATASET_TABLES


def collect_rows(df, *columns):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_records(df):
    return df.toArrow().to_pylist()


@contextmanager
def _sql_result(data_dir, sql):
    with duckdb.connect() as connection:
        for name in DATASET_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        yield connection.sql(sql)


def run_sql(data_dir, sql):
    """Run a DuckDB query against a dataset and return its column names and rows."""
    with _sql_result(data_dir, sql) as result:
        return list(result.columns), result.fetchall()


def sql_types(data_dir, sql):
    """Return the query's column types as Spark type names. DuckDB sums integers into HUGEINT."""
    spark_types = dict(
        VARCHAR="string", INTEGER="int", HUGEINT="bigint", TIMESTAMP="timestamp_ntz"
    )
    with _sql_result(data_dir, sql) as result:
        return [
            spark_types.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]


def _sort_rows(rows):
    def sort_key(row):
        values = [(value is None, value) for value in row]
        return [
            v for index, v in enumerate(values) if index not in float_indices
        ], values

    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }
    return sorted(rows, key=sort_key)


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert rows match in any order: doubles to 1e-9 relative tolerance, other values exactly."""
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def read_text_lines(folder):
    """Read all lines from a directory of text files, in filename order."""
    files = sorted(path for path in Path(folder).iterdir() if path.name[0] not in "._")
    return "".join(path.read_text(encoding="utf-8") for path in files).split("\n")[:-1]


def list_data_files(folder):
    """Return the set of a table's Parquet files.

    Writes never reuse filenames, so equal sets mean the table is unchanged.
    """
    return set(Path(folder).rglob("part-*.parquet"))
