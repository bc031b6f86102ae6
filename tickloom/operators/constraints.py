"""Pre-write validation of table constraints, which Parquet doesn't enforce.

The rules are 'not_null', 'enum', 'length', 'decimal' (for unparsed price strings),
'primary_key' and 'unique'. A null violates only 'not_null'.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    length,
    lit,
    struct,
    to_json,
    when,
)

from tickloom.functions.decimals import PRICE_TYPE
from tickloom.functions.parsing import price_error_reason
from tickloom.operators.skew import lookup_join
from tickloom.schemas import TableSpec
from tickloom.session import materialize


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of the target table."""


class _Check(NamedTuple):
    rule: str
    column: str
    is_broken: Column


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows without a ``reject_reason``."""
    return validated.where(col("reject_reason").isNull())


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows with a ``reject_reason``."""
    return validated.where(col("reject_reason").isNotNull())


def _build_row_checks(rows: DataFrame, spec: TableSpec) -> Iterator[_Check]:
    """Yield the row-level checks for the columns present in ``rows``."""
    for name, data_type in rows.dtypes:
        value = col(name)
        if name in spec.required:
            yield _Check("not_null", name, value.isNull())
        if name in spec.allowed:
            yield _Check("enum", name, ~value.isin(*spec.allowed[name]))
        if name in spec.max_length:
            yield _Check("length", name, length(value) > spec.max_length[name])
        if data_type == "string" and spec.columns.get(name) == PRICE_TYPE:
            yield _Check("decimal", name, price_error_reason(value).isNotNull())


def first_violation(rows: DataFrame, spec: TableSpec) -> Column:
    """Return the first row-level violation as ``rule:column``, or null if there is none."""
    return coalesce(
        *(
            when(check.is_broken, f"{check.rule}:{check.column}")
            for check in _build_row_checks(rows, spec)
        )
    )


def _violation_struct(rule: str, column: str, row_count: Column) -> Column:
    return struct(
        lit(rule).alias("rule"),
        lit(column).alias("column_name"),
        row_count.alias("row_count"),
    )


def find_violations(
    rows: DataFrame, spec: TableSpec, id_column: str = "id"
) -> DataFrame:
    """Report violations per ``id``, ``rule`` and ``column_name``, each with its ``row_count``."""
    row_id = col(id_column).alias("id")
    row_count = F.count("*")
    check_results = array(
        _violation_struct("primary_key", id_column, when(row_count > 1, row_count)),
        *(
            _violation_struct(check.rule, check.column, count_if(check.is_broken))
            for check in _build_row_checks(rows, spec)
        ),
    )
    violations = rows.groupBy(row_id).agg(check_results.alias("findings"))
    violations = violations.select("id", inline("findings")).where(col("row_count") > 0)
    key = list(spec.key)
    if key == ["id"]:
        return violations
    key_id_counts = rows.dropna(subset=key).groupBy(*key, row_id).count()
    duplicate_keys = materialize(
        key_id_counts.groupBy(*key).count().where("count > 1").select(*key)
    )
    key_violation = _violation_struct("unique", ",".join(key), col("count")).alias(
        "clash"
    )
    duplicates = lookup_join(key_id_counts, duplicate_keys, key, "left_semi").select(
        "id", key_violation
    )
    return violations.unionByName(duplicates.select("id", "clash.*"))


def require_complete_and_unique(rows: DataFrame, spec: TableSpec) -> None:
    """Raise :class:`ConstraintError` if a required value is null or an id or key is duplicated."""
    null_error = coalesce(
        *(when(col(name).isNull(), f"{name} is null") for name in spec.required)
    )
    violations = [rows.select(null_error.alias("problem")).dropna()]
    for key in sorted({("id",), spec.key}):
        duplicates = rows.groupBy(*key).count().where("count > 1")
        violations.append(
            duplicates.select(concat(to_json(struct(*key)), lit(" repeats")))
        )
    count, example = (
        reduce(DataFrame.union, violations).agg(F.count("*"), F.min("problem")).first()
    )
    if count:
        raise ConstraintError(
            f"{spec.name}: {count} broken constraints, such as: {example}"
        )
