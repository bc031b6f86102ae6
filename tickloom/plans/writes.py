"""Idempotent table writes: insert-if-absent, upsert and group replacement.

Each reads only the partitions its input touches, and rewrites only those with stale rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from tickloom.functions.clock import HOUR, moment, time_bucket, wall_clock_now
from tickloom.operators.ordered import OrderedRows, sum_fold
from tickloom.operators.skew import get_chunk_size, lookup_join
from tickloom.session import materialize
from tickloom.sources.table import Table

# Hour bucket for rows with a null timestamp, so that they sort first.
_NULL_HOUR_SENTINEL = -(2**62)


def with_created_at(df: DataFrame) -> DataFrame:
    """Set ``created_at`` to the current time, as a literal so task retries are deterministic."""
    return df.withColumn("created_at", moment(wall_clock_now()))


def _hour_bucket(time_column: str) -> Column:
    return coalesce(time_bucket(time_column, HOUR), lit(_NULL_HOUR_SENTINEL))


def _number_rows_by_hour(
    df: DataFrame, order_by: Sequence[str], hourly_counts: Mapping[int, int]
) -> DataFrame:
    """Add ``_number``: the row number within the hour, offset by the row count of earlier hours."""
    hours, counts = zip(*sorted(hourly_counts.items()))
    offsets = pa.table({"_hour": hours, "_passed": [0, *accumulate(counts[:-1])]})
    df = df.withColumn("_hour", _hour_bucket(order_by[0]))
    ordered = OrderedRows.of(df, ["_hour"], order_by, sum(counts), max(counts))
    return (
        ordered.through(_number=sum_fold(lit(1)))
        .frame()
        .join(broadcast(df.sparkSession.createDataFrame(offsets)), "_hour", "left")
        .withColumn("_number", col("_number") + col("_passed"))
        .drop("_hour", "_passed")
    )


def _with_new_ids(
    df: DataFrame,
    row_count: int,
    last_id: int,
    order_by: Sequence[str],
    hourly_counts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Assign sequential ids after ``last_id``, sorted by ``order_by`` for deterministic retries.

    Large inputs need one pass to split into chunks and another to count them. If ``order_by``
    starts with a timestamp, ``hourly_counts`` avoids both passes, unless one hour is a hot key.
    """
    if hourly_counts and row_count >= 2 * get_chunk_size(df.sparkSession, row_count):
        numbered = _number_rows_by_hour(df, order_by, hourly_counts)
    else:
        ordered = OrderedRows.of(df, [], order_by, row_count)
        numbered = ordered.through(_number=sum_fold(lit(1))).frame()
    return with_created_at(
        numbered.withColumn("id", col("_number") + last_id).drop("_number")
    )


def _collect_batch_stats(
    table: Table, df: DataFrame, key: str, by_hour: bool
) -> tuple[dict[date, int], dict[int, int], Column]:
    """Return row counts by partition and optionally by hour, and a filter for stored duplicates.

    The filter covers the min/max range of the batch's keys, which tend to increase, and of its
    timestamps, which helps when keys are hashes. Either range lets the scan skip most stored data.
    The number of rows collected to the driver is bounded by the batch's time span.
    """
    range_columns = [name for name in (key, table.spec.time_column) if name]
    min_max_exprs = (
        agg_fn(name) for name in range_columns for agg_fn in (F.min, F.max)
    )
    group_columns = [
        table.partition(),
        *([_hour_bucket(table.spec.time_column)] if by_hour else []),
    ]
    stats = (
        df.groupBy(*group_columns)
        .agg(count("*").alias("count"), *min_max_exprs)
        .collect()
    )
    partition_counts = Counter()
    for row in stats:
        partition_counts[row[0]] += row["count"]
    hourly_counts = {row[1]: row["count"] for row in stats} if by_hour else {}
    in_range = lit(True)
    for index, name in enumerate(range_columns):
        offset = len(group_columns) + 1 + 2 * index
        bounds = [value for row in stats for value in row[offset : offset + 2]]
        if bounds and None not in bounds:
            to_literal = moment if isinstance(bounds[0], datetime) else lit
            in_bounds = col(name).between(
                to_literal(min(bounds)), to_literal(max(bounds))
            )
            in_range &= in_bounds if name == key else in_bounds | col(name).isNull()
    return partition_counts, hourly_counts, in_range


def insert_if_absent(
    table: Table,
    df: DataFrame,
    key: Sequence[str] | None = None,
    number_by: Sequence[str] | None = None,
) -> list[date]:
    """Append the rows whose ``key`` isn't in the table yet, and return the partitions written.

    ``df`` is read more than once and must be unique by ``key``, which defaults to the table's key.
    With ``number_by``, new rows get a ``created_at`` and ids in that order, above all existing ids.
    If that order starts with the table's time column and all rows are new, the write records
    ``row_count`` and ``most_per_hour`` in its metadata.
    """
    key = list(key or table.spec.key)
    by_hour = bool(number_by) and number_by[0] == table.spec.time_column
    partition_counts, hourly_counts, in_range = _collect_batch_stats(
        table, df, key[0], by_hour
    )
    existing_keys = table.read(partition_counts).where(in_range).select(*key)
    if table.holds_any(partition_counts) and not existing_keys.isEmpty():
        matched_keys = materialize(
            lookup_join(existing_keys, df.select(*key), key, "left_semi")
        )
        if not matched_keys.isEmpty():
            df = materialize(df.join(matched_keys, key, "left_anti"))
            partition_counts = table.partitions_of(df)
            hourly_counts = {}
    row_count = sum(partition_counts.values())
    if row_count and number_by:
        last_id = table.last_id()
        df = _with_new_ids(df, row_count, last_id, number_by, hourly_counts)
        metadata = (
            {"row_count": row_count, "most_per_hour": max(hourly_counts.values())}
            if hourly_counts
            else None
        )
        table.append(df, row_count, last_id + row_count, metadata)
    elif row_count:
        table.append(df, row_count)
    return list(partition_counts)


def insert_with_new_ids(
    table: Table, df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Run :func:`insert_if_absent` with new ids in the given order; return new rows as stored."""
    last_id = table.last_id()
    return table.read(insert_if_absent(table, df, key, order_by)).where(
        col("id") > last_id
    )


def upsert(
    table: Table,
    df: DataFrame,
    partitions: Collection[date] | None = None,
    compare: Sequence[str] | None = None,
) -> DataFrame:
    """Insert or update by the table's key, and return the changed rows with their ``outcome``.

    If any ``compare`` column differs (by default, any non-key column of ``df``), the columns of
    ``df`` overwrite the stored values, even with null. Other columns are preserved, including
    ``id`` and ``created_at``, which are generated for new rows. Pass the ``partitions`` that
    ``df`` touches to avoid a full table scan.
    """
    spec = table.spec
    key = list(spec.key)
    compare = compare or [name for name in df.columns if name not in key]
    existing = table.read(partitions)
    old_row = col("_old")
    preserved_columns = (
        when(old_row.isNull(), spec.defaults.get(name))
        .otherwise(old_row[name])
        .alias(name)
        for name in existing.columns
        if name not in df.columns
    )
    is_unchanged = struct(*compare).eqNullSafe(
        struct(*(old_row[name].alias(name) for name in compare))
    )
    outcome = when(old_row.isNull(), "inserted").otherwise("updated").alias("outcome")
    changes = materialize(
        df.join(existing.select(*key, struct("*").alias("_old")), key, "left")
        .where(old_row.isNull() | ~is_unchanged)
        .select(*df.columns, *preserved_columns, outcome)
    )

    is_new = col("outcome") == "inserted"
    by_partition = changes.groupBy(table.partition())
    change_counts = by_partition.agg(count_if(is_new), count_if(~is_new)).collect()
    if change_counts:
        last_id = table.last_id()
        insert_count = sum(inserts for _, inserts, _ in change_counts)
        stale_partitions = [
            partition for partition, _, updates in change_counts if updates
        ]
        output_dfs = []
        if stale_partitions:
            output_dfs.append(
                table.read(stale_partitions).join(changes, key, "left_anti")
            )
            output_dfs.append(changes.where(~is_new))
        if insert_count:
            output_dfs.append(
                _with_new_ids(changes.where(is_new), insert_count, last_id, key)
            )
        merged = reduce(
            DataFrame.unionByName,
            (output_df.drop("outcome") for output_df in output_dfs),
        )
        if stale_partitions:
            table.replace(merged, stale_partitions, last_id + insert_count)
        else:
            table.append(merged, insert_count, last_id + insert_count)
    return changes


def replace_groups(
    table: Table, df: DataFrame, group_keys: DataFrame, partitions: Collection[date]
) -> None:
    """Replace all rows matching ``group_keys`` with ``df``. The groups must lie in ``partitions``.

    ``group_keys`` is a materialized DataFrame of distinct values for a subset of the table's
    columns. A group with no rows in ``df`` is deleted.
    """
    stale_partitions: Collection[date] = ()
    if table.holds_any(partitions):
        matched_rows = lookup_join(
            table.read(partitions), group_keys, group_keys.columns, "left_semi"
        )
        stale_partitions = table.partitions_of(matched_rows)
    if stale_partitions:
        unmatched_rows = lookup_join(
            table.read(stale_partitions), group_keys, group_keys.columns, "left_anti"
        )
        df = unmatched_rows.unionByName(df.select(*unmatched_rows.columns))
    table.replace(df, stale_partitions)
