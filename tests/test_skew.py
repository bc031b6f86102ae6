"""Skew-handling operators match their standard equivalents and distribute the load."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, last, lit, when

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.data import frame
from tests.support.sessions import session_with
from tickloom.operators.graph import connected_components
from tickloom.operators.ordered import (
    CHUNK,
    OrderedRows,
    max_fold,
    min_fold,
    nearest_fold,
    sum_fold,
)
from tickloom.operators.skew import (
    CHUNK_ROWS_SETTING,
    MAX_CHUNKS,
    get_chunk_size,
    lookup_join,
)

COLUMNS = {"id": "bigint", "key": "string", "time": "int", "value": "int"}


def skewed_rows():
    rng = random.Random(3)
    keys = ["hot"] * 8 + ["warm"] * 3 + [None]
    return [
        (
            n,
            rng.choice([*keys, f"k{n}"]),
            rng.choice([None, 5, 5, n]),
            rng.choice([None, n % 17]),
        )
        for n in range(600)
    ]


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "single"])
def test_chunked_folds_match_window_functions(crowded, keys):
    df = frame(crowded, COLUMNS, skewed_rows())
    value = col("value")
    ordered = OrderedRows.of(df, keys, ["time", "id"])
    assert ordered.has_hot_groups
    actual = (
        ordered.before(previous=nearest_fold(value), sum_before=sum_fold(value))
        .through(least=min_fold(value))
        .after(following=nearest_fold(value), greatest=max_fold(value))
        .overall(whole=sum_fold(value))
    )
    window = Window.partitionBy(*keys).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = df.select(
        "*",
        last(value, ignorenulls=True).over(preceding_window),
        F.sum(value).over(preceding_window),
        F.min(value).over(window),
        first(value, ignorenulls=True).over(following_window),
        F.max(value).over(following_window),
        F.sum(value).over(Window.partitionBy(*keys)),
    )
    assert_same_rows(collect_rows(actual.frame()), collect_rows(expected_df))


def test_medians_are_exact(either_session):
    rows = skewed_rows()
    ordered = OrderedRows.of(
        frame(either_session, COLUMNS, rows), ["key"], ["value", "id"]
    )
    for key, median in set(
        collect_rows(ordered.with_median("median").frame(), "key", "median")
    ):
        values = [value for _, k, _, value in rows if k == key and value is not None]
        assert median == (statistics.median(values) if values else None)


def test_hot_key_with_single_timestamp_is_chunked_by_default(spark):
    is_hot = col("id") < 100_000
    df = spark.range(300_000).withColumns(
        {"key": when(is_hot, -1).otherwise(col("id") % 100), "time": lit(0)}
    )
    ordered = OrderedRows.of(df, ["key"], ["time", "id"])
    chunk_sizes = collect_rows(ordered.rows.groupBy("key", CHUNK).count())
    assert max(count for _, _, count in chunk_sizes) < 40_000
    assert all(chunk == 0 for key, chunk, _ in chunk_sizes if key != -1)


def test_order_is_preserved_across_many_chunks(spark):
    df = session_with(spark, {CHUNK_ROWS_SETTING: "1"}).range(40_000)
    numbered_df = OrderedRows.of(df, [], ["id"]).through(number=sum_fold(lit(1))).rows
    assert numbered_df.where(f"number != id + 1 OR {CHUNK} != id").isEmpty()


def test_chunk_count_is_bounded(crowded):
    assert 10**13 / get_chunk_size(crowded, 10**13) <= MAX_CHUNKS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(either_session, how):
    df = frame(either_session, COLUMNS, skewed_rows())
    lookup_df = frame(
        either_session, {"key": "string", "label": "int"}, [("hot", 1), ("absent", 2)]
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(df.join(lookup_df, ["key"], how))
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = [(n, n + 1) for n in range(25)]
    star = [(100, n) for n in range(101, 115)]
    self_loops, pair = [(7, 7), (99, 99)], [(61, 60)]
    edges_df = frame(
        spark, {"left": "int", "right": "int"}, chain + star + self_loops + pair
    )
    components = {}
    for node, component in collect_rows(connected_components(edges_df)):
        components.setdefault(component, []).append(node)
    expected = [list(range(26)), [60, 61], list(range(100, 115))]
    assert sorted(map(sorted, components.values())) == expected
