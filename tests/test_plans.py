"""Tests for the physical plan properties needed to scale to large inputs."""

from __future__ import annotations

import re

import pytest

from tests.support.sessions import measured_work, session_with
from tickloom.operators import bars, indicators, quotes, reports, resampling, ticks
from tickloom.operators.skew import CHUNK_ROWS_SETTING
from tickloom.queries.common import AS_OF
from tickloom.session import materialize
from tickloom.sources.datasets import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_report_pushes_down_cutoff_and_prunes_columns(spark, small_dir, plan_of):
    plan = plan_of(
        reports.daily_high_low(read_table(spark, small_dir, "price_ticks"), AS_OF)
    )
    assert "GreaterThanOrEqual(tick_time,2023-12-21T12:00)" in plan
    assert (
        "struct<symbol:string,tick_time:timestamp_ntz,price_usd:decimal(20,8)>" in plan
    )


def test_single_day_bars_use_range_pushdown_and_partial_aggregation(
    spark, small_dir, plan_of
):
    day_df = ticks.filter_by_date(
        read_table(spark, small_dir, "price_ticks"), AS_OF.date()
    )
    plan = plan_of(bars.daily_bars(day_df))
    assert "LessThan(tick_time,2024-03-15T00:00)" in plan
    assert "partial_min" in plan and count_shuffles(plan) == 1


def test_parse_pages_uses_no_shuffle_or_python_udf(spark, small_dir, plan_of):
    plan = plan_of(quotes.parse_pages(read_table(spark, small_dir, "page_snapshots")))
    assert count_shuffles(plan) == 0 and "Python" not in plan
    assert plan.count("regexp_extract") == 5


@pytest.mark.parametrize("keys", [("symbol",), ()], ids=["keyed", "single"])
@pytest.mark.parametrize(
    "operator",
    [ticks.with_changes, resampling.fill_change_24h, indicators.rolling_24h_stats],
)
def test_hot_series_are_shuffled_once_by_chunk(
    spark, small_dir, plan_of, operator, keys
):
    session = session_with(spark, {CHUNK_ROWS_SETTING: "12"})
    plan = plan_of(operator(read_table(session, small_dir, "price_ticks"), keys=keys))
    assert count_shuffles(plan) == 1 and re.search(r"hashpartitioning\(.*_chunk", plan)
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


def test_last_ticks_of_day_distributes_tied_timestamps_across_tasks(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.minPartitionNum": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    tied_df = session_with(spark, conf).range(40_000, numPartitions=16)
    tied_df = tied_df.selectExpr(
        "id", "string(id < 0) symbol", "timestamp_ntz '2024-03-09' tick_time"
    )
    tied_df = materialize(tied_df)
    with measured_work(spark) as metrics:
        assert ticks.last_ticks_of_day(tied_df).toArrow().num_rows == 40_000
    assert 0 < metrics.most_shuffled <= 20_000
