"""Task count scales with the input and task size stays bounded, even with few shuffle partitions."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sessions import measured_work, session_with
from tickloom.operators.bars import intraday_bars
from tickloom.operators.quality import price_outliers
from tickloom.operators.skew import CHUNK_ROWS_SETTING, TASK_ROWS_SETTING
from tickloom.streaming import bursts

NUM_TICKS = 24_000


def create_skewed_ticks_df(session, hot_ticks):
    """Create ticks for 100 symbols, including price outliers.

    The first ``hot_ticks`` rows share a symbol and timestamp to form a hot key.
    """
    return session.range(NUM_TICKS).selectExpr(
        "id",
        f"if(id < {hot_ticks}, 'HOT', string(id % 100)) symbol",
        f"timestamp_ntz '2024-03-09' + if(id < {hot_ticks}, 0, id) * interval 9 seconds tick_time",
        "cast(if(id % 97 = 0, 900, 100 + id % 7) AS decimal(20,8)) price_usd",
        "id volume_24h",
    )


@pytest.fixture(params=[0, NUM_TICKS // 3], ids=["even", "hot"])
def assert_tasks_are_bounded(request, spark):
    def check(operator):
        settings = {
            "spark.sql.shuffle.partitions": "1",
            TASK_ROWS_SETTING: "1500",
            CHUNK_ROWS_SETTING: "1000",
        }
        with measured_work(spark) as metrics:
            actual = collect_rows(
                operator(
                    create_skewed_ticks_df(session_with(spark, settings), request.param)
                )
            )
        assert actual and 0 < metrics.most_shuffled < NUM_TICKS // 3
        assert_same_rows(
            actual, collect_rows(operator(create_skewed_ticks_df(spark, request.param)))
        )

    return check


def test_price_outliers_have_bounded_task_size(assert_tasks_are_bounded):
    assert_tasks_are_bounded(price_outliers)


def test_partial_burst_sessions_have_bounded_task_size(assert_tasks_are_bounded):
    def build_partial_sessions(ticks_df):
        dated_df = ticks_df.selectExpr("*", "date(tick_time) price_date")
        return bursts._build_partial_sessions(dated_df, 10, lit(True))

    assert_tasks_are_bounded(build_partial_sessions)


def test_intraday_bars_have_bounded_task_size(assert_tasks_are_bounded):
    assert_tasks_are_bounded(intraday_bars)
