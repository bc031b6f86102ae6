"""Results are unchanged when shuffle output is lost, as happens on executor failure."""

from __future__ import annotations

from tests.support.compare import assert_same_rows
from tests.support.sessions import SMALL_CHUNK_NO_BROADCAST_CONF, session_with
from tickloom.operators.ticks import with_changes
from tickloom.session import materialize
from tickloom.sources.datasets import read_table


def drop_shuffle_output(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_chunk_boundaries_are_stable_when_input_is_recomputed(spark, small_dir):
    ticks = read_table(
        session_with(spark, SMALL_CHUNK_NO_BROADCAST_CONF), small_dir, "price_ticks"
    )
    changes = with_changes(ticks.repartition(7))
    expected = changes.collect()
    drop_shuffle_output(spark)
    assert_same_rows(changes.collect(), expected)


def test_materialized_dataframe_survives_shuffle_loss_and_cache_clear(spark):
    materialized = materialize(
        spark.range(100).repartition(3).selectExpr("uuid() AS token")
    )
    expected = materialized.collect()
    drop_shuffle_output(spark)
    spark.catalog.clearCache()
    assert_same_rows(materialized.select("token").collect(), expected)
