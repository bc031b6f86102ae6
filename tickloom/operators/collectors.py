"""Collector health metrics and outage detection from run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    first,
    hour,
    lit,
    min_by,
    struct,
    when,
)

from tickloom.functions.clock import date_of
from tickloom.operators.ordered import OrderedRows, nearest_fold

RUN_ORDER = ("collection_time", "id")


def compute_daily_health(logs: DataFrame) -> DataFrame:
    """Aggregate run statuses, hourly coverage, record counts and durations per collector and date."""
    day_keys = ["collector_id", "run_date"]
    dated_logs = logs.withColumn("run_date", date_of("collection_time"))
    runs = OrderedRows.of(
        dated_logs, day_keys, ["execution_time_seconds", "id"]
    ).with_median("median")
    status = col("status")
    hour_bit = F.pow(2, hour("collection_time")).cast("int")
    coverage_mask = when(status.isin("SUCCESS", "PARTIAL"), hour_bit).otherwise(0)
    return (
        runs.frame()
        .groupBy(*day_keys)
        .agg(
            count("*").alias("run_count"),
            count_if(status == "SUCCESS").alias("success_runs"),
            count_if(status == "PARTIAL").alias("partial_runs"),
            count_if(status == "FAILED").alias("failed_runs"),
            bit_count(bit_or(coverage_mask)).alias("hours_covered"),
            coalesce(F.sum("records_processed"), lit(0)).alias("total_records"),
            first("median").cast("double").alias("median_seconds"),
            F.max("execution_time_seconds").alias("max_seconds"),
        )
    )


def find_outages(logs: DataFrame) -> DataFrame:
    """Group each collector's consecutive failures into outages, with first error and recovery time.

    A run with any other status ends an outage; a gap between runs doesn't.
    """
    run_key = struct(*RUN_ORDER)
    has_failed = col("failed")
    follows_failure = coalesce("previous_failed", lit(False))
    # Messages can be long, and only those of failed runs need to be shuffled.
    logs = logs.withColumn("failed", col("status") == "FAILED").withColumn(
        "error_message", when(has_failed, col("error_message"))
    )
    outage_runs = (
        OrderedRows.with_previous(
            logs, ["collector_id"], RUN_ORDER, previous_failed="failed"
        )
        .where(has_failed | follows_failure)
        .through(start=nearest_fold(when(~follows_failure, run_key)))
        .frame()
    )
    error_order = when(col("error_message").isNotNull(), run_key)
    return outage_runs.groupBy(
        col("start.id").alias("first_id"),
        "collector_id",
        col("start.collection_time").alias("started_at"),
    ).agg(
        F.max(when(has_failed, col("collection_time"))).alias("last_failed_at"),
        count_if(has_failed).alias("failed_runs"),
        min_by("error_message", error_order).alias("first_error"),
        F.max(when(~has_failed, col("collection_time"))).alias("recovered_at"),
    )
