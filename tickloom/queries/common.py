"""Shared query helpers: default dates and scratch stores."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, when

from tickloom.session import new_output_path
from tickloom.sources.datasets import read_table
from tickloom.sources.store import Store

# A dataset is a snapshot, so queries use this as the current time by default.
AS_OF = datetime(2024, 3, 14, 12)

# Train/test split: models are trained on earlier dates and tested from this date onward.
FIRST_TEST_DATE = date(2024, 3, 1)


def create_scratch_store(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Store:
    """Create a new store seeded with only the named tables of a dataset."""
    base_tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return Store(spark, new_output_path(spark, "store"), base_tables)


def null_if_new_row(column: str, last_existing_id: int) -> Column:
    """Return ``column`` for rows that existed before a job, and null for rows it inserted."""
    return when(col("id") <= last_existing_id, col(column)).alias(f"kept_{column}")
