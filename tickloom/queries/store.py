"""Store initialization, ad hoc SQL, views and maintenance queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.bars import price_trends
from tickloom.operators.ticks import last_ticks_of_day
from tickloom.plans import maintenance, setup
from tickloom.queries.common import create_scratch_store
from tickloom.schemas import STORE_TABLES
from tickloom.sources.datasets import read_validated_tables, read_table

LAST_CLEANUP = datetime(2024, 3, 10, 2)

# Default ad hoc query: daily counts across the store's tables and views.
DAILY_OVERVIEW = """
    SELECT day, sum(symbols) AS symbols, sum(risers) AS risers, sum(last_ticks) AS last_ticks,
        sum(bars) AS stored_bars, sum(rules) AS new_rules, sum(failures) AS failed_runs,
        sum(quotes) AS active_exchange_quotes
    FROM (
        SELECT price_date, 1, int(closing_price > opening_price), 0, 0, 0, 0, 0 FROM price_trends
        UNION ALL SELECT date_only, 0, 0, 1, 0, 0, 0, 0 FROM latest_price
        UNION ALL SELECT price_date, 0, 0, 0, 1, 0, 0, 0 FROM daily_summaries
        UNION ALL SELECT date(created_at), 0, 0, 0, 0, 1, 0, 0 FROM price_alerts
        UNION ALL SELECT date(collection_time), 0, 0, 0, 0, 0, 1, 0 FROM collection_logs
            WHERE status = 'FAILED'
        UNION ALL SELECT date(tick_time), 0, 0, 0, 0, 0, 0, 1 FROM exchange_prices
            WHERE exchange_id IN (SELECT id FROM exchanges WHERE is_active)
    ) AS events(day, symbols, risers, last_ticks, bars, rules, failures, quotes)
    WHERE day IS NOT NULL
    GROUP BY day
    ORDER BY day
"""


def init_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store from validated tables and return row counts for its six tables and two views.

    ``exchange_prices`` starts empty because the dataset's exchange feed is not yet validated.
    """
    store = create_scratch_store(spark, data_dir)
    setup.create_store(store, read_validated_tables(spark, data_dir))
    return setup.list_tables_and_views(store)


def adhoc_sql_extract(
    spark: SparkSession, data_dir: str, query: str = DAILY_OVERVIEW
) -> DataFrame:
    """Run SQL over the store's tables and views, and write the result as a headerless extract."""
    store = create_scratch_store(spark, data_dir, *(spec.name for spec in STORE_TABLES))
    return setup.extract_sql(store, query, "adhoc")


def _register_view(name: str, rows: DataFrame) -> DataFrame:
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def latest_price_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``latest_price``: the last tick per symbol and date, including ties."""
    return _register_view(
        "latest_price", last_ticks_of_day(read_table(spark, data_dir, "price_ticks"))
    )


def price_trends_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``price_trends``: daily low, high, mean, open and close per symbol."""
    return _register_view(
        "price_trends", price_trends(read_table(spark, data_dir, "price_ticks"))
    )


def purge_old_logs(
    spark: SparkSession, data_dir: str, now: datetime = LAST_CLEANUP
) -> DataFrame:
    """Delete run logs older than 30 days and return deleted and retained counts per collector."""
    return maintenance.purge_logs(
        create_scratch_store(spark, data_dir, "collection_logs"), now
    )


def compact_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a date-partitioned copy of the ticks with duplicate quotes removed."""
    return maintenance.compact_tick_table(
        create_scratch_store(spark, data_dir, "price_ticks")
    )
