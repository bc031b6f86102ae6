"""Price alert queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import trailing_alerts
from tickloom.operators.alerts import RULE_COLUMNS, backtest
from tickloom.plans import alerts
from tickloom.queries.common import create_scratch_store
from tickloom.sources.datasets import read_table


def check_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return every active rule triggered by its symbol's latest price."""
    store = create_scratch_store(spark, data_dir, "price_alerts", "price_ticks")
    return alerts.check_alerts(store).fired.select(*RULE_COLUMNS, "current_price")


def load_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the submitted rules that satisfy the rule table's constraints, and return them."""
    store = create_scratch_store(spark, data_dir, "price_alerts")
    return alerts.load_rules(store, read_table(spark, data_dir, "alert_imports")).drop(
        "created_at"
    )


def alert_first_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and record the first tick that triggered each pending rule after it was created."""
    return alerts.record_first_triggers(
        create_scratch_store(spark, data_dir, "price_alerts", "price_ticks")
    )


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule would have fired if evaluated after every tick."""
    return backtest(
        read_table(spark, data_dir, "price_alerts"),
        read_table(spark, data_dir, "price_ticks"),
    )


def trailing_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert each time a price moves 5% from the price at its previous alert."""
    return trailing_alerts.trailing_move_alerts(
        read_table(spark, data_dir, "price_ticks")
    )
