"""Evaluate alert rules after each micro-batch of ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import moment, wall_clock_now
from tickloom.operators.ticks import current_prices
from tickloom.plans.alerts import ALERT_LOG, log_firing_rules
from tickloom.schemas import TIMESTAMP, TableSpec
from tickloom.sources.store import Store
from tickloom.streaming.runner import start_stream

# Single-row table with the stream's latest check, so a replayed batch reuses its original timestamp.
LATEST_CHECK = TableSpec(
    name="latest_alert_check",
    columns={"check_id": "string", "checked_at": TIMESTAMP},
    key=("check_id",),
)


def start_alert_checks(
    store: Store, ticks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that logs the rules triggered by the latest prices after each micro-batch.

    State holds the latest tick per symbol; an older, late-arriving tick never replaces it.
    """

    def write_batch(prices: DataFrame, batch_id: int) -> None:
        table = store.open(LATEST_CHECK)
        check = table.read().first()
        if check is None or check.check_id != f"stream-{batch_id}":
            check = Row(check_id=f"stream-{batch_id}", checked_at=wall_clock_now())
            values = {
                "check_id": lit(check.check_id),
                "checked_at": moment(check.checked_at),
            }
            table.replace(store.spark.range(1, numPartitions=1).withColumns(values))
        log_firing_rules(store, prices, check.check_id, check.checked_at)

    return start_stream(
        store, "alerts", current_prices(ticks), write_batch, every, "complete"
    )


def latest_firings(store: Store) -> DataFrame:
    """Return the alert log entries from the stream's latest check."""
    check = store.read(LATEST_CHECK).first()
    if check is None:
        return store.read(ALERT_LOG).where(lit(False))
    check_date = check.checked_at.date()
    return store.read(ALERT_LOG, check_date, check_date).where(
        col("check_id") == check.check_id
    )
