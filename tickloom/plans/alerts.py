"""Jobs that load alert rules, evaluate them and record when they first triggered."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, to_json, when

from tickloom.functions.clock import moment, wall_clock_now
from tickloom.functions.decimals import PRICE_TYPE
from tickloom.functions.parsing import parse_price
from tickloom.operators.alerts import (
    RULE_COLUMNS,
    validate_submitted_rules,
    find_firing_rules,
    find_first_triggers,
)
from tickloom.operators.constraints import filter_accepted, filter_rejected
from tickloom.operators.skew import lookup_join
from tickloom.operators.ticks import current_prices
from tickloom.plans.writes import insert_if_absent, upsert, with_created_at
from tickloom.schemas import (
    ALERT_IMPORTS,
    PRICE_ALERTS,
    PRICE_TICKS,
    TIMESTAMP,
    TableSpec,
)
from tickloom.session import materialize
from tickloom.sources.files import unique_name
from tickloom.sources.store import Store

ALERT_LOG = TableSpec(
    name="alert_log",
    columns={
        "check_id": "string",
        "checked_at": TIMESTAMP,
        **{name: PRICE_ALERTS.columns[name] for name in RULE_COLUMNS},
        "current_price": PRICE_TYPE,
        "price_time": TIMESTAMP,
    },
    key=("check_id", "id"),
    time_column="checked_at",
)

# Submitted rules have no reliable natural key, so they are keyed by a hash of all their values.
RULE_QUARANTINE = TableSpec(
    name="rule_quarantine",
    columns={"digest": "string", **ALERT_IMPORTS, "reject_reason": "string"},
    key=("digest",),
)


class AlertCheck(NamedTuple):
    """Result of an alert check: the latest price per symbol and the rules that fired."""

    prices: DataFrame
    fired: DataFrame


def log_firing_rules(
    store: Store, prices: DataFrame, check_id: str, checked_at: datetime
) -> DataFrame:
    """Log and return the rules that fire at ``prices``. Each is logged once per ``check_id``."""
    fired_rules = materialize(find_firing_rules(store.read(PRICE_ALERTS), prices))
    log_entries = fired_rules.withColumns(
        {"check_id": lit(check_id), "checked_at": moment(checked_at)}
    )
    insert_if_absent(store.open(ALERT_LOG), log_entries)
    return fired_rules


def check_alerts(store: Store) -> AlertCheck:
    """Evaluate every rule against its symbol's latest price, without modifying the rules."""
    prices = materialize(current_prices(store.read(PRICE_TICKS)))
    return AlertCheck(
        prices, log_firing_rules(store, prices, unique_name(), wall_clock_now())
    )


def load_rules(store: Store, submitted_rules: DataFrame) -> DataFrame:
    """Append valid submitted rules, quarantine invalid ones and return the appended rules.

    Exact duplicates of stored rules are skipped, which makes the load idempotent. Any other rule
    that reuses an existing id is rejected as a primary key violation.
    """
    table = store.open(PRICE_ALERTS)
    existing_rules = table.read().select("id", struct(*RULE_COLUMNS).alias("stored"))
    typed_cols = [
        "id",
        "symbol",
        "alert_type",
        parse_price(col("target_price")).alias("target_price"),
    ]
    reject_reason = coalesce(
        "reject_reason", when(col("stored").isNotNull(), "primary_key:id")
    )
    is_duplicate = col("reject_reason").isNull() & struct(*typed_cols).eqNullSafe(
        col("stored")
    )
    validated = materialize(
        lookup_join(
            validate_submitted_rules(submitted_rules), existing_rules, ["id"], "left"
        )
        .where(~is_duplicate)
        .select(*RULE_COLUMNS, reject_reason.alias("reject_reason"))
    )
    accepted = filter_accepted(validated).select(*typed_cols)
    rejected = filter_rejected(validated).withColumn(
        "digest", sha2(to_json(struct(*RULE_COLUMNS)), 256)
    )
    insert_if_absent(store.open(RULE_QUARANTINE), rejected)
    if not accepted.isEmpty():
        table.append(with_created_at(accepted))
    return table.read().join(accepted, "id", "left_semi")


def record_first_triggers(store: Store) -> DataFrame:
    """Set ``triggered_at`` on pending rules that a tick triggered. Return all previously pending rules."""
    table = store.open(PRICE_ALERTS)
    triggers = materialize(find_first_triggers(table.read(), store.read(PRICE_TICKS)))
    upsert(table, triggers.select("id", "triggered_at").dropna())
    return triggers
