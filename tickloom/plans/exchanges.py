"""Maintain the exchange list, load the exchange feed, fill tick gaps and track coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import theta_union_agg

from tickloom.functions.clock import moment, wall_clock_now
from tickloom.operators.constraints import (
    filter_accepted,
    first_violation,
    filter_rejected,
)
from tickloom.operators.exchanges import (
    LISTING_COLUMNS,
    validate_feed,
    select_gap_fill_quotes,
    get_latest_listings,
)
from tickloom.operators.sketches import build_coverage_sketches
from tickloom.plans.writes import insert_if_absent, insert_with_new_ids, upsert
from tickloom.schemas import (
    EXCHANGE_PRICES,
    EXCHANGE_UPDATES,
    EXCHANGES,
    PRICE_TICKS,
    TableSpec,
)
from tickloom.session import materialize, run_concurrently
from tickloom.sources.store import Store

LISTING_QUARANTINE = TableSpec(
    name="listing_quarantine",
    columns={**EXCHANGE_UPDATES, "reject_reason": "string"},
    key=("update_id",),
    time_column="seen_at",
    period="month",
)

FEED_QUARANTINE = TableSpec(
    name="feed_quarantine",
    columns={**EXCHANGE_PRICES.stored_columns, "reject_reason": "string"},
    key=("id",),
    time_column="created_at",
    period="month",
)

EXCHANGE_COVERAGE = TableSpec(
    name="exchange_coverage",
    columns={
        "exchange_id": "bigint",
        "quote_date": "date",
        "symbols": "binary",
        "symbol_hours": "binary",
    },
    key=("exchange_id", "quote_date"),
    time_column="quote_date",
    period="month",
)


def seed_exchanges(store: Store, seeds: DataFrame) -> None:
    """Insert the given exchanges, active by default, skipping names that already exist.

    ``seeds`` has one row per ``name`` and may include any of the other listing columns.
    """
    timestamped_seeds = seeds.dropDuplicates(["name"]).withColumn(
        "updated_at", moment(wall_clock_now())
    )
    insert_if_absent(
        store.open(EXCHANGES), materialize(timestamped_seeds), number_by=["name"]
    )


def merge_listings(store: Store, updates: DataFrame) -> DataFrame:
    """Upsert the latest valid update for each exchange name, and quarantine invalid updates.

    ``updated_at`` changes only if the listing does. Returns changed rows with their ``outcome``.
    """
    validated = updates.withColumn("reject_reason", first_violation(updates, EXCHANGES))
    listings = get_latest_listings(filter_accepted(validated))
    changes, _ = run_concurrently(
        store.spark,
        [
            lambda: upsert(store.open(EXCHANGES), listings, compare=LISTING_COLUMNS),
            lambda: insert_if_absent(
                store.open(LISTING_QUARANTINE), filter_rejected(validated).distinct()
            ),
        ],
    )
    return changes


def load_feed(store: Store, feed: DataFrame) -> None:
    """Deduplicate and store complete quotes from known exchanges, and quarantine the rest.

    A redelivered quote has its original timestamp, so only the dates in ``feed`` are scanned for
    duplicates.
    """
    validated = materialize(validate_feed(feed, store.read(EXCHANGES)))
    run_concurrently(
        store.spark,
        [
            lambda: insert_if_absent(
                store.open(EXCHANGE_PRICES), filter_accepted(validated)
            ),
            lambda: insert_if_absent(
                store.open(FEED_QUARANTINE), filter_rejected(validated)
            ),
        ],
    )


def repair_gaps(store: Store, feed: DataFrame) -> DataFrame:
    """Fill each symbol's missing hours with one feed quote each, and return the inserted ticks.

    Each tick records its ``quote_id`` and ``exchange_id`` as lineage. A filled hour is no longer a
    gap, so the job is idempotent.
    """
    table = store.open(PRICE_TICKS)
    quotes = materialize(
        select_gap_fill_quotes(store.read(PRICE_TICKS), feed, store.read(EXCHANGES))
    )
    return insert_with_new_ids(table, quotes, ["quote_id"], ["tick_time", "quote_id"])


def update_coverage(store: Store, feed: DataFrame) -> None:
    """Merge the symbols and symbol-hours of ``feed`` into the stored daily coverage sketches."""
    table = store.open(EXCHANGE_COVERAGE)
    sketches = materialize(build_coverage_sketches(feed))
    partitions = table.partitions_of(sketches)
    if table.holds_any(partitions):
        sketches = (
            sketches.unionByName(table.read(partitions))
            .groupBy(*EXCHANGE_COVERAGE.key)
            .agg(
                *(
                    theta_union_agg(name).alias(name)
                    for name in ("symbols", "symbol_hours")
                )
            )
        )
    table.replace(sketches, partitions)
