"""New IDs follow the sort order, and assigning them reuses row counts the load already computed."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from tests.support.compare import collect_rows
from tests.support.data import at, frame, make_tick, write_dataset
from tests.support.sessions import measured_work, session_with
from tickloom.operators.skew import CHUNK_ROWS_SETTING
from tickloom.plans.writes import insert_with_new_ids
from tickloom.queries.ingest import transfer_ticks
from tickloom.schemas import TableSpec
from tickloom.sources.store import Store

EVENTS = TableSpec(
    name="events",
    columns={"id": "bigint", "seen_at": "timestamp_ntz", "serial": "bigint"},
    key=("serial",),
    time_column="seen_at",
    period="month",
)


def transfer_and_check_ids(spark, folder, ticks):
    """Transfer ticks, assert their IDs and tie numbers, and return the number of passes over the data."""
    session = session_with(spark, {CHUNK_ROWS_SETTING: "100"})
    data_dir = write_dataset(folder, {"price_ticks": ticks})
    with measured_work(spark) as metrics:
        actual = collect_rows(
            transfer_ticks(session, data_dir), "id", "tie_no", "price_usd"
        )

    tie_counts, expected = Counter(), []
    valid_ticks = (
        row for row in ticks if row["tick_time"] and row["price_usd"] is not None
    )
    for row in sorted(
        valid_ticks, key=lambda row: (row["tick_time"], row["symbol"], row["id"])
    ):
        tie_key = row["symbol"], row["tick_time"]
        tie_counts[tie_key] += 1
        expected.append((len(expected) + 1, tie_counts[tie_key], row["price_usd"]))
    assert sorted(actual) == expected
    return metrics.read // max(len(ticks), 1)


@pytest.mark.parametrize(
    "hot_ticks, passes", [(0, 9), (1000, 10)], ids=["even", "hot_symbol"]
)
def test_transfer_does_not_rescan_ticks_for_group_sizes(
    spark, tmp_path, hot_ticks, passes
):
    ticks = [
        make_tick(
            -n,
            at(minutes=n // 2 * 7 % 5000),
            n,
            "HOT" if n < hot_ticks else f"S{n // 2 % 20:02}",
        )
        for n in range(3000)
    ]
    assert transfer_and_check_ids(spark, tmp_path / "data", ticks) == passes


def test_transfer_preserves_order_with_skewed_duplicate_and_invalid_ticks(
    spark, tmp_path
):
    ticks = [
        make_tick(n, at(hours=0 if n % 2 else n % 50 - 9), n, "AB"[n % 7 // 6])
        for n in range(900)
    ]
    edge_cases = [
        ticks[4],
        make_tick(900, None, 1),
        make_tick(901, at(), 1) | {"price_usd": None},
    ]
    transfer_and_check_ids(spark, tmp_path / "data", ticks + edge_cases)


def test_transfer_of_empty_input_returns_no_rows(spark, tmp_path):
    transfer_and_check_ids(spark, tmp_path / "data", [])


def test_insert_assigns_ids_in_time_order_nulls_first_and_skips_existing_rows(
    crowded, tmp_path
):
    times = [
        None,
        datetime(1969, 12, 31, 23, 59),
        datetime(1970, 1, 1),
        at(),
        at(hours=1),
    ]
    events = [(times[serial % 5], serial) for serial in range(120)]
    table = Store(crowded, str(tmp_path / "store")).open(EVENTS)
    for batch in (events[:40], events[40:80], events):
        batch_df = frame(
            crowded, {"seen_at": "timestamp_ntz", "serial": "bigint"}, batch
        )
        insert_with_new_ids(table, batch_df, ["serial"], ["seen_at", "serial"])

    expected_serials = sorted(
        range(120), key=lambda serial: (serial // 40, serial % 5, serial)
    )
    assert sorted(collect_rows(table.read(), "id", "serial")) == list(
        enumerate(expected_serials, 1)
    )
