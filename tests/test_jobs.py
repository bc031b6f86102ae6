"""Tests for the output that batch jobs write to a store and for their idempotency."""

from __future__ import annotations

import os
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import ParseException, PySparkException

from tests.support.compare import (
    assert_same_rows,
    list_data_files,
    collect_rows,
    read_text_lines,
)
from tests.support.data import (
    at,
    frame,
    make_hourly_ticks,
    read_table_rows,
    make_tick,
    create_ticks_df,
    write_dataset,
)
from tests.support.sessions import measured_work, session_with
from tickloom import schemas
from tickloom.functions.clock import wall_clock_now
from tickloom.operators.collectors import compute_daily_health, find_outages
from tickloom.operators.constraints import ConstraintError
from tickloom.plans import (
    alerts,
    collection,
    exchanges,
    maintenance,
    reports,
    setup,
    summaries,
)
from tickloom.queries.common import AS_OF, create_scratch_store
from tickloom.queries.store import LAST_CLEANUP, adhoc_sql_extract
from tickloom.sources.datasets import read_table
from tickloom.sources.extracts import read_extract, write_extract
from tickloom.sources.pages import read_pages
from tickloom.sources.staging import (
    read_line_bundle,
    read_staging_files,
    write_staging_files,
)
from tickloom.sources.store import Store

# Synthetic page snapshots for the tests.
PAGES = [
    (1, 1, "A", None, at(seconds=1.7), '{"price":"1.5","volume_24h":20}'),
    (2, 1, "A", None, at(seconds=1.7), '{"price":"1.5","volume_24h":20}'),
    (3, 1, "B", None, at(seconds=2), "<h1>Access denied</h1>"),
    (4, 2, "B", None, at(hours=1), None),
]


def store_with(store, **tables):
    base_tables = {
        name: frame(store.spark, name, rows) for name, rows in tables.items()
    }
    return Store(store.spark, store.root, base_tables)


def assert_idempotent(store, job):
    job()
    files = list_data_files(store.root)
    job()
    assert files and list_data_files(store.root) == files


def test_create_store_is_idempotent_and_exposes_tables_to_sql(spark, store):
    existing = {
        "price_ticks": create_ticks_df(
            spark, [make_tick(1, at(), 1), make_tick(2, at(days=1), 2)]
        )
    }
    assert_idempotent(store, lambda: setup.create_store(store, existing))
    setup.extract_sql(
        store, "SELECT price_date, daily_low, NULL FROM price_trends; ", "trends"
    )
    assert read_text_lines(store.extract_path("trends")) == [
        "2024-03-10\t2.00000000\tNULL",
        "2024-03-09\t1.00000000\tNULL",
    ]
    for spec in schemas.STORE_TABLES:
        assert spark.table(spec.name).dtypes == list(spec.columns.items())


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([(1, "A"), (1, "B")], '"id":1'),
        ([(1, "A"), (2, "A")], '"name":"A"'),
        ([(1, None)], "null"),
    ],
)
def test_create_store_writes_nothing_on_constraint_violation(
    spark, store, rows, message
):
    existing = {
        "price_ticks": create_ticks_df(spark, make_hourly_ticks([1])),
        "exchanges": frame(spark, "exchanges", rows),
    }
    with pytest.raises(ConstraintError, match=message):
        setup.create_store(store, existing)
    assert not list_data_files(store.root)


def test_ad_hoc_sql_must_be_a_query(store):
    with pytest.raises(ParseException):
        setup.extract_sql(store, "DROP VIEW price_ticks", "nothing")


def test_default_ad_hoc_query_counts_all_stored_bars(spark, small_dir):
    daily_counts = collect_rows(
        adhoc_sql_extract(spark, small_dir), "day", "stored_bars"
    )
    assert daily_counts == sorted(daily_counts)
    assert sum(count for _, count in daily_counts) == len(
        read_table_rows(small_dir, "daily_summaries")
    )


def test_collection_stages_appends_quarantines_and_audits(spark, store):
    store = store_with(store, price_ticks=[make_tick(40, at(), 9)])
    pages = frame(spark, "page_snapshots", PAGES)
    appended = collection.collect(store, pages)
    assert sorted(collect_rows(appended, "id", "snapshot_id")) == [(41, 1), (42, 2)]
    (staging_dir,) = Path(store.root).glob("staging/*/symbol=A")
    assert read_text_lines(staging_dir) == ["2024-03-09 00:00:01,1.50000000,,,20"] * 2
    ticks = store.read(schemas.PRICE_TICKS).selectExpr("id", "created_at IS NOT NULL")
    assert sorted(collect_rows(ticks)) == [(40, False), (41, True), (42, True)]
    quarantine = collect_rows(store.read(collection.PAGE_QUARANTINE).drop("file_id"))
    assert sorted(quarantine) == [(*page, None, "no_price") for page in PAGES[2:]]
    audit_logs = store.read(schemas.COLLECTION_LOGS).where("execution_time_seconds > 0")
    assert sorted(collect_rows(audit_logs, "source_id", "status")) == [
        (1, "PARTIAL"),
        (2, "FAILED"),
    ]

    sql_result = setup.extract_sql(
        store, "SELECT DISTINCT reject_reason FROM page_quarantine", "why"
    )
    assert collect_rows(sql_result) == [("no_price",)]

    files = list_data_files(store.root)
    assert collection.collect(store, pages).isEmpty()
    assert list_data_files(store.root) == files
    assert list(Path(store.root).glob("staging/*/symbol=A")) == [staging_dir]


def test_page_and_line_run_logs_feed_health_outage_and_purge_jobs(spark, store):
    collection.collect(store, frame(spark, "page_snapshots", PAGES), collector_id=7)
    lines = [(1, 1, "A", at(hours=2), "2024-03-09 01:59:00,4")]
    collection.load_lines(store, frame(spark, "quote_lines", lines), collector_id=7)
    logs = store.read(schemas.COLLECTION_LOGS)
    assert collect_rows(compute_daily_health(logs))[0][:8] == (
        7,
        at().date(),
        3,
        1,
        1,
        1,
        2,
        3,
    )
    assert collect_rows(
        find_outages(logs), "started_at", "first_error", "recovered_at"
    ) == [(at(hours=1), "the page shows no price", at(hours=2))]
    assert maintenance.list_superseded_folders(store).isEmpty()
    assert collect_rows(maintenance.purge_logs(store, at(31, 1))) == [
        (7, 2, 1, at(hours=2))
    ]
    ((folder, size),) = collect_rows(maintenance.list_superseded_folders(store))
    assert folder.endswith("collection_logs/latest/old") and size > 0


def test_load_files_preserves_line_numbers_across_input_splits(spark, tmp_path):
    session = session_with(spark, {"spark.sql.files.maxPartitionBytes": "4096"})
    path = tmp_path / "plain quotes.csv"
    store = Store(session, str(tmp_path / "store"))
    lines = (
        f"2024-03-09 00:00:00,{n}" if n % 500 else "odd\rline" for n in range(1, 2001)
    )
    path.write_text("\n".join(lines))
    ticks = collect_rows(
        collection.load_files(store, str(path), "A"), "id", "line_no", "price_usd"
    )
    assert [tick[1:] for tick in sorted(ticks)] == [
        (n, n) for n in range(1, 2001) if n % 500
    ]
    rejected = collect_rows(
        store.read(collection.LINE_QUARANTINE), "line_no", "raw_line"
    )
    assert sorted(rejected) == [(n, "odd\rline") for n in (500, 1000, 1500, 2000)]
    with pytest.raises(PySparkException, match="not in a folder named"):
        collection.load_files(store, str(path))


def test_repair_gaps_backfills_missing_hour_with_first_median_quote_once(spark, store):
    exchange_rows = [(n, f"Desk {n}", None, None, n != 5) for n in range(1, 6)]
    ticks = [make_tick(1, at(), 0), make_tick(9, at(hours=3), 1)]
    store = store_with(store, price_ticks=ticks, exchanges=exchange_rows)
    quotes = [(n, n, "A", at(0, 1, n), Decimal(50 - 10 * n)) for n in range(1, 5)]
    quotes += [(5, 5, "A", at(0, 1), Decimal(99)), (6, 3, "A", at(0, 1), Decimal(77))]
    quotes += [
        (10 + hour, 1, "A", at(hours=hour), Decimal(5)) for hour in (-1, 0, 3, 4)
    ]
    feed = frame(spark, "exchange_prices", quotes * 2)
    assert_idempotent(store, lambda: exchanges.repair_gaps(store, feed))
    inserted = store.read(schemas.PRICE_TICKS).where("created_at IS NOT NULL")
    assert collect_rows(inserted, "id", "price_usd", "quote_id", "exchange_count") == [
        (10, 20, 3, 4)
    ]


def test_collect_and_summarize_resumes_with_additional_pages(spark, store):
    collection.collect(store, frame(spark, "page_snapshots", PAGES[:1]))
    result = summaries.collect_and_summarize(
        store, frame(spark, "page_snapshots", PAGES)
    )
    assert collect_rows(result, "symbol", "summarized_ticks", "total_volume") == [
        ("A", 2, 40)
    ]


def test_ticks_round_trip_through_staging_files(spark, store, awkward_dir, tmp_path):
    loadable_filter = "price_usd >= 0 AND string(tick_time) NOT LIKE '%.%' AND tick_time > '2024-03-08'"
    ticks = read_table(spark, awkward_dir, "price_ticks").where(loadable_filter)
    staging_dir = str(tmp_path / "staging")
    write_staging_files(
        create_ticks_df(spark, make_hourly_ticks([1], "EARLIER")), staging_dir
    )
    write_staging_files(ticks, staging_dir)
    assert_idempotent(
        store,
        lambda: collection.load_lines(store, read_staging_files(spark, staging_dir)),
    )
    quote_columns = ("symbol", *schemas.QUOTE_COLUMNS)
    assert_same_rows(
        collect_rows(store.read(schemas.PRICE_TICKS), *quote_columns),
        collect_rows(ticks, *quote_columns),
    )


@pytest.mark.parametrize("read", [read_staging_files, read_line_bundle, read_pages])
def test_missing_input_error_includes_path(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="absent"):
        read(spark, str(tmp_path / "absent"))


def test_fetched_at_defaults_to_mtime_when_path_has_no_timestamp(spark, tmp_path):
    page = tmp_path / "symbol=A" / "page.html"
    page.parent.mkdir()
    page.write_bytes(b"one\r\ntwo\n\n")
    os.utime(page, (1709913601.7, 1709913601.7))
    pages = read_pages(spark, str(tmp_path))
    assert collect_rows(pages, "symbol", "fetched_at", "html") == [
        ("A", at(seconds=1), "one\r\ntwo\n")
    ]


def test_large_extract_has_one_header_and_is_sorted_across_part_files(spark, tmp_path):
    path = str(tmp_path / "numbers")
    write_extract(
        spark.range(400_000).selectExpr("xxhash64(id) AS n"), path, ["n"], header=True
    )
    header, *lines = read_text_lines(path)
    assert len(list(Path(path).glob("part-*"))) > 1
    assert header == "n" and lines == sorted(lines, key=int)
    assert (
        read_extract(spark, path, {"n": "bigint"}, header=True).dropna().count()
        == 400_000
    )
    with pytest.raises(PySparkException, match="fewer than 2 fields"):
        read_extract(
            spark, path, {"n": "bigint", "more": "date"}, header=True
        ).collect()


def test_daily_summary_defaults_to_current_date(store):
    today = wall_clock_now().replace(hour=0, minute=0, second=0)
    days = [today + timedelta(days=offset) for offset in (-1, 0, 1)]
    store = store_with(
        store, price_ticks=[make_tick(n, day, 0) for n, day in enumerate(days)]
    )
    ((day,),) = collect_rows(summaries.run_summary_action(store)["bars"], "price_date")
    assert day in (today.date(), wall_clock_now().date())
    assert store.read(schemas.DAILY_SUMMARIES).count() == 1
    lines = read_text_lines(store.extract_path(f"daily_summary_{day}"))
    assert [line.split("\t") for line in lines] == [
        [
            "symbol",
            "price_date",
            *(name for name in schemas.BAR_COLUMNS if name != "total_volume"),
        ],
        ["A", str(day), *["0.00000000"] * 5, "0.0000", "NULL"],
    ]


def test_daily_summary_preserves_other_dates_and_symbols(spark, small_dir):
    store = create_scratch_store(spark, small_dir, "price_ticks", "daily_summaries")
    assert_idempotent(store, lambda: summaries.summarize_day(store, AS_OF.date()))
    before = read_table(spark, small_dir, "daily_summaries")
    after = store.read(schemas.DAILY_SUMMARIES)
    other_dates = f"price_date != '{AS_OF.date()}'"
    assert_same_rows(
        collect_rows(after.where(other_dates)), collect_rows(before.where(other_dates))
    )
    assert after.select("id").distinct().count() == after.count() > before.count()


def test_late_arriving_tick_refreshes_only_affected_bar(store):
    ticks = [
        make_tick(1, at(), 5, created_at=at(hours=23, minutes=55)),
        make_tick(2, at(), 6, "B"),
    ]
    stale_bars = [
        (n, symbol, at().date(), *[Decimal(1)] * 5) for n, symbol in enumerate("AB")
    ]
    store = store_with(store, price_ticks=ticks, daily_summaries=stale_bars)
    assert_idempotent(store, lambda: summaries.refresh_late_bars(store))
    stored = collect_rows(
        store.read(schemas.DAILY_SUMMARIES), "id", "symbol", "closing_price"
    )
    assert sorted(stored) == [(0, "A", 5), (1, "B", 1)]


def test_weekly_report_lists_eight_dates_in_order(store):
    bars = [(n, "A", at(days=-n).date(), *[Decimal(n)] * 5) for n in range(-1, 10)]
    store = store_with(store, daily_summaries=bars)
    summaries.run_summary_action(store, "weekly", end=at().date())
    header, *lines = read_text_lines(store.extract_path("weekly_summary"))
    assert header.startswith("symbol\tprice_date\t") and len(lines) == 8
    assert lines[0] == "A\t2024-03-02\t" + "7.00000000\t" * 4 + "NULL"


def test_unknown_actions_and_reports_are_rejected(store):
    with pytest.raises(ValueError, match="unknown action"):
        summaries.run_summary_action(store, "monthly")
    for selection in (0, 11, "some", [1, 12], []):
        with pytest.raises(ValueError, match="report"):
            reports.export_reports(store, selection)
    assert reports.resolve_report_numbers(["3", 1, 3]) == [1, 3]


def test_extracts_match_report_rows_and_sort_order(spark, small_dir):
    store = create_scratch_store(spark, small_dir, "price_ticks")
    reports.export_reports(store, now=AS_OF)
    for number, report in reports.REPORTS.items():
        expected = reports.run_report(
            create_scratch_store(spark, small_dir, "price_ticks"), number, AS_OF
        )
        expected = expected.orderBy("symbol", *report.order).drop("id", "newest_price")
        path = store.extract_path(report.name)
        assert_same_rows(
            collect_rows(read_extract(spark, path, dict(expected.dtypes))),
            collect_rows(expected),
        )
        sort_index = expected.columns.index(report.order[0])
        written = [line.split("\t") for line in read_text_lines(path)]
        assert [(f[0], f[sort_index]) for f in written] == [
            (r[0], str(r[sort_index])) for r in collect_rows(expected)
        ]


def test_exporting_all_reports_scans_ticks_at_most_five_times(spark, tmp_path):
    ticks = [make_tick(n, at(days=-20, seconds=n), 1 + n % 7) for n in range(20_000)]
    ticks += make_hourly_ticks([1], "B", first_id=-1)
    store = create_scratch_store(
        spark, write_dataset(tmp_path, {"price_ticks": ticks}), "price_ticks"
    )
    with measured_work(spark) as metrics:
        reports.export_reports(store, now=at())
    assert len(ticks) < metrics.read < 5.1 * len(ticks)


def test_rerun_with_legacy_close_overwrites_candles(store):
    store = store_with(
        store, price_ticks=[make_tick(1, at(), 1), make_tick(2, at(days=1), 2)]
    )
    for legacy_close, closes in ((False, [1, 2]), (True, [2, 2])):
        assert collect_rows(
            reports.export_reports(store, 3, at(days=2), legacy_close)
        ) == [(3, 2)]
        lines = read_text_lines(store.extract_path("daily_candles"))
        assert [Decimal(line.split("\t")[-2]) for line in lines] == closes


def test_alert_rule_triggers_and_is_logged_on_every_check(store):
    rule = (7, "A", "ABOVE", Decimal(2), True, None, None)
    store = store_with(
        store, price_ticks=make_hourly_ticks([1, 3]), price_alerts=[rule]
    )
    store.open(schemas.PRICE_ALERTS)
    for _ in range(2):
        summaries.run_summary_action(store, "alerts")
    assert (
        collect_rows(store.read(alerts.ALERT_LOG), "id", "current_price")
        == [(7, 3)] * 2
    )
    assert collect_rows(store.read(schemas.PRICE_ALERTS)) == [rule]


def test_first_trigger_updates_only_triggered_at(store):
    rules = [(n, "A", "ABOVE", Decimal(n), True, at(minutes=1), None) for n in (2, 9)]
    store = store_with(
        store, price_ticks=make_hourly_ticks([5, 1, 3, 4]), price_alerts=rules
    )
    assert_idempotent(store, lambda: alerts.record_first_triggers(store))
    stored = sorted(collect_rows(store.read(schemas.PRICE_ALERTS)))
    assert stored == [(*rules[0][:-1], at(hours=2)), rules[1]]


def test_invalid_rules_are_quarantined_with_reject_reason(spark, store):
    store = store_with(store, price_alerts=[(1, "A", "ABOVE", Decimal(1))])
    reasons = {
        (1, "A", "BELOW", "1"): "primary_key:id",
        (2, "A", "ABOVE", "1"): "primary_key:id",
        (2, None, "ABOVE", "1"): "not_null:symbol",
        (3, "A", "above", "1"): "enum:alert_type",
        (4, "A", "ABOVE", "1e3"): "decimal:target_price",
    }
    imports = frame(spark, "alert_imports", [*reasons, *[(5, "A", "BELOW", "2.")] * 2])
    assert_idempotent(store, lambda: alerts.load_rules(store, imports))
    quarantine = collect_rows(store.read(alerts.RULE_QUARANTINE).drop("digest"))
    assert_same_rows(quarantine, [(*rule, reason) for rule, reason in reasons.items()])
    inserted = store.read(schemas.PRICE_ALERTS).where("created_at IS NOT NULL")
    assert collect_rows(inserted, "id", "is_active") == [(5, True)]


def test_listing_and_quote_loads_are_idempotent(spark, awkward_dir):
    store = create_scratch_store(spark, awkward_dir, "exchanges")

    def load():
        exchanges.load_feed(store, read_table(spark, awkward_dir, "exchange_prices"))
        exchanges.merge_listings(
            store, read_table(spark, awkward_dir, "exchange_updates")
        )
        exchanges.seed_exchanges(
            store, frame(spark, {"name": "string"}, [("Made-up Desk",)] * 2)
        )

    assert_idempotent(store, load)
    ids, names = zip(*collect_rows(store.read(schemas.EXCHANGES), "id", "name"))
    assert len(set(ids)) == len(set(names)) == len(ids)
    assert "Made-up Desk" in names
    assert set(
        collect_rows(store.read(exchanges.LISTING_QUARANTINE), "reject_reason")
    ) == {
        ("not_null:name",),
        ("length:name",),
        ("length:website_url",),
        ("length:api_endpoint",),
    }


def test_purge_logs_preserves_runs_within_retention_period(spark, awkward_dir):
    store = create_scratch_store(spark, awkward_dir, "collection_logs")
    retained_logs = store.read(schemas.COLLECTION_LOGS).where(
        "collection_time > '2024-02-08 02:00:00'"
    )
    assert_idempotent(store, lambda: maintenance.purge_logs(store, LAST_CLEANUP))
    stored = store.read(schemas.COLLECTION_LOGS)
    assert_same_rows(
        collect_rows(stored, *retained_logs.columns), collect_rows(retained_logs)
    )
