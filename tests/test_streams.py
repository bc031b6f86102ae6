"""Streaming results match batch results regardless of arrival order, restarts and replays."""

from __future__ import annotations

import os
import random
import threading
from collections.abc import Callable
from datetime import datetime
from decimal import Decimal
from itertools import product
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_same_rows,
    list_data_files,
    collect_rows,
    run_sql,
)
from tests.support.data import (
    arrow_table,
    at,
    frame,
    make_hourly_ticks,
    make_tick,
    write_dataset,
)
from tests.support.sessions import measured_work, run_cases_concurrently, session_with
from tickloom import schemas
from tickloom.plans.alerts import ALERT_LOG
from tickloom.plans.collection import collect, load_lines
from tickloom.queries import alerts_sql, exchanges_sql, ingest_sql, streams_sql
from tickloom.sources.datasets import read_delivered, read_table, stream_folder
from tickloom.sources.pages import read_pages
from tickloom.sources.staging import read_staging_files
from tickloom.sources.store import Store
from tickloom.streaming import (
    alerts,
    bursts,
    divergence,
    ingest,
    jumps,
    sliding,
    summaries,
)
from tickloom.streaming.folders import watch_folder


class StreamingJob(NamedTuple):
    """A streaming job with its output, reference SQL, and streaming and static input tables."""

    start: Callable
    result: schemas.TableSpec | Callable
    sql: str
    streamed: tuple[str, ...] = ("price_ticks",)
    fixed: tuple[str, ...] = ()


def flushed_bars(store):
    summaries.flush_open_dates(store)
    return store.read(schemas.DAILY_SUMMARIES)


def exclude_column(column, sql):
    return f"SELECT * EXCLUDE ({column}) FROM ({sql})"


JOBS = {
    "pages": StreamingJob(
        ingest.start_page_collection,
        schemas.PRICE_TICKS,
        exclude_column("id", ingest_sql.PAGE_TICKS),
        ("page_snapshots",),
    ),
    "lines": StreamingJob(
        ingest.start_line_loading,
        schemas.PRICE_TICKS,
        streams_sql.LOADED_LINES,
        ("quote_lines",),
    ),
    "feed": StreamingJob(
        ingest.start_feed_loading,
        schemas.EXCHANGE_PRICES,
        exclude_column("exchange_name", exchanges_sql.VALID_QUOTES),
        ("exchange_prices",),
        ("exchanges",),
    ),
    "nightly": StreamingJob(
        summaries.start_nightly_summary, flushed_bars, streams_sql.NIGHTLY_BARS
    ),
    "summaries": StreamingJob(
        summaries.start_summary_upkeep,
        schemas.DAILY_SUMMARIES,
        exclude_column("kept_id", streams_sql.CURRENT_BARS),
        fixed=("daily_summaries",),
    ),
    "alerts": StreamingJob(
        alerts.start_alert_checks,
        alerts.latest_firings,
        alerts_sql.FIRING_RULES_WITH_TIME,
        fixed=("price_alerts",),
    ),
    "sliding": StreamingJob(
        sliding.start_sliding_bars, sliding.SLIDING_BARS, streams_sql.SLIDING_BARS
    ),
    "bursts": StreamingJob(
        bursts.start_burst_detection, bursts.TICK_BURSTS, streams_sql.TICK_BURSTS
    ),
    "jumps": StreamingJob(
        jumps.start_jump_detection, jumps.PRICE_JUMPS, streams_sql.PRICE_JUMPS
    ),
    "divergence": StreamingJob(
        divergence.start_divergence_flags,
        divergence.DIVERGENCES,
        streams_sql.EXCHANGE_DIVERGENCES,
        ("exchange_prices", "price_ticks"),
    ),
}


class FailingStore(Store):
    """A store that raises once, right after its next write to the table named in ``fail_after``."""

    fail_after = None

    def open(self, spec):
        table = super().open(spec)

        def inject_failure(write):
            def write_and_fail(*args, **kwargs):
                write(*args, **kwargs)
                if self.fail_after in (spec.name, "any table"):
                    self.fail_after = None
                    raise RuntimeError("the job died")

            return write_and_fail

        table.append, table.replace = inject_failure(table.append), inject_failure(
            table.replace
        )
        return table


class StreamInputDirs:
    """Landing directories for streaming input files, one per table."""

    def __init__(self, store, folder, tables=("price_ticks",)):
        self.store = store
        self.folders = {table: folder / table for table in tables}
        for path in self.folders.values():
            path.mkdir()

    def deliver(self, rows, table="price_ticks"):
        folder = self.folders[table]
        pq.write_table(
            arrow_table(table, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
        )

    def run(self, start, **options):
        spark = self.store.spark
        streams = (
            stream_folder(spark, str(path), name, 1)
            for name, path in self.folders.items()
        )
        if start is summaries.start_nightly_summary:
            folder = str(self.folders["price_ticks"])
            options["delivered"] = lambda: read_delivered(spark, folder, "price_ticks")
        start(self.store, *streams, **options).awaitTermination()


@pytest.fixture(scope="module")
def narrow(spark):
    """Return a session with few state partitions, since each one writes a file per micro-batch."""
    return session_with(spark, {"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def inbox(narrow, tmp_path):
    return StreamInputDirs(Store(narrow, str(tmp_path / "store")), tmp_path)


@pytest.fixture(scope="module")
def results(request, narrow, tmp_path_factory):
    tables = generate_edge_case_tables()
    cutoff = datetime(2024, 2, 27)
    tables["price_ticks"] = [
        row for row in tables["price_ticks"] if row["tick_time"] >= cutoff
    ]
    quotes = tables["exchange_prices"]
    tables["exchange_prices"] = [
        quote for quote in quotes if (quote[3] or cutoff) >= cutoff
    ]
    root = tmp_path_factory.mktemp("streams")
    data_dir = write_dataset(root / "data", tables)

    def run_job(name):
        job, folder = JOBS[name], root / name
        folder.mkdir()
        static_tables = {
            table: read_table(narrow, data_dir, table) for table in job.fixed
        }
        store = FailingStore(narrow, str(folder / "store"), static_tables)
        inbox = StreamInputDirs(store, folder, job.streamed)
        last_table = {"nightly": summaries.OPEN_BARS, "alerts": ALERT_LOG}.get(
            name, job.result
        )
        for batch_index, fail_after in enumerate([None, "any table", last_table.name]):
            for table in job.streamed:
                shuffled_rows = random.Random(0).sample(
                    tables[table], len(tables[table])
                )
                inbox.deliver(shuffled_rows[batch_index::3], table)
            if fail_after:
                store.fail_after = fail_after
                with pytest.raises(StreamingQueryException, match="the job died"):
                    inbox.run(job.start)
            inbox.run(job.start)
        result_df = (
            job.result(store) if callable(job.result) else store.read(job.result)
        )
        return result_df, run_sql(data_dir, job.sql)

    return run_cases_concurrently(request, run_job)


@pytest.mark.parametrize("case", JOBS)
def test_stream_matches_batch_with_out_of_order_data_and_two_crashes(results, case):
    result_df, (columns, expected) = results[case].result()
    assert expected
    assert_same_rows(collect_rows(result_df, *columns), expected)
    if "id" in result_df.columns:
        assert len(set(collect_rows(result_df, "id"))) == len(expected)


@pytest.fixture(scope="module")
def trickled(request, narrow, tmp_path_factory):
    """Capture actual and expected rows after each micro-batch.

    Each batch has three rows near a month, week or day boundary.
    """
    root = tmp_path_factory.mktemp("trickle")

    def run_job(name):
        job = JOBS[name]
        folder = root / name
        rng = random.Random(4)
        folder.mkdir()
        inbox = StreamInputDirs(
            Store(narrow, str(folder / "store")), folder, job.streamed
        )
        tables = {table: [] for table in job.streamed}
        snapshots = []
        for batch in range(10):
            table, day = job.streamed[batch % len(job.streamed)], rng.choice(
                [-8, -8, -7, -5]
            )
            new_ticks = [
                make_tick(
                    3 * batch + n,
                    at(day, seconds=rng.randrange(-15, 15)),
                    price,
                    exchange_id=1,
                )
                for n, price in enumerate(rng.choices([100, 101, 103], k=3))
            ]
            tables[table] += new_ticks
            inbox.deliver(new_ticks, table)
            inbox.run(job.start)
            columns, expected = run_sql(
                write_dataset(folder / f"after-{batch}", tables), job.sql
            )
            snapshots.append(
                (collect_rows(inbox.store.read(job.result), *columns), expected)
            )
        return snapshots

    return run_cases_concurrently(request, run_job)


@pytest.mark.parametrize("case", ["sliding", "bursts", "jumps", "divergence"])
def test_output_is_up_to_date_after_each_micro_batch(trickled, case):
    snapshots = trickled[case].result()
    assert len({len(expected) for _, expected in snapshots}) > 1
    for actual, expected in snapshots:
        assert_same_rows(actual, expected)


def test_nightly_summary_is_written_once_when_date_closes(inbox):
    def ingest_and_get_closing_prices(*ticks):
        inbox.deliver(ticks)
        inbox.run(summaries.start_nightly_summary)
        return sorted(
            collect_rows(inbox.store.read(schemas.DAILY_SUMMARIES), "closing_price")
        )

    assert (
        ingest_and_get_closing_prices(
            make_tick(1, at(hours=9), 1), make_tick(2, at(0, 23, 54, 59), 2)
        )
        == []
    )
    assert ingest_and_get_closing_prices(make_tick(3, at(0, 23, 55), 3)) == [(2,)]
    files = list_data_files(f"{inbox.store.root}/daily_summaries")
    assert ingest_and_get_closing_prices(make_tick(4, at(days=1), 4)) == [(2,)]
    assert ingest_and_get_closing_prices(
        make_tick(5, at(0, 23, 54, 59), 5, created_at=at(1, 1))
    ) == [(2,)]
    assert list_data_files(f"{inbox.store.root}/daily_summaries") == files
    assert sorted(collect_rows(flushed_bars(inbox.store), "closing_price")) == [
        (2,),
        (4,),
    ]


def test_out_of_order_backlog_closes_each_date_once_and_evicts_its_state(inbox):
    for hour in (30, 1, 50, 26, 2):
        inbox.deliver([make_tick(hour, at(hours=hour), hour)])
    inbox.run(summaries.start_nightly_summary)
    inbox.deliver([make_tick(51, at(hours=51), 51)])
    inbox.run(summaries.start_nightly_summary)
    bars = collect_rows(
        inbox.store.read(schemas.DAILY_SUMMARIES), "opening_price", "closing_price"
    )
    assert sorted(bars) == [(1, 2), (26, 30)]
    assert not list_data_files(f"{inbox.store.root}/_writes/daily_summaries")
    assert collect_rows(inbox.store.read(summaries.OPEN_BARS), "price_date") == [
        (at(2).date(),)
    ]


def test_far_future_tick_does_not_drop_other_ticks(inbox):
    for ticks in (
        [make_tick(1, at(), 1), make_tick(2, at(days=400), 2, "B")],
        make_hourly_ticks([3, 4], first_id=3),
    ):
        inbox.deliver(ticks)
        inbox.run(summaries.start_nightly_summary)
    bars = collect_rows(
        flushed_bars(inbox.store), "symbol", "opening_price", "closing_price"
    )
    assert sorted(bars) == [("A", 1, 4), ("B", 2, 2)]


@pytest.fixture(scope="module")
def histories(request, narrow, tmp_path_factory):
    """Build stores preloaded with 10 and 100 days of ticks for each streaming job."""
    root = tmp_path_factory.mktemp("histories")

    def load_history(name, days):
        folder = root / f"{name}-{days}"
        folder.mkdir()
        inbox = StreamInputDirs(
            Store(narrow, str(folder / "store")), folder, JOBS[name].streamed
        )
        tick_specs = product("ABC", range(days), (-3, -2, -1, 1, 2, 7200))
        ticks = [
            make_tick(
                n, at(-day, seconds=second), 100 + n % 2 * 9, symbol, exchange_id=1
            )
            for n, (symbol, day, second) in enumerate(tick_specs)
        ]
        for table in JOBS[name].streamed:
            inbox.deliver(ticks, table)
        inbox.run(JOBS[name].start)
        return inbox

    return run_cases_concurrently(
        request, lambda name: [load_history(name, days) for days in (10, 100)]
    )


@pytest.mark.parametrize(
    "case", ["summaries", "sliding", "bursts", "jumps", "divergence"]
)
def test_io_per_tick_is_independent_of_history_length(narrow, histories, case):
    io_counts = []
    for inbox in histories[case].result():
        inbox.deliver([make_tick(-1, at(days=-2, seconds=3), 150, "B")])
        with measured_work(narrow) as metrics:
            inbox.run(JOBS[case].start)
        io_counts.append((metrics.read, metrics.wrote))
    assert all(io_counts[0]) and io_counts[1] == pytest.approx(io_counts[0], rel=0.15)


def test_late_tick_retracts_jump_on_later_date(inbox):
    def ingest_and_get_jumps(*ticks):
        inbox.deliver(ticks)
        inbox.run(jumps.start_jump_detection)
        return collect_rows(inbox.store.read(jumps.PRICE_JUMPS), "previous_id", "id")

    assert ingest_and_get_jumps(
        make_tick(1, at(), 100), make_tick(2, at(days=40), 103)
    ) == [(1, 2)]
    assert ingest_and_get_jumps(make_tick(3, at(days=2), "101.5")) == []


def test_late_tick_merges_bursts_across_midnight(inbox):
    def ingest_and_get_burst_sizes(*offsets):
        inbox.deliver(
            [make_tick(offset, at(days=-8, seconds=offset), 1) for offset in offsets]
        )
        inbox.run(bursts.start_burst_detection)
        return collect_rows(inbox.store.read(bursts.TICK_BURSTS), "tick_count")

    assert ingest_and_get_burst_sizes(-14, -13, -12, 8, 9, 10) == [(3,), (3,)]
    assert ingest_and_get_burst_sizes(-2) == [(7,)]


def test_alerts_use_latest_price_across_batches(narrow, inbox):
    rules_df = frame(narrow, "price_alerts", [(1, "A", "ABOVE", Decimal(5), True)])
    inbox.store.open(schemas.PRICE_ALERTS).load(rules_df)
    for tick in (
        make_tick(1, at(hours=2), 6),
        make_tick(2, at(hours=1), 1),
        make_tick(3, at(hours=3), 2),
    ):
        inbox.deliver([tick])
        inbox.run(alerts.start_alert_checks)
    log_rows = sorted(
        collect_rows(inbox.store.read(ALERT_LOG), "check_id", "current_price")
    )
    assert log_rows == [("stream-0", 6), ("stream-1", 6)]
    assert alerts.latest_firings(inbox.store).isEmpty()


def test_watch_folder_ingests_one_tick_per_file_version(spark, store, tmp_path):
    # The pages are synthetic test data.
    page = tmp_path / "landing" / "symbol=A" / "page [1] 100%.html"
    page.parent.mkdir(parents=True)
    load_results = []

    def load(paths):
        load_results.append(collect(store, read_pages(spark, paths)))

    for price, fetched_at in ((1, 1709946000), (2, 1709949600), (2, 1709949600)):
        page.write_text(f"${price}.00")
        os.utime(page, (fetched_at, fetched_at))
        watch_folder(store, "pages", str(tmp_path / "landing"), load).awaitTermination()
    ticks = collect_rows(store.read(schemas.PRICE_TICKS), "tick_time", "price_usd")
    assert (
        sorted(ticks) == [(at(hours=9), 1), (at(hours=10), 2)]
        and len(load_results) == 2
    )


def test_running_stream_loads_staging_files_on_arrival(spark, store, tmp_path):
    landing_dir = tmp_path / "landing" / "symbol=A"
    loaded = threading.Event()
    landing_dir.mkdir(parents=True)

    def load(paths):
        load_lines(store, read_staging_files(spark, paths))
        loaded.set()

    query = watch_folder(
        store, "lines", str(landing_dir.parent), load, every="100 milliseconds"
    )
    try:
        (tmp_path / "quotes.csv").write_text(
            "time,price\n2024-03-09 00:00:00,1.5,,,\r\n"
        )
        (tmp_path / "quotes.csv").rename(landing_dir / "quotes.csv")
        assert loaded.wait(timeout=300)
    finally:
        query.stop()
    ticks = collect_rows(
        store.read(schemas.PRICE_TICKS), "symbol", "line_no", "price_usd"
    )
    assert ticks == [("A", 2, Decimal("1.5"))]


def test_stream_reads_appends_to_initially_empty_tick_table(narrow, tmp_path):
    store = Store(narrow, str(tmp_path))
    table = store.open(schemas.PRICE_TICKS)
    tick_stream = stream_folder(narrow, table.path, "price_ticks")
    query = summaries.start_summary_upkeep(store, tick_stream, every="100 milliseconds")
    try:
        for tick in (make_tick(1, at(), 5), make_tick(2, at(hours=1), 7)):
            table.append(frame(narrow, "price_ticks", [tick]))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(store.read(schemas.DAILY_SUMMARIES), "average_price") == [(6,)]
