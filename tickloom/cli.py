"""Run the price store's jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    alerts,
    collection,
    exchanges,
    maintenance,
    reports,
    setup,
    summaries,
)
from tickloom.queries.catalog import all_queries
from tickloom.schemas import EXCHANGE_PRICES
from tickloom.session import get_spark
from tickloom.sources.datasets import (
    read_validated_tables,
    read_delivered,
    read_files,
    stream_folder,
)
from tickloom.sources.files import require_input
from tickloom.sources.pages import read_pages
from tickloom.sources.staging import read_staging_files
from tickloom.sources.store import Store
from tickloom.streaming import ingest
from tickloom.streaming.alerts import start_alert_checks
from tickloom.streaming.bursts import start_burst_detection
from tickloom.streaming.divergence import start_divergence_flags
from tickloom.streaming.folders import watch_folder
from tickloom.streaming.jumps import start_jump_detection
from tickloom.streaming.sliding import start_sliding_bars
from tickloom.streaming.summaries import (
    flush_open_dates,
    start_nightly_summary,
    start_summary_upkeep,
)

# Maps each stream name to its start function and input tables.
STREAMS = {
    "pages": (ingest.start_page_collection, ["page_snapshots"]),
    "lines": (ingest.start_line_loading, ["quote_lines"]),
    "feed": (ingest.start_feed_loading, ["exchange_prices"]),
    "nightly": (start_nightly_summary, ["price_ticks"]),
    "summaries": (start_summary_upkeep, ["price_ticks"]),
    "alerts": (start_alert_checks, ["price_ticks"]),
    "sliding": (start_sliding_bars, ["price_ticks"]),
    "bursts": (start_burst_detection, ["price_ticks"]),
    "jumps": (start_jump_detection, ["price_ticks"]),
    "divergence": (start_divergence_flags, ["exchange_prices", "price_ticks"]),
}

# Maps each table that also accepts text input to its text reader and ingestion job.
_TEXT_JOBS = {
    "page_snapshots": (read_pages, collection.collect),
    "quote_lines": (read_staging_files, collection.load_lines),
}
_MAX_DISPLAY_ROWS = 20

Arguments = argparse.Namespace


def _read_input(store: Store, args: Arguments, table: str) -> DataFrame:
    return read_files(store.spark, args.input, table)


def _ingest(
    store: Store, args: Arguments, table: str, source: str | list[str]
) -> DataFrame:
    read_text, load = _TEXT_JOBS[table]
    if args.text or args.symbol is not None:
        return load(store, read_text(store.spark, source, args.symbol), args.collector)
    return load(store, read_files(store.spark, source, table), args.collector)


def _init(store: Store, args: Arguments) -> DataFrame:
    """Create the store's tables if they do not exist, and report row counts."""
    setup.create_store(
        store,
        read_validated_tables(store.spark, args.dataset) if args.dataset else None,
    )
    if args.exchanges:
        require_input(store.spark, args.exchanges, "list of exchanges")
        exchanges.seed_exchanges(
            store, store.spark.read.csv(args.exchanges, header=True)
        )
    return setup.list_tables_and_views(store)


def _collect(store: Store, args: Arguments) -> DataFrame:
    """Parse page snapshots into ticks."""
    return _ingest(store, args, "page_snapshots", args.input)


def _load_lines(store: Store, args: Arguments) -> DataFrame:
    """Parse staging CSV lines into ticks."""
    return _ingest(store, args, "quote_lines", args.input)


def _load_rules(store: Store, args: Arguments) -> DataFrame:
    """Validate submitted alert rules and append the valid ones."""
    return alerts.load_rules(store, _read_input(store, args, "alert_imports"))


def _load_feed(store: Store, args: Arguments) -> None:
    """Validate, deduplicate and store exchange quotes."""
    exchanges.load_feed(store, _read_input(store, args, "exchange_prices"))


def _load_listings(store: Store, args: Arguments) -> DataFrame:
    """Merge listing updates into the exchange list."""
    return exchanges.merge_listings(store, _read_input(store, args, "exchange_updates"))


def _summarize(store: Store, args: Arguments) -> None:
    """Summarise a date, report on a date range, check alerts, or summarise and check alerts."""
    for name, df in summaries.run_summary_action(
        store, args.action, args.date, args.end
    ).items():
        print(name)
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _backfill(store: Store, args: Arguments) -> DataFrame | None:
    """Rebuild daily bars for all dates, or only for dates with late-arriving ticks."""
    if args.late_since:
        return summaries.refresh_late_bars(store, args.late_since)
    summaries.backfill(store)
    return None


def _mark_triggers(store: Store, _: Arguments) -> DataFrame:
    """Record the first trigger time for each pending alert rule."""
    return alerts.record_first_triggers(store)


def _report(store: Store, args: Arguments) -> DataFrame:
    """Write chart extracts."""
    return reports.export_reports(
        store, args.choice or "all", args.now, args.legacy_close
    )


def _sql(store: Store, args: Arguments) -> None:
    """Run a SQL query against the store and write the result as an extract."""
    setup.extract_sql(store, args.query, args.name)
    print(store.extract_path(args.name))


def _purge_logs(store: Store, args: Arguments) -> DataFrame:
    """Delete runs older than the retention period from the log table."""
    return maintenance.purge_logs(store, args.now, args.keep_days)


def _compact(store: Store, _: Arguments) -> DataFrame:
    """Write a deduplicated copy of the tick table."""
    return maintenance.compact_tick_table(store)


def _repair_gaps(store: Store, _: Arguments) -> DataFrame:
    """Backfill missing collection hours from stored exchange quotes."""
    return exchanges.repair_gaps(store, store.read(EXCHANGE_PRICES))


def _list_superseded(store: Store, _: Arguments) -> None:
    """Print the size in bytes and path of each superseded folder eligible for cleanup."""
    for folder, size_bytes in maintenance.list_superseded_folders(
        store
    ).toLocalIterator():
        print(f"{size_bytes}\t{folder}")


def _stream(store: Store, args: Arguments) -> None:
    """Run a stream until all available files are processed, or indefinitely with --every."""
    (start, tables), folder = STREAMS[args.name], args.folders[0]
    is_text = args.text or args.symbol is not None
    if len(args.folders) != len(tables) or (is_text and tables[0] not in _TEXT_JOBS):
        raise ValueError(
            f"the {args.name} stream reads Parquet folders of: {', '.join(tables)}"
        )
    if is_text:
        load = partial(_ingest, store, args, tables[0])
        watch_folder(
            store, f"files_of_{args.name}", folder, load, args.every
        ).awaitTermination()
        return
    inputs = [
        stream_folder(store.spark, *source) for source in zip(args.folders, tables)
    ]
    if start is start_nightly_summary:
        read_delivered_ticks = partial(read_delivered, store.spark, folder, tables[0])
        start(store, *inputs, read_delivered_ticks, every=args.every).awaitTermination()
        flush_open_dates(store)
    else:
        options = {"collector_id": args.collector} if tables[0] in _TEXT_JOBS else {}
        start(store, *inputs, every=args.every, **options).awaitTermination()


def _list_queries() -> None:
    print("Reports:")
    for number, report in reports.REPORTS.items():
        print(f"  {number:>2}  {report.name}, over {report.days} days")
    print("Queries:")
    for name, query in all_queries().items():
        print(f"  {name}: {inspect.getdoc(query).splitlines()[0]}")


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    result_df = all_queries()[args.name](spark, args.dataset)
    if not args.out:
        return result_df
    result_df.write.parquet(args.out)
    return None


def _run_job(spark: SparkSession, args: Arguments) -> DataFrame | None:
    # Only init and ingestion jobs may create a store; otherwise a missing one is a mistyped path.
    if not args.command.startswith(("init", "collect", "load-", "stream")):
        require_input(spark, args.store, "store")
    return args.run(Store(spark, args.store), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add_job(
        name: str, run: Callable[[Store, Arguments], object]
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.add_argument("store", help="the store's folder")
        command.set_defaults(run=run)
        return command

    def add_input_options(command: argparse.ArgumentParser) -> None:
        command.add_argument(
            "--text", action="store_true", help="text files under symbol=NAME"
        )
        command.add_argument(
            "--symbol", help="text files of this one symbol, wherever they lie"
        )
        command.add_argument(
            "--collector", type=int, default=0, help="the id to log runs under"
        )

    parse_date = date.fromisoformat
    parse_timestamp = datetime.fromisoformat
    now_kwargs = {
        "type": parse_timestamp,
        "help": "the time on the collectors' clock; now by default",
    }

    command = add_job("init", _init)
    command.add_argument("--dataset", help="a dataset whose rows new tables start with")
    command.add_argument(
        "--exchanges", help="a CSV file headed name,website_url,api_endpoint"
    )
    for name, run in (("collect", _collect), ("load-lines", _load_lines)):
        command = add_job(name, run)
        command.add_argument("input", help="a file or folder")
        add_input_options(command)
    add_job("load-rules", _load_rules).add_argument(
        "input", help="a Parquet file or folder"
    )
    add_job("load-feed", _load_feed).add_argument(
        "input", help="a Parquet file or folder"
    )
    add_job("load-listings", _load_listings).add_argument(
        "input", help="a Parquet file or folder"
    )

    command = add_job("summarize", _summarize)
    command.add_argument(
        "action", nargs="?", default="daily", choices=summaries.ACTIONS
    )
    command.add_argument(
        "date", nargs="?", type=parse_date, help="the date, or the start of the range"
    )
    command.add_argument("end", nargs="?", type=parse_date, help="the end of the range")

    add_job("backfill", _backfill).add_argument(
        "--late-since", type=parse_date, metavar="DATE"
    )
    add_job("mark-triggers", _mark_triggers)
    add_job("repair-gaps", _repair_gaps)
    add_job("compact", _compact)
    add_job("superseded", _list_superseded)

    command = add_job("report", _report)
    command.add_argument("choice", nargs="*", help="report numbers; all by default")
    command.add_argument("--now", **now_kwargs)
    command.add_argument(
        "--legacy-close", action="store_true", help="close at the newest price"
    )

    command = add_job("sql", _sql)
    command.add_argument("query")
    command.add_argument("--name", default="adhoc", help="the extract's name")

    command = add_job("purge-logs", _purge_logs)
    command.add_argument("--now", **now_kwargs)
    command.add_argument("--keep-days", type=int, default=30)

    command = add_job("stream", _stream)
    command.add_argument("name", choices=STREAMS)
    command.add_argument("folders", nargs="+", help="where the files arrive")
    command.add_argument("--every", metavar="INTERVAL", help='such as "1 hour"')
    add_input_options(command)

    commands.add_parser("list", help="List the reports and the ready-made queries.")
    command = commands.add_parser(
        "query", help="Run a ready-made query over a dataset folder."
    )
    command.add_argument("name", choices=all_queries(), metavar="name")
    command.add_argument("dataset")
    command.add_argument("--out", help="a new folder for the whole result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result, if any."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        return _list_queries()
    try:
        result_df = (_run_query if args.command == "query" else _run_job)(
            get_spark(), args
        )
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    if result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
