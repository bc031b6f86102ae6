"""Write the ten chart extracts using a total of five scans of the ticks."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    split_part,
)

from tickloom.functions.clock import wall_clock_now, to_whole_seconds
from tickloom.operators.reports import (
    change_heatmap,
    preaggregate_ticks,
    daily_avg_change,
    daily_candles,
    daily_high_low,
    daily_market_cap,
    daily_volatility,
    compute_hourly_changes,
    hourly_profile,
    price_series,
    price_time_scatter,
)
from tickloom.operators.ticks import filter_trailing_days
from tickloom.schemas import PRICE_TICKS
from tickloom.session import materialize, run_concurrently
from tickloom.sources.extracts import write_extract
from tickloom.sources.store import Store

# Builds the input shared by several reports from the ticks, the current time and their look-backs.
Source = Callable[[DataFrame, datetime, Collection[int]], DataFrame]


def _sorted_ticks_source(
    ticks: DataFrame, now: datetime, look_backs: Collection[int]
) -> DataFrame:
    recent_ticks = filter_trailing_days(ticks, now, max(look_backs)).select(
        "id", "symbol", "tick_time", "price_usd"
    )
    # Materialize first: a global sort reads its input twice, once to sample the range boundaries.
    return materialize(recent_ticks).orderBy(
        "symbol", to_whole_seconds("tick_time"), "id"
    )


def _bar_partials_source(
    ticks: DataFrame, now: datetime, look_backs: Collection[int]
) -> DataFrame:
    """Return shared partial aggregates for multiple reports, or the raw ticks for a single one."""
    return (
        materialize(preaggregate_ticks(ticks, now, look_backs))
        if len(look_backs) > 1
        else ticks
    )


def _hourly_changes_source(
    ticks: DataFrame, now: datetime, look_backs: Collection[int]
) -> DataFrame:
    changes = compute_hourly_changes(ticks, now, max(look_backs))
    return materialize(changes) if len(look_backs) > 1 else changes


def _raw_ticks_source(
    ticks: DataFrame, now: datetime, look_backs: Collection[int]
) -> DataFrame:
    return ticks


@dataclass(frozen=True)
class Report:
    """A chart's report definition: extract name, computation and sort order within a symbol."""

    name: str
    days: int
    source: Source
    compute: Callable[[DataFrame, datetime, int], DataFrame]
    order: tuple[str, ...] = ("price_date",)


def _build_scatter(ticks: DataFrame, now: datetime, days: int) -> DataFrame:
    return price_time_scatter(price_series(ticks, now, days))


def _build_daily_changes(changes: DataFrame, now: datetime, days: int) -> DataFrame:
    return daily_avg_change(changes)


def _build_heatmap(changes: DataFrame, now: datetime, days: int) -> DataFrame:
    return change_heatmap(changes)


REPORTS = {
    1: Report(
        "price_3d", 3, _sorted_ticks_source, price_series, ("epoch_seconds", "id")
    ),
    2: Report(
        "price_7d", 7, _sorted_ticks_source, price_series, ("epoch_seconds", "id")
    ),
    3: Report("daily_candles", 30, _bar_partials_source, daily_candles),
    4: Report(
        "price_time_scatter",
        7,
        _sorted_ticks_source,
        _build_scatter,
        ("time_indicator", "id"),
    ),
    5: Report("daily_avg_change", 30, _hourly_changes_source, _build_daily_changes),
    6: Report("daily_high_low", 84, _bar_partials_source, daily_high_low),
    7: Report("market_cap", 7, _bar_partials_source, daily_market_cap),
    8: Report("volatility", 30, _raw_ticks_source, daily_volatility),
    9: Report(
        "hourly_profile", 7, _bar_partials_source, hourly_profile, ("hour_of_day",)
    ),
    10: Report(
        "change_heatmap",
        30,
        _hourly_changes_source,
        _build_heatmap,
        ("day_of_week", "hour_of_day"),
    ),
}

_EXTRACT_EXCLUDED_COLUMNS = ("id", "newest_price")


def resolve_report_numbers(
    selection: int | str | Iterable[int | str] = "all",
) -> list[int]:
    """Resolve a selection (one number, several, or 'all') to a sorted list of report numbers."""
    numbers_by_option = {"all": list(REPORTS)} | {
        str(number): [number] for number in REPORTS
    }
    numbers = set()
    for item in [selection] if isinstance(selection, (int, str)) else selection:
        if str(item) not in numbers_by_option:
            raise ValueError(
                f"unknown report {item!r}; choose 1 to {len(REPORTS)} or 'all'"
            )
        numbers.update(numbers_by_option[str(item)])
    if not numbers:
        raise ValueError("no report chosen")
    return sorted(numbers)


def _load_source_rows(
    store: Store, now: datetime, reports: Sequence[Report]
) -> DataFrame:
    look_backs = [report.days for report in reports]
    ticks = store.read(PRICE_TICKS, (now - timedelta(days=max(look_backs))).date())
    return reports[0].source(ticks, now, look_backs)


def _build_report_rows(
    report: Report, source_df: DataFrame, now: datetime, legacy_close: bool
) -> DataFrame:
    report_df = report.compute(source_df, now, report.days)
    if legacy_close and "newest_price" in report_df.columns:
        return report_df.withColumn("closing_price", col("newest_price")).drop(
            "newest_price"
        )
    return report_df


def _write_report(store: Store, report: Report, report_df: DataFrame) -> None:
    order_by = (
        () if report.source is _sorted_ticks_source else ("symbol", *report.order)
    )
    columns = [
        name for name in report_df.columns if name not in _EXTRACT_EXCLUDED_COLUMNS
    ]
    write_extract(report_df, store.extract_path(report.name), order_by, columns)


def _count_extract_rows(store: Store, numbers: list[int]) -> DataFrame:
    names = [REPORTS[number].name for number in numbers]
    lines = store.spark.read.text([store.extract_path(name) for name in names])
    folders = lines.select(
        split_part("_metadata.file_path", lit("/"), lit(-2)).alias("name")
    )
    counts = array(*(count_if(col("name") == name) for name in names))
    counts_by_report = folders.agg(
        map_from_arrays(lit(numbers), counts).alias("counts")
    )
    return counts_by_report.select(explode("counts").alias("report_no", "row_count"))


def run_report(
    store: Store,
    report_number: int,
    now: datetime | None = None,
    legacy_close: bool = False,
) -> DataFrame:
    """Overwrite one report's extract, and return the report's rows."""
    now = now or wall_clock_now()
    (report,) = (REPORTS[number] for number in resolve_report_numbers(report_number))
    if report.source is _sorted_ticks_source:
        # Skip materialization: a price series is only a filter, as fast to recompute as to reread.
        report = replace(report, source=_raw_ticks_source)
    report_df = _build_report_rows(
        report, _load_source_rows(store, now, [report]), now, legacy_close
    )
    report_df = (
        report_df if report.source is _raw_ticks_source else materialize(report_df)
    )
    _write_report(store, report, report_df)
    return report_df


def export_reports(
    store: Store,
    selection: int | str | Iterable[int | str] = "all",
    now: datetime | None = None,
    legacy_close: bool = False,
) -> DataFrame:
    """Overwrite the selected extracts, and return each one's ``report_no`` and ``row_count``.

    With ``legacy_close``, every candle closes at the symbol's latest price, as in legacy extracts.
    """
    now, selected_numbers = now or wall_clock_now(), resolve_report_numbers(selection)
    numbers_by_source: dict[Source, list[int]] = {}
    for number in selected_numbers:
        numbers_by_source.setdefault(REPORTS[number].source, []).append(number)

    def export_report(number: int, source_df: DataFrame) -> None:
        _write_report(
            store,
            REPORTS[number],
            _build_report_rows(REPORTS[number], source_df, now, legacy_close),
        )

    def export_source_reports(source: Source) -> None:
        numbers = numbers_by_source[source]
        source_df = _load_source_rows(
            store, now, [REPORTS[number] for number in numbers]
        )
        if source is _sorted_ticks_source and len(numbers) > 1:
            # Caching preserves the sort order, which materializing to a table would lose.
            source_df.persist()
        try:
            run_concurrently(
                store.spark, (partial(export_report, n, source_df) for n in numbers)
            )
        finally:
            if source is _sorted_ticks_source:
                source_df.unpersist()

    run_concurrently(
        store.spark,
        (partial(export_source_reports, source) for source in numbers_by_source),
    )
    return _count_extract_rows(store, selected_numbers)
