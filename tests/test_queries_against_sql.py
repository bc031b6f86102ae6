"""Compare every query expressible in SQL with its DuckDB reference result, row by row."""

from __future__ import annotations

import pytest

from tests.support.compare import assert_same_rows, collect_rows, run_sql, sql_types
from tests.support.sessions import (
    SMALL_CHUNK_NO_BROADCAST_CONF,
    run_cases_concurrently,
    session_with,
)
from tickloom.queries import (
    alerts,
    alerts_sql,
    collectors,
    collectors_sql,
    exchanges,
    exchanges_sql,
    ingest,
    ingest_sql,
    reports,
    reports_sql,
    series,
    series_sql,
    store,
    store_sql,
    streams,
    streams_sql,
    summaries,
    summaries_sql,
)


def transferred_ticks(spark, data_dir):
    ticks_df = ingest.transfer_ticks(spark, data_dir)
    assert ticks_df.select("id").distinct().count() == ticks_df.count()
    return ticks_df.drop("id")


REFERENCE_SQL = {
    store.init_store: store_sql.STORE_INVENTORY,
    store.adhoc_sql_extract: store_sql.DAILY_OVERVIEW,
    store.latest_price_view: store_sql.DAILY_LAST_TICKS,
    store.price_trends_view: store_sql.PRICE_TRENDS,
    store.purge_old_logs: store_sql.PURGED_LOG_COUNTS,
    store.compact_ticks: store_sql.DISTINCT_QUOTES,
    ingest.collect_pages: ingest_sql.APPENDED_PAGE_TICKS,
    ingest.collect_saved_pages: ingest_sql.APPENDED_PAGE_TICKS,
    ingest.ingest_and_log_runs: ingest_sql.RUN_LOG,
    transferred_ticks: ingest_sql.TRANSFERRED_TICKS,
    ingest.load_staging_csv: ingest_sql.APPENDED_LINE_TICKS,
    ingest.extract_page_quotes: ingest_sql.PAGE_PRICE_TEXTS,
    ingest.quarantine_quote_lines: ingest_sql.REJECTED_LINES,
    ingest.collection_run_audit: ingest_sql.RUN_OUTCOMES,
    ingest.read_saved_pages: ingest_sql.LATEST_PAGES,
    ingest.write_staging_csv: ingest_sql.STAGING_LINES,
    ingest.read_price_extract: ingest_sql.EXTRACT_POINTS,
    ingest.constraint_violations: ingest_sql.CONSTRAINT_VIOLATIONS,
    summaries.daily_summary: summaries_sql.DAILY_BARS,
    summaries.daily_summary_upsert: summaries_sql.MERGED_BARS_FOR_DAY,
    summaries.weekly_summary_report: summaries_sql.STORED_BARS_FOR_WEEK,
    summaries.summarize_and_alert: summaries_sql.BARS_AND_TRIGGERED_ALERTS,
    summaries.scheduled_collect_and_summarize: summaries_sql.NIGHTLY_BARS_OF_PAGES,
    summaries.backfill_daily_summaries: summaries_sql.MERGED_BARS,
    summaries.refresh_late_summaries: summaries_sql.LATE_BARS,
    summaries.reconcile_summaries: summaries_sql.BAR_STATUSES,
    summaries.period_bars: summaries_sql.PERIOD_BARS,
    summaries.intraday_bars: summaries_sql.INTRADAY_BARS,
    reports.export_all_reports: reports_sql.REPORT_LINE_COUNTS,
    reports.report_price_3d: reports_sql.PRICES_LAST_3_DAYS,
    reports.report_price_7d: reports_sql.PRICES_LAST_7_DAYS,
    reports.report_daily_candles: reports_sql.DAILY_CANDLES,
    reports.report_legacy_candles: reports_sql.LEGACY_CANDLES,
    reports.report_price_time_scatter: reports_sql.PRICE_TIME_SCATTER,
    reports.report_daily_avg_change: reports_sql.DAILY_AVG_CHANGE,
    reports.report_daily_high_low: reports_sql.DAILY_HIGH_LOW,
    reports.report_market_cap: reports_sql.DAILY_MARKET_CAP,
    reports.report_volatility: reports_sql.DAILY_VOLATILITY,
    reports.report_hourly_profile: reports_sql.HOURLY_PROFILE,
    reports.report_change_heatmap: reports_sql.CHANGE_HEATMAP,
    alerts.check_price_alerts: alerts_sql.FIRING_RULES,
    alerts.load_alert_rules: alerts_sql.ACCEPTED_RULES,
    alerts.alert_first_trigger: alerts_sql.FIRST_TRIGGERS,
    alerts.alert_backtest: alerts_sql.RULE_BACKTEST,
    series.current_price: series_sql.CURRENT_PRICES,
    series.tick_changes: series_sql.TICK_CHANGES,
    series.hourly_price_grid: series_sql.HOURLY_GRID,
    series.fill_change_24h: series_sql.FILLED_CHANGES,
    series.time_weighted_average: series_sql.TIME_WEIGHTED_PRICES,
    series.chart_downsample: series_sql.CHART_TICKS,
    series.collection_gaps: series_sql.COLLECTION_GAPS,
    series.frozen_price_runs: series_sql.STALE_PRICE_RUNS,
    series.price_outliers: series_sql.PRICE_OUTLIERS,
    series.rolling_24h_stats: series_sql.ROLLING_24H_STATS,
    series.moving_average_crossings: series_sql.MOVING_AVERAGE_CROSSINGS,
    series.realized_volatility: series_sql.REALIZED_VOLATILITY,
    series.max_drawdown: series_sql.MAX_DRAWDOWNS,
    series.price_volume_correlation: series_sql.PRICE_VOLUME_CORRELATIONS,
    series.top_daily_movers: series_sql.TOP_MOVERS,
    series.market_cap_share: series_sql.MARKET_CAP_SHARES,
    collectors.collection_health: collectors_sql.DAILY_HEALTH,
    collectors.collection_outages: collectors_sql.OUTAGES,
    exchanges.upsert_exchanges: exchanges_sql.MERGED_EXCHANGES,
    exchanges.load_exchange_prices: exchanges_sql.FEED_VALIDATION_RESULTS,
    exchanges.repair_collection_gaps: exchanges_sql.GAP_FILLING_TICKS,
    exchanges.exchange_daily_bars: exchanges_sql.EXCHANGE_DAILY_BARS,
    exchanges.cross_exchange_spread: exchanges_sql.HOURLY_SPREADS,
    exchanges.consolidated_price: exchanges_sql.CONSOLIDATED_PRICES,
    exchanges.exchange_premium: exchanges_sql.EXCHANGE_PREMIUMS,
    streams.stream_collect_pages: ingest_sql.PAGE_TICKS,
    streams.stream_staging_csv: streams_sql.LOADED_LINES,
    streams.stream_exchange_prices: exchanges_sql.VALID_QUOTES,
    streams.stream_daily_summary: streams_sql.NIGHTLY_BARS,
    streams.stream_summary_upsert: streams_sql.CURRENT_BARS,
    streams.stream_price_alerts: alerts_sql.FIRING_RULES_WITH_TIME,
    streams.stream_sliding_24h: streams_sql.SLIDING_BARS,
    streams.stream_tick_bursts: streams_sql.TICK_BURSTS,
    streams.stream_price_jumps: streams_sql.PRICE_JUMPS,
    streams.stream_exchange_divergence: streams_sql.EXCHANGE_DIVERGENCES,
}

# Run the edge-case dataset as if at scale: hot groups are chunked and lookups use shuffle joins.
DATASETS = {
    "small_dir": {},
    "awkward_dir": SMALL_CHUNK_NO_BROADCAST_CONF,
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def results(request, spark):
    data_dirs = {name: request.getfixturevalue(name) for name in DATASETS}

    def run_case(case):
        query, dataset = case
        result_df = query(session_with(spark, DATASETS[dataset]), data_dirs[dataset])
        return (dict(result_df.dtypes), collect_rows(result_df)), run_sql(
            data_dirs[dataset], REFERENCE_SQL[query]
        )

    return run_cases_concurrently(request, run_case)


@pytest.mark.parametrize(
    "case",
    [(query, dataset) for dataset in DATASETS for query in REFERENCE_SQL],
    ids=lambda case: f"{case[0].__name__}-{case[1]}",
)
def test_query_matches_reference_sql(results, empty_dir, case):
    (dtypes, rows), (expected_columns, expected_rows) = results[case].result()
    assert list(dtypes) == expected_columns
    assert list(dtypes.values()) == sql_types(empty_dir, REFERENCE_SQL[case[0]])
    assert_same_rows(rows, expected_rows)
    assert rows or case[1] != "awkward_dir"
