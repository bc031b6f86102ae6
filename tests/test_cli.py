"""Test the CLI using the shared test Spark session."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest

from tests.support.compare import read_text_lines
from tests.support.data import at, make_tick, write_dataset
from tickloom import cli
from tickloom.queries.catalog import all_queries


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_spark", lambda: spark)


def test_builds_daily_bar_and_chart_extract_from_pages(store, tmp_path):
    # The pages are synthetic. Their partition directories encode the fetch time.
    for fetched_at, html in (
        (1709946000, "<b>$1,200.50</b>"),
        (1709949600, '{"price":"1300"}'),
    ):
        partition_dir = tmp_path / "pages" / "symbol=A" / f"fetched={fetched_at}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "page.html").write_text(html)
    cli.main(["init", store.root])
    cli.main(["collect", store.root, str(tmp_path / "pages"), "--text"])
    cli.main(["summarize", store.root, "all", "2024-03-09"])
    cli.main(["report", store.root, "1", "--now", "2024-03-10"])
    cli.main(
        [
            "sql",
            store.root,
            "WITH b AS (FROM daily_summaries) SELECT price_change FROM b",
        ]
    )
    assert read_text_lines(store.extract_path("price_3d")) == [
        "A\t1709946000\t1200.50000000",
        "A\t1709949600\t1300.00000000",
    ]
    assert read_text_lines(store.extract_path("adhoc")) == ["99.5000"]


def test_load_and_maintenance_commands_run_against_same_store(store, tmp_path):
    tables = {
        "price_ticks": [make_tick(n, at(), 3, created_at=at(days=1)) for n in (1, 2)],
        "price_alerts": [(1, "A", "ABOVE", Decimal(2), True)],
        "collection_logs": [(1, 1, at(days=-40), "FAILED"), (2, 1, at(), "SUCCESS")],
        "alert_imports": [(2, "A", "BELOW", "1")],
        "exchange_updates": [(1, "Desk", None, None, True, at())],
        "exchange_prices": [(1, 1, "A", at(), Decimal(4))],
    }
    data_dir = write_dataset(tmp_path / "data", tables)
    for command, *arguments in (
        ["init", "--dataset", data_dir],
        ["load-rules", f"{data_dir}/alert_imports.parquet"],
        ["load-listings", f"{data_dir}/exchange_updates.parquet"],
        ["load-feed", f"{data_dir}/exchange_prices.parquet"],
        ["backfill", "--late-since", "2024-03-01"],
        ["backfill"],
        ["mark-triggers"],
        ["repair-gaps"],
        ["compact"],
        ["superseded"],
        ["purge-logs", "--now", "2024-03-10"],
        [
            "stream",
            "divergence",
            f"{store.root}/exchange_prices",
            f"{store.root}/price_ticks",
        ],
    ):
        cli.main([command, store.root, *arguments])
    single_row_sources = (
        "price_alerts WHERE id = 2",
        "price_alerts WHERE triggered_at IS NOT NULL",
        "daily_summaries",
        "compact_ticks",
        "collection_logs",
        "exchange_divergences",
    )
    count_sql = " UNION ALL ".join(
        f"SELECT count(*) FROM {source}" for source in single_row_sources
    )
    cli.main(["sql", store.root, count_sql])
    assert read_text_lines(store.extract_path("adhoc")) == ["1"] * len(
        single_row_sources
    )


def test_loads_user_supplied_exchange_and_quote_csv_files(store, tmp_path):
    (tmp_path / "desks.csv").write_text(
        "name,website_url\nMade-up Desk,https://example.org\n"
    )
    (tmp_path / "quotes.csv").write_text("2024-03-09 00:00:00,1.5,,,\n")
    cli.main(["init", store.root, "--exchanges", str(tmp_path / "desks.csv")])
    options = ["--symbol", "A", "--collector", "3"]
    cli.main(["stream", store.root, "lines", str(tmp_path / "quotes.csv"), *options])
    tables = "exchanges, price_ticks, collection_logs"
    cli.main(
        [
            "sql",
            store.root,
            f"SELECT name, is_active, symbol, collector_id FROM {tables}",
        ]
    )
    assert read_text_lines(store.extract_path("adhoc")) == ["Made-up Desk\ttrue\tA\t3"]


def test_query_command_writes_all_rows(spark, small_dir, tmp_path):
    cli.main(["query", "tick_changes", small_dir, "--out", str(tmp_path / "out")])
    ticks_df = spark.read.parquet(f"{small_dir}/price_ticks.parquet")
    assert spark.read.parquet(str(tmp_path / "out")).count() == ticks_df.count()


def test_list_command_describes_every_query(capsys):
    cli.main(["list"])
    output = capsys.readouterr().out
    assert all(f"  {name}: " in output for name in all_queries())


@pytest.mark.parametrize(
    ("command", "arguments", "message"),
    [
        ("summarize", ["monthly"], "invalid choice"),
        ("report", ["11"], "unknown report"),
        ("sql", ["SELECT nope FROM price_ticks"], "`nope` cannot be resolved"),
        ("load-lines", ["/absent", "--text"], "no staging files at /absent"),
        ("stream", ["divergence", "/only-one"], "exchange_prices, price_ticks"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    store, capsys, command, arguments, message
):
    Path(store.root).mkdir()
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, store.root, *arguments])
    assert exc_info.value.code == 2 and message in capsys.readouterr().err


def test_report_fails_when_store_does_not_exist(store, capsys):
    with pytest.raises(SystemExit):
        cli.main(["report", store.root])
    assert "no store at" in capsys.readouterr().err and not Path(store.root).exists()
