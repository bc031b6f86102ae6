"""Test that the CLI writes the result of the selected query."""

from __future__ import annotations

from tests.support.compare import assert_same_rows, collect_rows
from tickloom.llm import queries
from tickloom.llm.__main__ import main


def test_cli_writes_full_query_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "licenses")
    main(["license_scan", small_dir, output_path])
    expected = collect_rows(queries.license_scan(spark, small_dir))
    assert_same_rows(collect_rows(spark.read.parquet(output_path)), expected)
