"""Loading staging files preserves their order without keeping paths or raw text on valid rows."""

from __future__ import annotations

from tests.support.compare import collect_rows
from tests.support.sessions import session_with
from tickloom.plans import collection
from tickloom.sources.store import Store


def test_load_breaks_ties_by_file_and_line_without_retaining_path_or_raw_line(
    spark, tmp_path, monkeypatch
):
    # Synthetic lines, with one deliberately malformed line per file.
    partition_dir = tmp_path / "staging" / "symbol=A"
    partition_dir.mkdir(parents=True)
    for file_index in range(4):
        lines = (
            f"2024-03-09 00:00:00,{file_index * 20 + n},-1.5,7,\r\n" for n in range(20)
        )
        (partition_dir / f"{file_index}.csv").write_text("".join(lines) + "broken\n")
    captured_dfs = []
    original_store_lines = collection.store_lines

    def spy_store_lines(store, validated_df, collector_id):
        captured_dfs.append(validated_df)
        return original_store_lines(store, validated_df, collector_id)

    monkeypatch.setattr(collection, "store_lines", spy_store_lines)
    small_split_session = session_with(
        spark, {"spark.sql.files.maxPartitionBytes": "300"}
    )
    store = Store(small_split_session, str(tmp_path / "store"))
    ticks_df = collection.load_files(store, str(partition_dir.parent))

    expected = [(n + 1, "A", n % 20 + 1, n) for n in range(80)]
    assert (
        sorted(collect_rows(ticks_df, "id", "symbol", "line_no", "price_usd"))
        == expected
    )
    assert (
        collect_rows(store.read(collection.LINE_QUARANTINE), "raw_line")
        == [("broken",)] * 4
    )
    assert "path" not in captured_dfs[0].columns
    assert set(collect_rows(captured_dfs[0], "raw_line")) == {(None,), ("broken",)}
