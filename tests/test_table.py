"""Tests for table layout, constraints and recovery from a failure at any stage of a write."""

from __future__ import annotations

import itertools
import threading
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support.compare import list_data_files, collect_rows
from tests.support.data import frame
from tickloom.plans.writes import insert_if_absent, replace_groups, upsert
from tickloom.schemas import TableSpec
from tickloom.session import materialize, scratch_scope, get_shared_folder
from tickloom.sources.files import FileSystem
from tickloom.sources.store import Store

NOTES = TableSpec(
    name="notes",
    columns={
        "id": "bigint",
        "noted_on": "date",
        "note": "string",
        "is_open": "boolean",
        "created_at": "timestamp_ntz",
    },
    key=("noted_on",),
    required=("id", "noted_on"),
    defaults={"is_open": True},
    time_column="noted_on",
)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


def create_notes_df(spark, notes_by_day):
    rows = [(10 * day, date(2024, 1, day), note) for day, note in notes_by_day.items()]
    return frame(spark, {"id": "bigint", "noted_on": "date", "note": "string"}, rows)


def days(*days_of_month):
    return [date(2024, 1, day) for day in days_of_month]


def read_notes(table):
    return sorted(
        (noted_on.day, note)
        for noted_on, note in collect_rows(table.read(), "noted_on", "note")
    )


WRITE_CASES = {
    "append": (
        lambda table: table.append(
            create_notes_df(table.spark, {1: "added", 4: "added"})
        ),
        [(1, "added"), (1, "old"), (2, "old"), (3, "old"), (4, "added")],
    ),
    "replace": (
        lambda table: table.replace(
            create_notes_df(table.spark, {2: "new"}), days(1, 2)
        ),
        [(2, "new"), (3, "old")],
    ),
}


@pytest.mark.parametrize("kind", WRITE_CASES)
def test_write_is_atomic_when_interrupted_at_any_rename(
    spark, tmp_path, monkeypatch, kind
):
    write, committed_rows = WRITE_CASES[kind]
    original_move = FileSystem.move
    monkeypatch.setattr("tickloom.sources.table.READER_PATIENCE_SECONDS", 0)
    for allowed_moves in itertools.count():
        store = Store(spark, str(tmp_path / str(allowed_moves)))
        table = store.open(NOTES)
        table.append(create_notes_df(spark, dict.fromkeys([1, 2, 3], "old")))
        remaining_moves = iter(range(allowed_moves))

        def move_or_fail(fs, source, target, remaining_moves=remaining_moves):
            if next(remaining_moves, None) is None:
                raise SimulatedJobFailure
            original_move(fs, source, target)

        with monkeypatch.context() as patched:
            patched.setattr(FileSystem, "move", move_or_fail)
            try:
                write(table)
                break
            except SimulatedJobFailure:
                pass
        if allowed_moves:
            with pytest.raises(RuntimeError, match="being written"):
                store.read(NOTES)
        expected = (
            committed_rows if allowed_moves else [(1, "old"), (2, "old"), (3, "old")]
        )
        assert read_notes(store.open(NOTES)) == expected
    assert allowed_moves >= 5 and read_notes(table) == committed_rows


def test_reader_waits_for_pending_commit(spark, store):
    table = store.open(NOTES)
    table.append(create_notes_df(spark, {1: "a"}))
    latest_path = Path(store.root, "_writes", "notes", "latest")
    pending_path = latest_path.rename(latest_path.with_name("pending"))
    threading.Timer(0.5, pending_path.rename, [latest_path]).start()
    assert read_notes(table) == [(1, "a")] and not pending_path.exists()


def test_table_is_plain_partitioned_parquet_and_retains_replaced_files(spark, store):
    table = store.open(NOTES)
    table.append(create_notes_df(spark, {1: "a", 2: "b"}))
    original_file_names = {path.name for path in list_data_files(store.root)}
    table.replace(create_notes_df(spark, {2: "c"}), days(2))
    assert collect_rows(
        spark.read.parquet(table.path).where("day = '2024-01-02'"), "note"
    ) == [("c",)]
    assert len(store.read(NOTES, first=date(2024, 1, 2)).inputFiles()) == 1
    assert original_file_names < {path.name for path in list_data_files(store.root)}


def test_write_adds_one_directory_of_sorted_files_per_partition(spark, store):
    table = store.open(replace(NOTES, sort_by=("note",)))
    columns = (
        "id",
        "date_add('2024-01-01', int(id % 2)) AS noted_on",
        "md5(string(id)) AS note",
    )
    for _ in range(2):
        table.append(spark.range(500).selectExpr(*columns))
    assert len(list(Path(table.path).glob("day=*/write=*"))) == 4
    for file in list_data_files(table.path):
        stored_notes = pq.ParquetFile(file).read()["note"].to_pylist()
        assert stored_notes == sorted(stored_notes)


def test_null_in_required_column_fails_entire_write(spark, store):
    table = store.open(NOTES)
    df = frame(
        spark, {"id": "bigint", "noted_on": "date"}, [(1, date(2024, 1, 1)), (2, None)]
    )
    with pytest.raises(PySparkException, match="notes.noted_on is null"):
        table.append(df)
    assert store.open(NOTES).read().isEmpty()


def test_write_conflict_rejects_stale_writer(spark, store):
    stale_writer = store.open(NOTES)
    first_writer = store.open(NOTES)
    first_writer.append(create_notes_df(spark, {1: "first"}))
    with pytest.raises(RuntimeError, match="another job"):
        stale_writer.append(create_notes_df(spark, {1: "second"}))
    assert read_notes(store.open(NOTES)) == [(1, "first")]


def test_open_rejects_schema_mismatch_and_non_table_directory(store):
    store.open(NOTES)
    with pytest.raises(ValueError, match="another schema"):
        store.open(replace(NOTES, columns={"id": "string"}))
    Path(store.root, "photos").mkdir()
    with pytest.raises(ValueError, match="not a table"):
        store.open(replace(NOTES, name="photos"))


def test_upsert_preserves_ids_applies_nulls_and_rewrites_only_changed_partitions(
    spark, store
):
    table = store.open(NOTES)
    table.append(create_notes_df(spark, {1: "same", 2: "old"}))
    unchanged_files = list_data_files(f"{table.path}/day=2024-01-01")
    updates_df = create_notes_df(spark, {1: "same", 2: None, 3: "new"}).drop("id")
    assert sorted(collect_rows(upsert(table, updates_df), "outcome")) == [
        ("inserted",),
        ("updated",),
    ]
    stored_df = table.read().selectExpr(
        "id", "note", "is_open", "created_at IS NOT NULL"
    )
    assert sorted(collect_rows(stored_df)) == [
        (10, "same", True, False),
        (20, None, True, False),
        (21, "new", True, True),
    ]
    files = list_data_files(table.path)
    assert upsert(table, updates_df).isEmpty()
    assert unchanged_files < files == list_data_files(table.path)


def test_insert_only_upsert_does_not_rewrite_files(spark, store):
    table = store.open(replace(NOTES, period="month"))
    table.append(create_notes_df(spark, {1: "same"}))
    files = list_data_files(table.path)
    upsert(table, create_notes_df(spark, {1: "same", 2: "new"}).drop("id"))
    assert read_notes(table) == [(1, "same"), (2, "new")] and files < list_data_files(
        table.path
    )


def test_replace_groups_deletes_empty_groups_and_appends_new_groups(spark, store):
    table = store.open(replace(NOTES, period="month"))
    table.append(create_notes_df(spark, {1: "stays", 2: "goes"}))
    files = list_data_files(table.path)
    new_group_df = create_notes_df(spark, {3: "comes"})
    replace_groups(table, new_group_df, new_group_df.select("note"), days(1))
    assert files < list_data_files(table.path)
    replace_groups(
        table,
        table.read([]),
        create_notes_df(spark, {2: "goes"}).select("note"),
        days(1),
    )
    assert read_notes(table) == [(1, "stays"), (3, "comes")]


def test_generated_ids_exceed_existing_explicit_ids(spark, store):
    table = store.open(NOTES)
    insert_if_absent(
        table,
        create_notes_df(spark, {1: "numbered"}).drop("id"),
        number_by=["noted_on"],
    )
    insert_if_absent(table, create_notes_df(spark, {1: "known", 5: "own id"}))
    insert_if_absent(
        table,
        create_notes_df(spark, {2: "numbered"}).drop("id"),
        number_by=["noted_on"],
    )
    assert sorted(collect_rows(table.read(), "id")) == [(1,), (50,), (51,)]


def test_base_rows_are_read_in_place_until_partition_is_replaced(spark, store):
    store = Store(
        spark, store.root, {"notes": create_notes_df(spark, {1: "a", 2: "b", 3: "c"})}
    )
    insert_if_absent(
        store.open(NOTES),
        create_notes_df(spark, {1: "known", 4: "d"}).drop("id"),
        None,
        ["note"],
    )
    upsert(
        store.open(NOTES), create_notes_df(spark, {2: "changed"}).drop("id"), days(2)
    )
    store.open(NOTES).replace(create_notes_df(spark, {}), days(3))
    stored_rows = collect_rows(store.read(NOTES), "id", "note")
    assert sorted(stored_rows) == [(10, "a"), (20, "changed"), (31, "d")]
    assert spark.read.parquet(store.open(NOTES).path).count() == 2


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope(spark):
        file = materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        assert (
            file.startswith(spark.conf.get("spark.checkpoint.dir"))
            and Path(file).exists()
        )
    assert not Path(file).exists() and Path(get_shared_folder(spark)).exists()
    assert outer_scope_df.count() == 3
