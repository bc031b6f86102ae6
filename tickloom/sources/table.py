"""Tables stored as plain folders of Parquet files, partitioned by day, week or month.

Spark's append and overwrite modes can lose or duplicate rows if a job fails while committing, so
writes are staged in ``_writes/TABLE`` next to the table. Once all rows are written, one rename
marks the write as *pending*, and one more per partition moves it into the table. A failure before
the first rename changes nothing; after it, the next job to open the table completes the commit.
Superseded files are never deleted: they are archived under ``old`` in the replacing write's folder.

A table supports one writer at a time. If another job has committed since the table was opened,
the write fails without changing the table.
"""

from __future__ import annotations

import json
import time
from collections.abc import Collection, Mapping
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, count, explode, lit, trunc

from tickloom.functions.clock import date_array, date_of
from tickloom.schemas import TableSpec, to_ddl
from tickloom.sources.files import FileSystem, unique_name

# Marks a folder as a table and stores its declared schema.
SCHEMA_FILE = "_schema"

# Partition column that gives each write its own subfolder within a date partition.
WRITE_COLUMN = "write"

# Timeout for readers waiting on a pending commit.
READER_PATIENCE_SECONDS = 60

# Partition for rows with a null timestamp, and for all rows of a table without a time column.
_DEFAULT_PARTITION_DATE = date(1970, 1, 1)

_ROWS_PER_FILE = 4_000_000
_SMALL_WRITE_ROWS = 200_000


class Table:
    """A table in a store. Each partition is identified by the start date of its period.

    ``base`` is the table's initial data. Each base partition is read in place until a write
    overwrites it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        base: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._base = base
        self._files = FileSystem(spark, root)
        self._writes = f"{root}/_writes/{spec.name}"
        self._pending = f"{self._writes}/pending"
        self._latest = f"{self._writes}/latest"
        self._last_seen_write: str | None = None

    def prepare(self) -> Table:
        """Create the table or validate its existing schema, then complete any interrupted commit."""
        schema_ddl = to_ddl(self.spec.stored_columns)
        if not self._files.exists(self.path):
            temp_dir = f"{self._writes}/draft-{unique_name()}"
            self._files.write_text(f"{temp_dir}/{SCHEMA_FILE}", schema_ddl)
            self._files.move(temp_dir, self.path)
        elif not self._files.exists(f"{self.path}/{SCHEMA_FILE}"):
            raise ValueError(f"{self.path} exists but is not a table of a store")
        elif self._files.read_text(f"{self.path}/{SCHEMA_FILE}") != schema_ddl:
            raise ValueError(
                f"{self.path} was created with another schema than: {schema_ddl}"
            )
        if self._files.exists(self._pending):
            self._finish_pending()
        self._last_seen_write = self._last_write()
        return self

    def is_new(self) -> bool:
        """Return whether the table has no committed writes."""
        return not self._files.exists(self._latest)

    def partition(self, time_col: Column | str | None = None) -> Column:
        """Return the partition date for ``time_col``, which defaults to the table's time column."""
        if self.spec.time_column is None:
            return lit(_DEFAULT_PARTITION_DATE)
        day = date_of(self.spec.time_column if time_col is None else time_col)
        start = day if self.spec.period == "day" else trunc(day, self.spec.period)
        return coalesce(start, lit(_DEFAULT_PARTITION_DATE))

    def partition_of(self, day: date) -> date:
        """Return the start date of the partition containing ``day``."""
        offset_days = {"day": 0, "week": day.weekday(), "month": day.day - 1}[
            self.spec.period
        ]
        return day - timedelta(days=offset_days)

    def partitions_of(
        self, rows: DataFrame, time_col: Column | str | None = None
    ) -> dict[date, int]:
        """Count ``rows`` per partition. The collected result has at most one entry per period."""
        return dict(rows.groupBy(self.partition(time_col)).count().collect())

    def partitions(self, first: date = date.min, last: date = date.max) -> set[date]:
        """Return the existing partitions that overlap the date range ``first`` to ``last``."""
        existing = {
            *map(self._partition_of_child, self._children(None)),
            *self._in_base(),
        }
        return {
            start for start in existing if self.partition_of(first) <= start <= last
        }

    def holds_any(self, partitions: Collection[date]) -> bool:
        """Return whether any of ``partitions`` exists in the table."""
        return not self.partitions().isdisjoint(partitions)

    def read(self, partitions: Collection[date] | None = None) -> DataFrame:
        """Read the current rows of ``partitions`` (default: all), without listing other partitions."""
        self._await_pending()
        columns = self.spec.stored_columns
        if folders := [f"{self.path}/{child}" for child in self._children(partitions)]:
            rows = self.spark.read.schema(to_ddl(columns)).parquet(
                *folders, recursiveFileLookup=True
            )
        else:
            null_exprs = (
                f"cast(NULL AS {dtype}) {name}" for name, dtype in columns.items()
            )
            rows = self.spark.range(0).selectExpr(*null_exprs).limit(0)
        if base_partitions := [
            day for day in self._in_base() if partitions is None or day in partitions
        ]:
            partition_filter = array_contains(
                date_array(base_partitions), self.partition()
            )
            rows = rows.unionByName(
                self._base.where(partition_filter), allowMissingColumns=True
            )
        return rows

    def last_id(self) -> int:
        """Return an upper bound on stored IDs, from the latest commit record when available."""
        if self.is_new():
            return max([0, *self._base_ids.values()])
        max_id = self._record(self._latest)["last_id"]
        if max_id is None:
            max_id = self.read().agg(F.max("id")).first()[0]
        return max(max_id or 0, 0)

    def note(self) -> Mapping:
        """Return the latest write's custom metadata, which is committed atomically with its rows."""
        return {} if self.is_new() else self._record(self._latest)["note"]

    def load(self, rows: DataFrame) -> None:
        """Populate a new table with rows that already have IDs."""
        row_count, last_id = rows.agg(count("*"), F.max("id")).first()
        self.append(rows, row_count, last_id)

    def append(
        self,
        rows: DataFrame,
        row_count: int | None = None,
        last_id: int | None = None,
        note: Mapping | None = None,
    ) -> None:
        """Append ``rows`` atomically. Pass ``row_count`` and ``last_id``, if known, to save work."""
        self._commit(rows, (), row_count, {"last_id": last_id, "note": note or {}})

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[date] | None = None,
        last_id: int | None = None,
        note: Mapping | None = None,
    ) -> None:
        """Truncate ``partitions`` (default: all) and insert ``rows`` in a single commit."""
        to_overwrite = self.partitions() if partitions is None else partitions
        self._commit(rows, to_overwrite, None, {"last_id": last_id, "note": note or {}})

    @cached_property
    def _base_ids(self) -> dict[date, int]:
        """The maximum ID in each partition of the base data."""
        if self._base is None:
            return {}
        return dict(self._base.groupBy(self.partition()).agg(F.max("id")).collect())

    def _in_base(self) -> set[date]:
        """Return the base partitions that have not been overwritten."""
        if self._base is None or self.is_new():
            return set(self._base_ids)
        return set(map(date.fromisoformat, self._record(self._latest)["in_base"]))

    def _partition_of_child(self, child: str) -> date:
        if self.spec.time_column is None:
            return _DEFAULT_PARTITION_DATE
        return date.fromisoformat(child.removeprefix(f"{self.spec.period}="))

    def _children(self, partitions: Collection[date] | None) -> list[str]:
        """List the folders for ``partitions``, or the per-write folders if there is no time column."""
        children = self._files.children(self.path)
        if partitions is None:
            return children
        return [
            child for child in children if self._partition_of_child(child) in partitions
        ]

    def _await_pending(self) -> None:
        deadline = time.monotonic() + READER_PATIENCE_SECONDS
        while self._files.exists(self._pending):
            if time.monotonic() >= deadline:
                raise RuntimeError(
                    f"{self.path} is being written; if that job died, run it again"
                )
            time.sleep(0.2)

    def _last_write(self) -> str | None:
        return None if self.is_new() else self._record(self._latest)["name"]

    def _record(self, write_dir: str) -> dict:
        return json.loads(self._files.read_text(f"{write_dir}/record.json"))

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Apply the declared types and defaults; a null in a required column fails the write."""
        spec = self.spec
        columns = self.spec.stored_columns
        input_cols = rows.columns
        defaults = {
            name: lit(spec.defaults.get(name))
            for name in columns
            if name not in input_cols
        }
        null_checks = {
            name: f"coalesce({name}, raise_error('{spec.name}.{name} is null'))"
            for name in spec.required
        }
        return rows.withColumns(defaults).selectExpr(
            *(
                f"cast({null_checks.get(name, name)} AS {dtype}) {name}"
                for name, dtype in columns.items()
            )
        )

    def _write_files(
        self, rows: DataFrame, folder: str, write_id: str, row_count: int | None
    ) -> None:
        partition_cols = []
        if self.spec.time_column is not None:
            partition_cols = [self.spec.period]
            rows = rows.withColumn(self.spec.period, self.partition())
            if row_count is not None and row_count <= _SMALL_WRITE_ROWS:
                # Rebalancing would coalesce a small write into one task that writes every file.
                rows = rows.repartition(
                    self.spark.sparkContext.defaultParallelism, *partition_cols
                )
            else:
                rows = rows.hint("rebalance", *partition_cols)
        # Spark would optimize a plain literal out of the sort, then sort by partition columns only.
        rows = rows.withColumn(WRITE_COLUMN, explode(lit([write_id])))
        rows = rows.sortWithinPartitions(
            *partition_cols, WRITE_COLUMN, *self.spec.sort_by
        )
        writer = rows.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
        writer.parquet(folder, partitionBy=[*partition_cols, WRITE_COLUMN])

    def _commit(
        self,
        rows: DataFrame,
        to_overwrite: Collection[date],
        row_count: int | None,
        metadata: Mapping,
    ) -> None:
        write_id = unique_name()
        temp_dir = f"{self._writes}/draft-{write_id}"
        record = {
            "name": write_id,
            "superseded": self._children(to_overwrite) if to_overwrite else [],
            "in_base": sorted(map(str, self._in_base().difference(to_overwrite))),
            **metadata,
        }
        self._write_files(self._conform(rows), f"{temp_dir}/new", write_id, row_count)
        self._files.write_text(f"{temp_dir}/record.json", json.dumps(record))
        if self._last_write() != self._last_seen_write:
            raise RuntimeError(
                f"another job changed {self.path} meanwhile; run this one again"
            )
        self._files.move(temp_dir, self._pending)
        self._finish_pending()
        self._last_seen_write = write_id

    def _finish_pending(self) -> None:
        """Move the pending write into the table. Every step is safe to retry after a failure."""
        fs = self._files
        new_dir = f"{self._pending}/new"
        old_dir = f"{self._pending}/old"
        record = self._record(self._pending)
        to_archive = set(record["superseded"]) - set(fs.children(old_dir))
        if to_archive:
            fs.make_folder(old_dir)
        for child in sorted(to_archive):
            fs.move(f"{self.path}/{child}", f"{old_dir}/{child}")
        existing = set(fs.children(self.path))
        for child in fs.children(new_dir):
            folder = (
                f"{child}/{WRITE_COLUMN}={record['name']}"
                if child in existing
                else child
            )
            if fs.exists(f"{new_dir}/{folder}"):
                fs.move(f"{new_dir}/{folder}", f"{self.path}/{folder}")
        if previous_write_id := self._last_write():
            fs.move(self._latest, f"{self._writes}/{previous_write_id}")
        fs.move(self._pending, self._latest)
