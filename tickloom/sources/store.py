"""The price store: a folder of tables, extracts, staging files and stream checkpoints."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import STORE_TABLES, TableSpec
from tickloom.sources.files import FileSystem
from tickloom.sources.table import SCHEMA_FILE, WRITE_COLUMN, Table


class Store:
    """A price store at ``root``. The file system must support atomic directory renames.

    ``base`` maps table names to their initial data, which is read in place. The store persists
    only what jobs add or change, so it must always be opened with the same ``base``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._base = dict(base or {})

    def open(self, spec: TableSpec) -> Table:
        """Open a table for writing, creating it if missing and completing any interrupted commit."""
        return Table(self.spark, self.root, spec, self._base.get(spec.name)).prepare()

    def read(
        self, spec: TableSpec, first: date = date.min, last: date = date.max
    ) -> DataFrame:
        """Read a table, pruning partitions outside the dates ``first`` to ``last`` where possible.

        Rows outside that range may still be returned. A missing table reads as empty.
        """
        table = Table(self.spark, self.root, spec, self._base.get(spec.name))
        if spec.name in self._base and table.is_new():
            return self._base[spec.name]
        return table.read(table.partitions(first, last))

    def side_tables(self) -> dict[str, DataFrame]:
        """Read all tables other than the six core ones: quarantines, logs and streaming outputs."""
        fs = FileSystem(self.spark, self.root)
        tables = {}
        for name in set(fs.children(self.root)) - {spec.name for spec in STORE_TABLES}:
            path = f"{self.root}/{name}"
            if fs.exists(f"{path}/{SCHEMA_FILE}"):
                schema = fs.read_text(f"{path}/{SCHEMA_FILE}")
                tables[name] = (
                    self.spark.read.schema(schema).parquet(path).drop(WRITE_COLUMN)
                )
        return tables

    def extract_path(self, name: str) -> str:
        return f"{self.root}/extracts/{name}"

    def staging_path(self, name: str) -> str:
        return f"{self.root}/staging/{name}"

    def checkpoint_path(self, stream_name: str) -> str:
        return f"{self.root}/_checkpoints/{stream_name}"
