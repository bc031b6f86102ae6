"""Batch and streaming readers for datasets.

A dataset is a folder with one Parquet file or folder, ``NAME.parquet``, per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tickloom.schemas import DATASET_TABLES, EXCHANGE_PRICES, STORE_TABLES, to_ddl
from tickloom.sources.files import require_input

# Approximate micro-batch size when processing a backlog.
BYTES_PER_BATCH = 256 * 2**30


def read_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder using the declared schema of table ``name``."""
    require_input(spark, path, name)
    return (
        spark.read.schema(to_ddl(DATASET_TABLES[name]))
        .parquet(path)
        .select(*DATASET_TABLES[name])
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a dataset."""
    return read_files(spark, f"{data_dir}/{name}.parquet", name)


def read_validated_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the dataset's store tables that can be loaded as is: all but the raw exchange feed."""
    table_names = (spec.name for spec in STORE_TABLES if spec is not EXCHANGE_PRICES)
    return {name: read_table(spark, data_dir, name) for name in table_names}


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader with bounded micro-batches and no effective file age limit."""
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return reader.option("maxFilesPerTrigger", files_per_batch)


def stream_folder(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema of table ``name``.

    File lookup is recursive, so an append-only store table can also be used as the source.
    """
    reader = _stream_reader(spark, files_per_batch)
    return reader.schema(to_ddl(DATASET_TABLES[name])).parquet(
        folder, recursiveFileLookup=True
    )


def read_delivered(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch-read all rows in a :func:`stream_folder` source, whether processed or still pending."""
    return spark.read.schema(to_ddl(DATASET_TABLES[name])).parquet(
        folder, recursiveFileLookup=True
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream table ``name`` from a dataset, oldest file first."""
    # The file stream source accepts a single file only if its path is a glob pattern.
    return stream_folder(spark, f"{data_dir}/{{{name}.parquet}}", name)
