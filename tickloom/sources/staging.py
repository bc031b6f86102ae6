"""Read and write the staging CSV files used to transfer quotes between collectors and stores.

Each line is ``time,price,change_24h,market_cap,volume_24h``, with no header or quoting. Nulls are
written as empty fields. Files are partitioned by symbol into ``symbol=NAME`` folders.
"""

from __future__ import annotations

from datetime import tzinfo

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    lpad,
    monotonically_increasing_id,
    substring_index,
    unix_seconds,
)

from tickloom.functions.clock import COLLECTOR_ZONE, from_epoch_seconds
from tickloom.functions.text import format_value
from tickloom.operators.ordered import CHUNK, OrderedRows, sum_fold
from tickloom.operators.skew import lookup_join, get_shuffle_partitions, get_task_count
from tickloom.schemas import QUOTE_COLUMNS, QUOTE_LINES
from tickloom.session import materialize
from tickloom.sources.extracts import read_extract, write_extract
from tickloom.sources.files import require_input
from tickloom.sources.symbol_files import (
    max_encoded_symbol_length,
    read_symbol_files,
    parse_symbol_from_path,
    write_symbol_files,
)


def write_staging_files(quotes: DataFrame, folder: str, id_column: str = "id") -> None:
    """Overwrite ``folder`` with one staging line per quote, ordered by time and ``id_column``.

    A hot symbol is split across tasks, and its file paths sort in the same order.
    """
    quotes, order_by = quotes.select(id_column, "symbol", *QUOTE_COLUMNS), [
        "tick_time",
        id_column,
    ]
    fields = {
        name: format_value(col(name), quotes.schema[name].dataType)
        for name in QUOTE_COLUMNS
    }
    fields["tick_time"] = substring_index(fields["tick_time"], ".", 1)
    line = concat_ws(",", *(coalesce(field, lit("")) for field in fields.values()))

    symbol_counts = quotes.groupBy("symbol").count()
    total_rows = coalesce(F.sum("count"), lit(0))
    row_count, max_group_size, max_symbol_length = symbol_counts.agg(
        total_rows, F.max("count"), max_encoded_symbol_length()
    ).first()
    series = OrderedRows.of(quotes, ["symbol"], order_by, row_count, max_group_size)
    # Keep parallelism high for small inputs: cost depends on file count as much as on file size.
    task_count = max(
        get_shuffle_partitions(quotes.sparkSession),
        get_task_count(quotes.sparkSession, row_count),
    )
    chunks = series.rows.repartition(task_count, "symbol", CHUNK)
    chunks = chunks.withColumn("chunk", lpad(col(CHUNK).cast("string"), 9, "0"))
    subfolders = ["chunk"] if series.has_hot_groups else []
    write_symbol_files(chunks, folder, line, max_symbol_length, order_by, subfolders)


def read_staging_lines(
    spark: SparkSession, source: str | list[str], symbol: str | None = None
) -> DataFrame:
    """Read staging lines without line numbers. Files are read in splits, so any size works."""
    return read_symbol_files(spark, source, "staging files", symbol, whole=False)


def read_staging_files(
    spark: SparkSession,
    source: str | list[str],
    symbol: str | None = None,
    zone: tzinfo = COLLECTOR_ZONE,
) -> DataFrame:
    """Read unvalidated staging lines with the ``quote_lines`` schema plus ``path`` and ``split_no``.

    A line's number is its position in its split plus the line count of the file's earlier splits.
    ``split_no`` increases with path and split offset, so lines can be sorted without their paths.
    """
    # Generated IDs are consecutive within a task; materializing keeps them stable.
    lines = read_staging_lines(spark, source, symbol).drop("symbol")
    lines = materialize(lines.withColumn("place", monotonically_increasing_id()))
    splits = lines.groupBy("file_id", "split", "path", "modified").agg(
        F.max("place").alias("last_place"), count("*").alias("lines")
    )
    splits = materialize(splits)
    ordered_splits = OrderedRows.of(
        splits, [], ["path", "file_id", "split"], splits.count()
    )
    splits = ordered_splits.through(split_no=sum_fold(lit(1))).frame()
    last_line_no = F.sum("lines").over(Window.partitionBy("file_id").orderBy("split"))
    # Derive columns from the path and modification time once per split rather than once per line.
    split_metadata = splits.select(
        "file_id",
        "split",
        "path",
        "split_no",
        (parse_symbol_from_path(col("path")) if symbol is None else lit(symbol)).alias(
            "symbol"
        ),
        from_epoch_seconds(unix_seconds("modified"), zone).alias("received_at"),
        (last_line_no - col("last_place")).alias("shift"),
    )
    lines = lookup_join(
        lines.drop("path", "modified"),
        materialize(split_metadata),
        ["file_id", "split"],
    )
    columns = {"line_no": col("place") + col("shift"), "raw_line": col("text")}
    return lines.withColumns(columns).select(*QUOTE_LINES, "path", "split_no")


def write_line_bundle(lines: DataFrame, folder: str) -> None:
    """Compact received lines into a few large headerless files, prefixing each with its source.

    Most staging files contain one line, and a cluster can't list or open billions of small files.
    """
    write_extract(lines, folder, columns=list(QUOTE_LINES))


def read_line_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Read back the lines written by :func:`write_line_bundle`, unchanged."""
    require_input(spark, folder, "bundle of staging lines")
    return read_extract(spark, folder, QUOTE_LINES)
