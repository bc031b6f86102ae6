"""Read and write text files partitioned by symbol into ``symbol=NAME`` folders.

Names are URL-encoded with ``~`` in place of ``%``, so any symbol is safe on any file system. Names
too long for one folder are split across subfolders: ``symbol=.../more1=.../more2=...``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    greatest,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from tickloom.operators.skew import get_shuffle_partitions
from tickloom.sources.files import FileSystem, publish_folder, require_input
from tickloom.sources.mounted import read_whole_files, write_whole_files

_FOLDER_NAME_LENGTH = 240

# Spark's partition value for an empty string. Encoded symbols have no underscores, so can't collide.
_EMPTY_FOLDER_NAME = "__HIVE_DEFAULT_PARTITION__"


def _encoded_symbol() -> Column:
    encoded = url_encode("symbol")
    for old, new in (("*", "%2A"), ("_", "%5F"), ("%", "~")):
        encoded = replace(encoded, lit(old), lit(new))
    return encoded


def parse_symbol_from_path(path: Column) -> Column:
    """Extract and decode the symbol from a file path, failing the job if there is none."""
    segments = regexp_extract(path, r".*/symbol=([^/]+(/more\d+=[^/]+)*)/", 1)
    encoded = regexp_replace(segments, rf"/more\d+=|{_EMPTY_FOLDER_NAME}", "")
    path_error = raise_error(concat(path, lit(" is not in a folder named symbol=NAME")))
    return when(segments == "", path_error).otherwise(
        url_decode(translate(encoded, "~", "%"))
    )


def max_encoded_symbol_length() -> Column:
    """Aggregate the maximum encoded length, which sets folder depth in :func:`write_symbol_files`."""
    return greatest(F.max(length(_encoded_symbol())), lit(1))


def _symbol_partition_columns(max_symbol_length: int) -> dict[str, Column]:
    return {
        f"more{depth}" if depth else "symbol": _encoded_symbol().substr(
            start, _FOLDER_NAME_LENGTH
        )
        for depth, start in enumerate(
            range(1, max_symbol_length + 1, _FOLDER_NAME_LENGTH)
        )
    }


def write_symbol_files(
    df: DataFrame,
    folder: str,
    line: Column,
    max_symbol_length: int,
    order_by: Sequence[str] = (),
    subfolders: Sequence[str] = (),
) -> None:
    """Overwrite ``folder`` with each row's ``line``, in text files partitioned by symbol.

    Rows are not shuffled. ``subfolders`` lists additional partition columns.
    """
    symbol_cols = _symbol_partition_columns(max_symbol_length)
    partition_cols = [*symbol_cols, *subfolders]
    lines = (
        df.withColumns(symbol_cols)
        .sortWithinPartitions(*partition_cols, *order_by)
        .select(*partition_cols, line)
    )
    publish_folder(
        df.sparkSession, folder, lines.write.partitionBy(*partition_cols).text
    )


def write_file_per_row(
    df: DataFrame, folder: str, text: Column, label_col: str
) -> None:
    """Overwrite ``folder`` with one file per row, containing ``text`` and keyed by ``label_col``.

    ``LABEL=VALUE`` is the file name on a mounted file system, and a per-file subfolder elsewhere.
    """
    spark = df.sparkSession
    row_count, max_symbol_length = df.agg(
        count("*"), max_encoded_symbol_length()
    ).first()
    fs = FileSystem(spark, folder)
    if fs.mounted_path(folder) is None:
        # File count dominates the cost, and size-based partitioning doesn't account for it.
        df = df.repartition(get_shuffle_partitions(spark), label_col)
        write_symbol_files(df, folder, text, max_symbol_length, subfolders=[label_col])
        return

    def format_segment(key: str, value: Column) -> Column:
        return concat(
            lit(f"{key}="), when(value != "", value).otherwise(_EMPTY_FOLDER_NAME)
        )

    segments = (
        format_segment(key, value)
        for key, value in _symbol_partition_columns(max_symbol_length).items()
    )
    df = df.select(
        concat_ws("/", *segments).alias("folder"),
        format_segment(label_col, url_encode(label_col)).alias("name"),
        text.alias("text"),
    )
    publish_folder(
        spark,
        folder,
        lambda temp_dir: write_whole_files(df, fs.mounted_path(temp_dir), row_count),
    )


def file_id() -> Column:
    """Hash the input file's metadata into an ID. An overwritten or resent file gets a new ID."""
    return xxhash64(
        *(f"_metadata.file_{field}" for field in ("path", "modification_time", "size"))
    )


def _read_text(spark: SparkSession, source: str | list[str], whole: bool) -> DataFrame:
    if whole and isinstance(source, str):
        fs = FileSystem(spark, source)
        root = fs.mounted_path(source) if fs.is_folder(source) else None
        if root and (df := read_whole_files(spark, root)) is not None:
            return df
    return spark.read.text(source, whole, lineSep="\n", recursiveFileLookup=True)


def read_symbol_files(
    spark: SparkSession,
    source: str | list[str],
    description: str,
    symbol: str | None,
    whole: bool,
) -> DataFrame:
    """Read a folder or list of files as one ``text`` row per line, or per file if ``whole`` is set.

    Each row includes its file's ``file_id``, ``symbol``, ``path`` and ``modified`` time, and its
    ``split`` offset. If ``symbol`` is None, a file outside a symbol folder fails the read.
    """
    if isinstance(source, str):
        require_input(spark, source, description)
    path = col("_metadata.file_path")
    return _read_text(spark, source, whole).select(
        file_id().alias("file_id"),
        (parse_symbol_from_path(path) if symbol is None else lit(symbol)).alias(
            "symbol"
        ),
        path.alias("path"),
        col("_metadata.file_modification_time").alias("modified"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("text"),
    )
