"""Read and write tab-separated extracts, the input format for charts and reports.

An extract is a folder whose part files, concatenated in filename order, form one TSV file. Numbers
use plain notation, nulls are written as ``NULL``, and text is backslash-escaped so that every row
is exactly one line.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    raise_error,
    split,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
)

from tickloom.functions.text import (
    NULL_TEXT,
    escape_field,
    format_value,
    unescape_field,
)
from tickloom.sources.files import FileSystem, publish_folder, require_input

# This filename sorts before Spark's part files, so the header appears once, at the top.
HEADER_FILE = "header.txt"


def _format_field(name: str, data_type: DataType) -> Column:
    text = format_value(col(name), data_type)
    if not isinstance(
        data_type, (NumericType, DateType, TimestampNTZType, BooleanType)
    ):
        text = escape_field(text)
    return coalesce(text, lit(NULL_TEXT))


def write_extract(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    header: bool = False,
) -> None:
    """Overwrite the extract at ``path`` with the selected ``columns`` of ``df`` (default: all)."""
    if order_by:
        df = df.orderBy(*order_by)
    if columns is not None:
        df = df.select(*columns)
    header_line = "\t".join(df.columns) + "\n"
    # Rename by position, since ad hoc SQL results may have duplicate or invalid column names.
    df = df.toDF(*(f"field_{index}" for index in range(len(df.columns))))
    line = concat_ws(
        "\t", *(_format_field(field.name, field.dataType) for field in df.schema)
    )

    def write_files(folder: str) -> None:
        df.select(line).write.text(folder)
        if header:
            FileSystem(df.sparkSession, folder).write_text(
                f"{folder}/{HEADER_FILE}", header_line
            )

    publish_folder(df.sparkSession, path, write_files)


def read_lines(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Read the data lines of an extract folder or single headerless file into column ``value``."""
    require_input(spark, path, "extract")
    return spark.read.text(path, pathGlobFilter="part-*" if header else None)


def read_extract(
    spark: SparkSession, path: str, columns: Mapping[str, str], header: bool = False
) -> DataFrame:
    """Read an extract by position into ``columns``. A line with too few fields fails the read."""
    fields_df = read_lines(spark, path, header).select(
        split("value", "\t").alias("fields")
    )
    missing_field_error = raise_error(
        f"a line of {path} has fewer than {len(columns)} fields"
    )
    parsed_columns = []
    for index, (name, data_type) in enumerate(columns.items()):
        field = coalesce(get("fields", index), missing_field_error)
        value = (
            unescape_field(field) if data_type == "string" else field.cast(data_type)
        )
        parsed_columns.append(when(field != NULL_TEXT, value).alias(name))
    return fields_df.select(*parsed_columns)
