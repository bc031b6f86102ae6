"""Shared training utilities for distributed aggregation and model persistence."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.files import FileSystem, publish_folder


def sum_over_batches(
    df: DataFrame,
    compute_stats: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``compute_stats`` to each Arrow batch of ``df`` and sum into an array of ``shape``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = sum(map(compute_stats, batches), np.zeros(shape)).ravel()
        indices = np.flatnonzero(partial_sums)
        yield pa.record_batch({"slot": indices, "value": partial_sums[indices]})

    sums_df = (
        df.mapInArrow(sum_partition, "slot long, value double")
        .groupBy("slot")
        .sum("value")
    )
    indices, values = (column.to_numpy() for column in sums_df.toArrow().columns)
    total = np.zeros(shape)
    total.flat[indices] = values
    return total


def save_json(spark: SparkSession, folder: str, params: object) -> None:
    """Save model parameters as ``model.json``, replacing the contents of ``folder``."""
    text = json.dumps(params, indent=2)
    fs = FileSystem(spark, folder)
    publish_folder(
        spark,
        folder,
        lambda staging_dir: fs.write_text(f"{staging_dir}/model.json", text),
    )


def load_json(spark: SparkSession, folder: str) -> dict:
    """Load the model parameters written by :func:`save_json`."""
    return json.loads(FileSystem(spark, folder).read_text(f"{folder}/model.json"))
