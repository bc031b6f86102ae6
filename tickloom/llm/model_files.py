"""Save and load trained models as small JSON files, so later runs score with the same weights.

Paths may be on any file system that Spark can access. Existing files are never overwritten.
"""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from tickloom.llm.lstm import Network
from tickloom.llm.quality_ranker import Ranker
from tickloom.llm.tagger import Tagger
from tickloom.sources.files import FileSystem, require_input


def save_model(spark: SparkSession, model: Tagger | Ranker, path: str) -> None:
    """Write a PII tagger or a quality ranker to a new JSON file."""
    fs = FileSystem(spark, path)
    if fs.exists(path):
        raise FileExistsError(path)
    payload = {type(model).__name__: asdict(model)}
    fs.write_text(path, json.dumps(payload, default=np.ndarray.tolist))


def _read_model_fields(spark: SparkSession, path: str, model_class: type) -> dict:
    require_input(spark, path, "model")
    payload = json.loads(FileSystem(spark, path).read_text(path))
    if model_class.__name__ not in payload:
        raise ValueError(f"{path} holds no {model_class.__name__.lower()}")
    return payload[model_class.__name__]


def load_tagger(spark: SparkSession, path: str) -> Tagger:
    """Load a tagger saved by :func:`save_model`."""
    fields = _read_model_fields(spark, path, Tagger)
    weights = {
        name: np.array(values, np.float32) for name, values in fields["network"].items()
    }
    return Tagger(tuple(fields["kinds"]), Network(**weights))


def load_ranker(spark: SparkSession, path: str) -> Ranker:
    """Load a ranker saved by :func:`save_model`."""
    fields = _read_model_fields(spark, path, Ranker)
    return Ranker(tuple(fields["weights"]), fields["offset"])
