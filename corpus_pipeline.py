"""Five-stage pipeline that builds a training mixture from raw documents.

    spark-submit corpus_pipeline.py DATASET OUTPUT [--stages FOLDER]

The dataset is a folder with ``documents.parquet`` and ``benchmark.parquet``. Each stage reads the
previous stage's output from shared storage, so losing an executor never recomputes an earlier
stage. All stages but the last preserve their input schema, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import settings
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.mixing import mix
from tickloom.llm.near_duplicates import drop_near_duplicates
from tickloom.llm.quality_rules import drop_low_quality
from tickloom.llm.queries import read_table
from tickloom.llm.secret_scan import redact_secrets
from tickloom.session import get_spark, materialize_result, scratch_scope
from tickloom.sources.files import FileSystem, publish_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def remove_contamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. Rows without secrets are unchanged."""
    return redact_secrets(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to their target weights, excluding texts without words."""
    return mix(settings.with_domain(docs), settings.MIXTURE)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contamination),
    ("secret_scan", remove_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents and return the training mixture.

    Each stage's output is deleted once the next is written, so at most two exist at a time.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def run_keeping_stages(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage's output in ``folder`` and skip completed stages.

    Output is published only once fully written, so an interrupted job resumes at the unfinished
    stage. Use a new folder whenever the dataset or the settings change.
    """
    fs = FileSystem(spark, folder)
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{stage_number}-{name}"
        if not fs.exists(path):
            with scratch_scope(spark):
                publish_folder(spark, path, stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "dataset", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mixture, as Parquet")
    parser.add_argument(
        "--stages", help="folder that keeps each stage's table, to resume from"
    )
    args = parser.parse_args()
    job = partial(run_keeping_stages, folder=args.stages) if args.stages else run
    job(get_spark(), args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
