"""Queries that run each corpus operator over a full dataset table with production settings.

A dataset is a directory with ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``)
and, for some queries, ``pages`` (``page_id``, ``url``), ``benchmark`` (``item_id``, ``text``) and
``labels`` (``doc_id``, ``quality``). Most queries return a summary of the operator's output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tickloom.llm import (
    pii,
    pii_patterns,
    quality_ranker,
    quality_rules,
    secret_scan,
    settings,
)
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.mixing import mix
from tickloom.llm.near_duplicates import find_near_duplicates
from tickloom.llm.token_counts import count_tokens, load_encoder
from tickloom.llm.url_filter import classify_urls
from tickloom.operators.skew import lookup_join
from tickloom.session import materialize


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the dataset's Parquet tables with all its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _sorted_set(values: Column) -> Column:
    return sort_array(array_distinct(array_compact(values)))


def _span_digest(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return the base spans' per-kind counts and checksum, and all spans as ``kind:start:end``."""

    def serialize_spans(span_array: Column) -> Column:
        entries = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    checksum = sha2(serialize_spans(base_spans), 256).alias("base_sha256")
    return [*map(count_kind, kinds), checksum, serialize_spans(spans).alias("spans")]


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mixture, with one row per document for each epoch that uses it."""
    return mix(
        settings.with_domain(read_table(spark, data_dir, "documents")), settings.MIXTURE
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, explicit mention positions and highest score."""
    notices = col("notices")
    base_notices = F.filter(notices, lambda notice: notice["is_base"])
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["start"]).alias("first_word"),
        array_max(base_notices["start"]).alias("last_word"),
        array_join(_sorted_set(base_notices["label"]), ",").alias("base_labels"),
        array_join(_sorted_set(notices["label"]), ",").alias("labels"),
        coalesce(array_max(notices["score"]), lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir), load_encoder(settings.TOKENIZER)
    )
    over_limit = (col("n_tokens") > settings.CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "n_widenings"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document using a tagger trained on the same corpus."""
    docs = _read_documents(spark, data_dir)
    spans = col("pii")
    base_spans = F.filter(spans, lambda span: span["is_base"])
    pii_df = pii.find_pii(docs, pii.fit_to_corpus(docs))
    return pii_df.select(
        "doc_id", *_span_digest(spans, base_spans, pii_patterns.PII_KINDS)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training.

    The rejection rate is the fraction of low-quality documents estimated from the training labels.
    """
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    train_labels_df = read_table(spark, data_dir, "labels").where(~is_held_out)
    grades_df = materialize(
        train_labels_df.groupBy("doc_id").agg(avg("quality").alias("grade"))
    )
    features_df = materialize(
        quality_ranker.with_features(_read_documents(spark, data_dir)).drop("text")
    )
    graded_df = lookup_join(features_df, grades_df, ["doc_id"])
    ranker = quality_ranker.fit_to_grades(graded_df)
    low_quality_fraction = quality_ranker.estimate_low_quality_fraction(
        features_df, graded_df, ranker
    )
    scored_df = quality_ranker.classify(features_df, ranker, low_quality_fraction)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "strength"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, with the deciding rule or blocklist entry."""
    rules_df = spark.createDataFrame(
        settings.URL_RULES, "verdict string, host string, path string"
    )
    blocklist_df = spark.createDataFrame(
        [(url,) for url in settings.BLOCKED_URLS], "url string"
    )
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages_df, rules_df, blocklist_df).drop("url")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's overlap with the benchmark and the items it matches."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    item_ids = _sorted_set(col("passages")["item_id"])
    return find_contamination(_read_documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        array_max(col("passages")["length"]).alias("longest_passage"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flag outliers for its language and source."""
    metrics_df = quality_rules.measure(
        _read_documents(spark, data_dir, *quality_rules.GROUP_COLUMNS)
    )
    return quality_rules.fit_and_apply_thresholds(metrics_df.drop("text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials and their related parts in each document."""
    spans = col("secrets")
    base_spans = F.filter(
        spans, lambda span: span["kind"].isin(*secret_scan.BASE_KINDS)
    )
    secrets_df = secret_scan.find_secrets(_read_documents(spark, data_dir))
    return secrets_df.select(
        "doc_id", *_span_digest(spans, base_spans, secret_scan.BASE_KINDS)
    )
