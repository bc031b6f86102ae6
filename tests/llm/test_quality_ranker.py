"""Test the quality ranker against held-out labels and synthetic pairwise preferences."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.data import frame, read_table_rows
from tickloom.llm import queries
from tickloom.llm.quality_ranker import classify, fit_to_preferences, with_features
from tickloom.session import materialize


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def scores(spark, medium_dir):
    return collect_rows(queries.quality_scores(spark, medium_dir))


def test_classifies_held_out_documents_with_high_recall(scores, medium_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    for doc_id, held_out, score, predicted, _ in scores:
        assert held_out == is_held_out(doc_id) and predicted == (score >= 0.5)
    eval_pairs = [
        (labels[n], predicted)
        for n, held_out, _, predicted, _ in scores
        if held_out and n in labels
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    predicted == quality
                    for label, predicted in eval_pairs
                    if label == quality
                ]
            )
            >= 0.97
        )


def test_scores_ignore_held_out_labels_metadata_and_order(
    spark, scores, medium_dir, tmp_path
):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(medium_dir, "documents")
    ]
    labels = [
        (row["doc_id"], row["quality"] ^ is_held_out(row["doc_id"]))
        for row in read_table_rows(medium_dir, "labels")
    ]
    data_dir = corpus.write_corpus(tmp_path, documents=docs[::-1], labels=labels * 2)
    assert_same_rows(collect_rows(queries.quality_scores(spark, data_dir)), scores)


def test_learns_ranking_from_noisy_preferences_and_applies_quantile_threshold(spark):
    rng = random.Random(0)
    texts = [corpus.generate_prose(n, 100).replace(" ", " $$ ", n) for n in range(80)]
    pairs = [
        sorted(rng.sample(range(80), 2), reverse=rng.random() < 0.1) for _ in range(900)
    ]
    preferences_df = frame(
        spark, {"winner_id": "bigint", "loser_id": "bigint"}, [*pairs, (1, None)]
    )
    features_df = materialize(
        with_features(
            corpus.create_documents_df(spark, corpus.make_document_rows(texts))
        )
    )
    scored_df = classify(
        features_df, fit_to_preferences(features_df, preferences_df), reject_share=0.25
    )
    _, strengths, predicted = zip(
        *sorted(collect_rows(scored_df, "doc_id", "strength", "predicted"))
    )
    assert np.corrcoef(strengths, range(80))[0, 1] < -0.95
    assert sum(predicted) == 60 and all(predicted[:45])


def test_salting_skewed_preferences_preserves_ranker_weights(spark, crowded):
    texts = [corpus.generate_prose(n, 100).replace(" ", " $$ ", n) for n in range(40)]
    pairs = [(0, n) for n in range(1, 45)] * 3

    def fit_weights(session):
        features_df = materialize(
            with_features(
                corpus.create_documents_df(session, corpus.make_document_rows(texts))
            )
        )
        preferences_df = frame(
            session, {"winner_id": "bigint", "loser_id": "bigint"}, pairs
        )
        return fit_to_preferences(features_df, preferences_df).weights

    salted_weights = fit_weights(crowded)
    assert any(salted_weights) and salted_weights == pytest.approx(fit_weights(spark))


@pytest.mark.parametrize("qualities", [[], [1], [0, 1, None]])
def test_scores_stay_in_range_for_edge_case_rows_and_labels(spark, tmp_path, qualities):
    rows = corpus.edge_case_rows()
    labels = [(row[0], quality) for row, quality in zip(rows, qualities * len(rows))]
    data_dir = corpus.write_corpus(tmp_path, documents=rows, labels=labels)
    actual = collect_rows(queries.quality_scores(spark, data_dir), "doc_id", "score")
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score in actual)
    assert dict(actual)[9000] == dict(actual)[9001]
