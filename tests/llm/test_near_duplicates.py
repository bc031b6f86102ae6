"""Test near-duplicate detection against exact all-pairs Jaccard similarity of shingle sets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.data import read_table_rows
from tests.support.sessions import (
    SMALL_CHUNK_NO_BROADCAST_CONF,
    run_cases_concurrently,
    session_with,
)
from tickloom.llm import queries
from tickloom.llm.minhash import SimilarityConfig
from tickloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tickloom.session import materialize


def shingles(text):
    words = corpus.spaced_words(corpus.lower(text))
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def expected_components(texts):
    shingle_sets, components = [shingles(text) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            components = [
                components[a] if label == components[b] else label
                for label in components
            ]
    return components


def expected_results(rows):
    components = expected_components([text for _, text, *_ in rows])
    expected = []
    for label, (doc_id, text, *_) in zip(components, rows):
        ids = [
            row[0]
            for other, row in zip(components, rows)
            if other == label and row[0] is not None
        ]
        min_id = min(ids, default=None)
        expected.append((doc_id, len(shingles(text)), min_id, min_id == doc_id))
    return expected


def near_duplicate_rows():
    """Return a transitive chain, near misses, pairs at and just below the threshold, and edge cases."""
    rng = random.Random(1)
    words = [f"w{n}" for n in range(700)]
    chain = [" ".join(words[i : i + 74]) for i in range(0, 300, 10)]
    near_misses = [
        " ".join(f"x{n}" if rng.random() < 0.025 else word for word in words[400:520])
        for n in range(90)
    ]
    boundary_texts = [
        " ".join(words[i : i + n])
        for i, n in ((530, 7), (530, 8), (550, 78), (550, 104))
    ]
    short_texts = [
        "Two words",
        "two\tWORDS",
        "words two",
        "É",
        "é",
        "a " * 5,
        "a " * 7,
        "a " * 4,
    ]
    texts = chain + near_misses + boundary_texts + short_texts + [chain[3]] * 60
    rng.shuffle(texts)
    return (
        corpus.make_document_rows(texts)
        + corpus.edge_case_rows()
        + [(None, chain[0] + " more", "en", "s", 1)]
    )


@pytest.fixture(scope="module")
def results(request, spark, small_dir):
    def run_case(case):
        if case == "dataset":
            return materialize(queries.near_duplicates(spark, small_dir))
        if case == "dropped":
            docs = corpus.with_conflicting_columns(
                corpus.create_documents_df(spark, near_duplicate_rows())
            )
            return materialize(drop_near_duplicates(docs))
        docs = corpus.create_documents_df(
            session_with(spark, SMALL_CHUNK_NO_BROADCAST_CONF), near_duplicate_rows()
        )
        return materialize(find_near_duplicates(docs, block_nodes=4))

    return run_cases_concurrently(request, run_case)


@pytest.mark.parametrize("case", ["dataset", "in small tiles"])
def test_components_match_brute_force(results, small_dir, case):
    dataset_rows = [
        tuple(row.values()) for row in read_table_rows(small_dir, "documents")
    ]
    expected = expected_results(
        dataset_rows if case == "dataset" else near_duplicate_rows()
    )
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(collect_rows(results[case].result()), expected)


@pytest.mark.parametrize("case", ["dropped"])
def test_deduplication_keeps_one_row_per_component(results, case):
    rows = near_duplicate_rows()
    deduplicated_df = results[case].result()
    canonical_ids = dict(
        zip(
            expected_components([row[1] for row in rows]),
            (row[2] for row in expected_results(rows)),
        )
    )
    assert Counter(
        doc_id for (doc_id,) in collect_rows(deduplicated_df, "doc_id")
    ) == Counter(canonical_ids.values())
    corpus.assert_conflicting_columns_preserved(deduplicated_df)


def test_minhash_estimates_jaccard_similarity_with_independent_hashes():
    texts = [
        " ".join(f"{n}w{k}" for k in range(i, i + 74))
        for n in range(400)
        for i in (0, 10)
    ]
    signatures = np.array(
        [list(s) for s in SimilarityConfig().sketch(pa.array(texts))["signature"]]
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert estimates.std() == pytest.approx(
        (0.75 * 0.25 / signatures.shape[1]) ** 0.5, rel=0.15
    )


@pytest.mark.parametrize("miss_probability", [0.05, 1e-6])
def test_pruning_drops_dissimilar_pairs_within_false_negative_bound(miss_probability):
    config = SimilarityConfig(miss_probability=miss_probability)
    pairs = np.arange(1, 20_000)

    def compute_pass_rate(similarity):
        num_hashes = config.batches * config.batch_hashes
        signatures = (
            np.random.default_rng(0).random((len(pairs) + 1, num_hashes)) > similarity
        )
        signatures[0] = False
        return len(config.survivors(signatures, 0 * pairs, pairs)[0]) / len(pairs)

    assert compute_pass_rate(0.75) >= 1 - miss_probability
    assert compute_pass_rate(0.4) < 0.01
