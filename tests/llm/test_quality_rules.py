"""Test quality counts against a Python reference, and thresholds per language and source."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_records, collect_rows
from tests.support.data import read_table_rows
from tickloom.llm import quality_rules, queries
from tickloom.session import materialize

LONG_SYLLABLES = ("schaft", "keiten", "ungens", "lichst", "heitso", "verber")


def counts(text):
    words = corpus.spaced_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.spaced_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_words,
        failed,
    )


def test_counts_match_python_reference(spark, tmp_path):
    passage = " ".join(f"p{n}" for n in range(15))
    boundary_texts = [
        f"{passage} {corpus.generate_prose(0, gap_words)} {passage}"
        for gap_words in (69, 70)
    ]
    boundary_texts += [
        corpus.generate_prose(0, 19),
        corpus.generate_prose(0, 20),
        "a " * 8,
        "a " * 9,
    ]
    fragments = (
        "a b c ",
        "a b c ",
        "a b c\n",
        "A ",
        "\n",
        "\r\n",
        " \n",
        "#|",
        "😀",
        "\u00a0",
    )
    rows = (
        corpus.make_document_rows(
            boundary_texts + corpus.random_texts(0, fragments, 200, 40)
        )
        + corpus.edge_case_rows()
    )
    actual = collect_rows(
        queries.quality_verdicts(spark, corpus.write_corpus(tmp_path, documents=rows))
    )
    assert [counts(text)[-1] for text in boundary_texts[:4]] == [
        True,
        False,
        True,
        False,
    ]
    assert_same_rows(
        [row[:7] for row in actual], [(row[0], *counts(row[1])) for row in rows]
    )
    assert not any(failed and kept for *_, failed, kept, _ in actual)


def test_uses_group_thresholds_with_fallback_to_broader_group(crowded):
    long_word_text = corpus.generate_prose(0, syllables=LONG_SYLLABLES)
    rows = [(n, corpus.generate_prose(n), "en", "news") for n in range(250)]
    rows += [
        (300 + n, corpus.generate_prose(n, syllables=LONG_SYLLABLES), "de", None)
        for n in range(55)
    ]
    test_groups = [("de", None), ("de", "tiny"), ("en", "news"), (None, "tiny")]
    rows += [(1000 + n, long_word_text, *group) for n, group in enumerate(test_groups)]
    filtered_df = quality_rules.drop_low_quality(
        corpus.with_conflicting_columns(corpus.create_documents_df(crowded, rows))
    )
    assert {row[0] for row in rows} - {
        row[0] for row in collect_rows(filtered_df, "doc_id")
    } == {1002, 1003}
    corpus.assert_conflicting_columns_preserved(filtered_df)


def test_merged_sketches_approximate_full_dataset_quartiles(spark):
    texts = [
        corpus.generate_prose(n, 25, ("ab", "cde" * (1 + n % 4), "f"))
        for n in range(200)
    ]
    metrics_df = materialize(
        quality_rules.measure(
            corpus.create_documents_df(spark, corpus.make_document_rows(texts))
        )
    )
    sketches = (
        quality_rules.sketch_signals(metrics_df.where(f"doc_id % 2 = {n}"))
        for n in (0, 1)
    )
    (thresholds,) = collect_records(
        quality_rules.fit_thresholds(next(sketches).union(next(sketches)), 0)
    )
    mean_word_lengths = [
        stats[1] / stats[0] for stats in map(counts, texts) if not stats[-1]
    ]
    expected = np.quantile(mean_word_lengths, [0.25, 0.75])
    assert list(thresholds["fences"]["word_length"].values()) == pytest.approx(
        expected, rel=0.006
    )


def test_verdicts_agree_with_quality_labels(spark, medium_dir):
    verdicts_df = queries.quality_verdicts(spark, medium_dir).where("NOT base_failed")
    kept_by_id = dict(collect_rows(verdicts_df, "doc_id", "kept"))
    labels = [
        row
        for row in read_table_rows(medium_dir, "labels")
        if row["doc_id"] in kept_by_id
    ]
    bad_pass_rate, good_pass_rate = (
        np.mean([kept_by_id[r["doc_id"]] for r in labels if r["quality"] == q])
        for q in (0, 1)
    )
    assert good_pass_rate >= 0.99 and bad_pass_rate <= 0.1
