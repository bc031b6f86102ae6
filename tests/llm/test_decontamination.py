"""Test suffix array decontamination against a brute-force reference."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.data import frame, read_table_rows
from tickloom.llm import decontamination, queries
from tickloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from tickloom.llm.suffix_array import SuffixArray
from tickloom.session import materialize

# The small vocabulary produces random matches of every length.
TEXT_FRAGMENTS = ("a ", "A, ", "a ", "b.", "b\n", "é-")
TEXTS = corpus.random_texts(1, (*TEXT_FRAGMENTS, *TEXT_FRAGMENTS, "other "), 60, 80)
BENCHMARK_ITEMS = [
    *enumerate(corpus.random_texts(2, TEXT_FRAGMENTS, 12, 30)),
    *[(20, "la " * 40)] * 2,
    (20, "One"),
    (21, None),
    (22, "?!"),
    (None, corpus.generate_prose(2)),
]


def expected_overlap(text, items):
    words = corpus.plain_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = corpus.plain_words(item_text)
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for i in range(len(words) if item_words else 0):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(words),
        len(hit_positions),
        len(ids),
        corpus.checksum(ids),
        bool(hit_positions),
    )


def longest_match_length(suffix, words):
    return max(
        (len(commonprefix([suffix, words[i:]])) for i in range(len(words))), default=0
    )


def create_benchmark_df(spark, items):
    return frame(spark, corpus.TABLES["benchmark"], items)


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 2, 900]), max_size=60))
def test_suffixes_are_sorted_up_to_first_separator(codes):
    codes = [*codes, 0]
    order = SuffixArray(np.array(codes)).order.tolist()
    suffixes = [codes[start : codes.index(0, start)] for start in order]
    assert sorted(order) == np.flatnonzero(codes).tolist() and suffixes == sorted(
        suffixes
    )


@pytest.mark.parametrize("case", ["odd rows", "dataset", "no benchmark"])
def test_contamination_matches_brute_force(spark, small_dir, tmp_path, case):
    rows = corpus.make_document_rows(TEXTS) + corpus.edge_case_rows()
    sf_dir = corpus.write_corpus(
        tmp_path, documents=rows, benchmark=BENCHMARK_ITEMS * (case == "odd rows")
    )
    sf_dir = small_dir if case == "dataset" else sf_dir
    items = [
        (row["item_id"], row["text"]) for row in read_table_rows(sf_dir, "benchmark")
    ]
    expected = [
        (d["doc_id"], *expected_overlap(d["text"], items))
        for d in read_table_rows(sf_dir, "documents")
    ]
    assert any(row[-1] for row in expected) == bool(items)
    actual = collect_rows(queries.benchmark_contamination(spark, sf_dir))
    assert_same_rows([row[:6] for row in actual], expected)


def test_blocked_search_returns_longest_passages_with_correct_offsets(spark):
    items = dict(BENCHMARK_ITEMS[:12])
    docs = corpus.create_documents_df(spark, corpus.make_document_rows(TEXTS))
    result_df = find_contamination(
        docs, create_benchmark_df(spark, items.items()), block_bytes=250
    )
    for text, n_hit, passages in collect_rows(result_df, "text", "n_hit", "passages"):
        words = corpus.plain_words(text)
        assert (n_hit, len(passages)) == expected_overlap(text, items.items())[1:3]
        for item_id, item_start, doc_start, length in map(dict.values, passages):
            item_words = corpus.plain_words(items[int(item_id)])
            assert item_words[item_start:][:length] == words[doc_start:][:length]
            assert length == max(
                longest_match_length(item_words[i:], words)
                for i in range(len(item_words))
            )


def test_blocked_search_preserves_all_rows_without_materializing_text(
    either_session, monkeypatch
):
    materialized_columns = []

    def materialize_spy(df):
        materialized_columns.append(df.columns)
        return materialize(df)

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    rows = (
        corpus.make_document_rows(TEXTS[:10] + TEXTS[:1] * 40) + corpus.edge_case_rows()
    )
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(either_session, rows)
    )
    items = BENCHMARK_ITEMS[:12]
    result_df = materialize(
        find_contamination(
            docs, create_benchmark_df(either_session, items), block_bytes=300
        )
    )
    counts = collect_rows(
        result_df.selectExpr("doc_id", "n_words", "n_hit", "size(passages)")
    )
    assert_same_rows(
        counts, [(row[0], *expected_overlap(row[1], items)[:3]) for row in rows]
    )
    corpus.assert_conflicting_columns_preserved(result_df)
    assert materialized_columns and set().union(*materialized_columns) == {
        "digest",
        "n_words",
        "hits",
        "passages",
    }


def test_finds_longest_match_per_benchmark_suffix_across_partitions(spark):
    docs = corpus.create_documents_df(
        spark, corpus.make_document_rows(TEXTS[:20])
    ).repartition(3)
    matches_df = longest_matches(
        docs, create_benchmark_df(spark, BENCHMARK_ITEMS[:5]), min_words=1
    )
    doc_words = [corpus.plain_words(text) for text in TEXTS[:20]]
    expected = [
        (
            str(item_id),
            i,
            max(
                longest_match_length(corpus.plain_words(item_text)[i:], words)
                for words in doc_words
            ),
        )
        for item_id, item_text in BENCHMARK_ITEMS[:5]
        for i in range(len(corpus.plain_words(item_text)))
    ]
    assert_same_rows(
        collect_rows(matches_df, "item_id", "item_start", "length"), expected
    )


def test_drops_ten_word_overlap_but_keeps_nine_word_overlap(spark):
    words = corpus.generate_prose(7, 30).split()
    texts = [
        " ".join(["Before", *words[5 : 5 + length], "after"]) for length in (9, 10)
    ]
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, corpus.make_document_rows([*texts, None]))
    )
    clean_df = drop_contaminated(
        docs, create_benchmark_df(spark, [(1, " ".join(words))])
    )
    assert clean_df.columns == docs.columns and sorted(
        collect_rows(clean_df, "doc_id")
    ) == [(0,), (2,)]
