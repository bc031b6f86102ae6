"""Test that base secrets match a regex reference and weak matches require a linked credential.

All credentials here are synthetic test data.
"""

from __future__ import annotations

import re

import pytest

from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_rows
from tickloom.llm import queries
from tickloom.llm.secret_scan import (
    BASE_KINDS,
    MAX_LINK_DISTANCE,
    find_secrets,
    redact_secrets,
)

ACCESS = "AKIA" + "TEST" * 4
OPAQUE = "madeUp0" * 5

LINKED_CREDENTIAL_CASES = {
    "pwd=ab!c": [],
    "user=kim host=db.example.org": [],
    "user=kim pwd=ab!c": [("identifier", "kim"), ("password", "ab!c")],
    "pwd=ab!c\nHost: db.example.org:5432": [
        ("password", "ab!c"),
        ("endpoint", "db.example.org:5432"),
    ],
    "user=kim\n \npwd=ab!c": [],
    "[one]\nuser=kim\n[two]\npwd=ab!c\nlogin=lee": [
        ("password", "ab!c"),
        ("identifier", "lee"),
    ],
    "user=kim pwd=${PASSWORD}": [],
    "user=kim"
    + " " * (MAX_LINK_DISTANCE - 4)
    + "pwd=ab!c": [("identifier", "kim"), ("password", "ab!c")],
    "user=kim" + " " * (MAX_LINK_DISTANCE - 3) + "pwd=ab!c": [],
    "😀 sql://kim:p4ss@db.example.org/x": [
        ("identifier", "kim"),
        ("password", "p4ss"),
        ("endpoint", "db.example.org"),
    ],
    f"see https://example.org and {OPAQUE}": [],
    f"https://example.org has checksum {'f' * 32}": [("hex", "f" * 32)],
    f"{ACCESS},{OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
    "user: kim, token: 12345678": [
        ("identifier", "kim"),
        ("assign", "token: 12345678"),
    ],
}


def expected_base_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    searches = (
        (
            "assign",
            re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE),
            2,
            8,
        ),
        ("access", re.finditer("AKIA[A-Z0-9]+", text), 0, 16),
        ("hex", re.finditer("[0-9a-f]+", text), 0, 32),
    )
    return [
        (kind, *match.span())
        for kind, matches, group, min_length in searches
        for match in matches
        if len(match[group]) >= min_length
    ]


def test_base_spans_match_regex_reference(spark, tmp_path):
    fragments = (
        "token=",
        "API_Key' : \"",
        "ſecret=",
        "toKen=",
        "AKIA",
        "ABCD12",
        "0a1b2c3d" * 2,
    )
    fragments += ("f", " ", "\n", "😀", "é", "=", "-")
    rows = corpus.make_document_rows(
        [*corpus.random_texts(0, fragments, 400, 30), "é token=12345678 " * 3000]
    )
    rows += corpus.edge_case_rows()
    actual = collect_rows(
        queries.secret_findings(spark, corpus.write_corpus(tmp_path, documents=rows))
    )
    expected = [
        (row[0], *corpus.span_digest(expected_base_spans(row[1] or ""), BASE_KINDS))
        for row in rows
    ]
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    assert_same_rows([row[:5] for row in actual], expected)


@pytest.fixture(scope="module")
def findings(spark):
    findings_df = find_secrets(
        corpus.create_documents_df(
            spark, corpus.make_document_rows(LINKED_CREDENTIAL_CASES)
        )
    )
    return dict(collect_rows(findings_df, "text", "secrets"))


@pytest.mark.parametrize(
    "text", LINKED_CREDENTIAL_CASES, ids=range(len(LINKED_CREDENTIAL_CASES))
)
def test_weak_matches_require_linked_credential_within_distance_and_scope(
    findings, text
):
    assert [
        (s["kind"], text[s["start"] : s["end"]]) for s in findings[text]
    ] == LINKED_CREDENTIAL_CASES[text]


def test_redaction_replaces_only_merged_secret_value_spans(spark):
    redactions = {
        None: None,
        "": "",
        "pwd=ab!c is alone": "pwd=ab!c is alone",
        "f" * 32: "[SECRET]",
        f"\ufeff😀 token = 'x{'0' * 40}x'\ufeff é": "\ufeff😀 token = '[SECRET]'\ufeff é",
        f"{'a' * 32}{ACCESS} user=kim.": "[SECRET] user=[SECRET]",
    }
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, corpus.make_document_rows(redactions))
    )
    redacted_df = redact_secrets(docs_df)
    assert sorted(collect_rows(redacted_df, "doc_id", "text")) == list(
        enumerate(redactions.values())
    )
    corpus.assert_conflicting_columns_preserved(redacted_df)
