"""Test exact matching of base license phrases and fuzzy matching of license templates."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_rows
from tickloom.llm import queries
from tickloom.llm.license_templates import BASE_PHRASES, TEMPLATES
from tickloom.llm.licenses import LicenseIndex

MIT = TEMPLATES[0].text


def find_template_notices(*texts):
    notices_per_text = LicenseIndex().scan(pa.array(texts))["notices"].to_pylist()
    return [
        [tuple(n.values())[:3] for n in notices if not n["is_base"]]
        for notices in notices_per_text
    ]


def expected_base_matches(text):
    words = corpus.plain_words(text)
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrase_positions_match_brute_force(spark, tmp_path):
    fragments = ("under the ", "MIT License", "Apache_license,\n", "Version 2")
    fragments += ("CC BY-", "NC", " ", "é")
    rows = (
        corpus.make_document_rows(
            ["cc by", "nc", *corpus.random_texts(0, fragments, 400, 40)]
        )
        + corpus.edge_case_rows()
    )
    actual = collect_rows(
        queries.license_scan(spark, corpus.write_corpus(tmp_path, documents=rows))
    )
    assert_same_rows(
        [row[:6] for row in actual],
        [(row[0], *expected_base_matches(row[1])) for row in rows],
    )
    assert max(row[2] for row in actual) > 1
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0 <= score <= 1 and (score > 0) == bool(labels)


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.label)
def test_detects_every_template_occurrence(template):
    filler = corpus.generate_prose(0, 50)
    length = len(corpus.plain_words(template.text))
    (notices,) = find_template_notices(
        f"{filler} {template.text.upper()} {filler} {template.text}"
    )
    assert {(template.label, 50, 1), (template.label, 100 + length, 1)} <= set(notices)
    assert {label for label, _, _ in notices} == {template.label}


def test_edits_lower_score_and_missing_key_phrase_prevents_match():
    edited = MIT.replace("any person", "every single legal entity").replace(
        "merge, ", ""
    )
    assert [
        (label, 0.7 < score < 1) for label, _, score in find_template_notices(edited)[0]
    ] == [("mit", True)]
    key_phrases_only = (
        "Permission is hereby granted free of charge, without restriction."
    )
    assert find_template_notices(MIT.replace("hereby", "not"), key_phrases_only) == [
        [],
        [],
    ]


def test_split_or_reordered_notices_do_not_match():
    words = MIT.split()
    head = " ".join(words[:12])
    tail = " ".join(words[12:])
    assert (
        find_template_notices(
            head,
            tail,
            f"{head} {corpus.generate_prose(0, 20)} {tail}",
            f"{tail} {head}",
        )
        == [[]] * 4
    )


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (
            "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License",
            ["cc-by-nc-sa"],
        ),
        (
            "a Creative Commons Attribution-NonCommercial-NoDerivs 2.5 License",
            ["cc-by-nc-nd"],
        ),
        ("Creative Commons Attribution-NoDerivatives 4.0", ["cc-by-nd"]),
        (
            "under the Creative Commons Attribution-ShareAlike 3.0 Unported License",
            ["cc-by-sa"],
        ),
        (
            "licensed under a Creative Commons Attribution 4.0 International License",
            ["cc-by"],
        ),
        (
            '<a href="https://creativecommons.org/licenses/by-nc/2.0/">terms</a>',
            ["cc-by-nc"],
        ),
        ("Creative Commons asks for attribution in 4.0 percent of cases", []),
    ],
)
def test_distinguishes_creative_commons_variants_in_names_and_urls(text, labels):
    assert [label for label, _, _ in find_template_notices(text)[0]] == labels
