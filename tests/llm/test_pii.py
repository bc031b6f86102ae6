"""Test PII patterns against reference regexes, and the tagger's gradients, decoding and accuracy.

All personal data in these tests is synthetic.
"""

from __future__ import annotations

import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.data import read_table_rows
from tickloom.llm import crf, pii, queries
from tickloom.llm.lstm import Network
from tickloom.llm.pii_augmentation import generate_augmented_examples
from tickloom.llm.pii_patterns import PII_KINDS, encode_single_byte, find_pattern_spans
from tickloom.llm.tagger import WINDOW_CORE

TEXT_FRAGMENTS = (
    *(
        "a",
        "kim",
        "@",
        "@x.org",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "é",
        "😀",
        "\n",
        "%",
    ),
    *("1", "0", "255", "256", "10.0.", "000", "4111", "4111 1111 1111 1111", "+49 30 "),
)
CODE = (
    'print(repr(sys.__dict__["x"]))  # +--------+ 2024-03-14 12:00:00, 3.14159265358979'
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        12 <= len(extract_digits(text)) <= 19
        and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def expected_base_spans(text):
    patterns = REFERENCE_PATTERNS.items() if re.search("[@0-9]", text or "") else ()
    matches = (
        (kind, m, is_valid)
        for kind, (regex, is_valid) in patterns
        for m in re.finditer(regex, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, medium_dir):
    return pii.fit_to_corpus(queries.read_table(spark, medium_dir, "documents"))


def test_pattern_spans_match_reference_regexes():
    texts = corpus.random_texts(0, TEXT_FRAGMENTS, 6000, 25)
    actual = [find_pattern_spans(text) for text in encode_single_byte(pa.array(texts))]
    assert [sorted(spans) for spans in actual] == [
        sorted(expected_base_spans(text)) for text in texts
    ]
    assert {kind for spans in actual for kind, _, _ in spans} == set(PII_KINDS)
    assert find_pattern_spans(b"7" * 300_000 + b".1.1.1 " + b"a" * 300_000 + b"@") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [weights.shape for weights in Network.untrained(3, 2, rng).weights]
    network = Network(*(rng.normal(0, 0.5, shape) for shape in shapes))
    batch = (
        rng.integers(4, size=(6, 3)),
        rng.integers(3, size=(6, 3)),
        np.array([0, 1.0, 2]),
    )
    for weights, gradient in zip(network.weights, network.loss_and_slopes(*batch)[1]):
        perturbation = rng.normal(0, 1e-6, weights.shape)
        loss_before = network.loss_and_slopes(*batch)[0]
        weights += perturbation
        loss_delta = network.loss_and_slopes(*batch)[0] - loss_before
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_margins_provide_context_without_emissions_or_trailing_steps():
    rng = np.random.default_rng(2)
    network = Network.untrained(5, 4, rng)
    characters = rng.integers(256, size=(20, 7))
    steps = []
    scores = network.emissions(characters, steps, margin=3)
    assert np.array_equal(scores, network.emissions(characters)[3:-3])
    assert len(steps) == 20 - 3


def test_find_pii_handles_empty_null_and_duplicate_texts(spark, tagger):
    texts = [
        None,
        "",
        "call (030) 555-0199 today",
        "x" * WINDOW_CORE,
        "call (030) 555-0199 today",
    ]
    docs = corpus.create_documents_df(spark, corpus.make_document_rows(texts))
    actual = sorted(
        collect_rows(pii.find_pii(docs, tagger), "doc_id", "pii"),
        key=lambda row: row[0],
    )
    phone_spans = [{"kind": "phone", "start": 5, "end": 19, "is_base": False}]
    assert [spans for _, spans in actual] == [[], [], phone_spans, [], phone_spans]


def test_viterbi_matches_brute_force_and_outside_margins_are_conservative():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 1, 6, 9, 14])
    for _ in range(20):
        emissions = rng.normal(0, 3, (14, 3))
        transitions = rng.normal(size=(3, 3))
        tags = crf.viterbi_decode(emissions, bounds, transitions)
        for start, end in pairwise(bounds):
            paths = np.array(list(product(range(3), repeat=end - start)))
            padded_paths = np.pad(paths, ((0, 0), (1, 1)))
            scores = transitions[padded_paths[:, :-1], padded_paths[:, 1:]].sum(axis=1)
            scores += emissions[np.arange(start, end), paths].sum(axis=1)
            assert tags[start:end].tolist() == paths[scores.argmax()].tolist()
        assert not tags[
            (emissions + crf.outside_margins(transitions)).argmax(axis=1) == 0
        ].any()


def test_tagger_detects_held_out_pii_and_ignores_hard_negatives(tagger, small_dir):
    texts = encode_single_byte(
        pa.array(row["text"][:200] for row in read_table_rows(small_dir, "documents"))
    )
    texts, expected = zip(
        *generate_augmented_examples([(text, []) for text in texts], 1500, seed=9)
    )
    predictions = [
        [s for s in spans if s[2] - s[1] >= pii.MIN_SPAN_CHARS]
        for spans in tagger.tag(texts)
    ]
    assert (
        np.mean(
            [
                predicted == spans
                for predicted, spans in zip(predictions, expected)
                if spans
            ]
        )
        >= 0.93
    )
    assert (
        np.mean(
            [
                not predicted
                for predicted, spans in zip(predictions, expected)
                if not spans
            ]
        )
        >= 0.98
    )


def test_detects_spans_across_window_boundaries(tagger):
    card_number = b" 4000 1234 5678 9011 "
    filler = b"and so on " * 100
    starts = range(2 * WINDOW_CORE - 25, 2 * WINDOW_CORE + 2)
    actual = tagger.tag([filler[:start] + card_number + filler for start in starts])
    assert actual == [[("card", start + 1, start + 20)] for start in starts]


def test_clean_documents_are_not_flagged(spark, tagger, small_dir):
    result_df = pii.find_pii(queries.read_table(spark, small_dir, "documents"), tagger)
    flagged = collect_rows(result_df.where("size(pii) > 0"), "text")
    assert flagged and all(re.search("@|[0-9]{2}", text) for (text,) in flagged)


def test_personal_data_query_includes_all_base_spans(
    spark, tagger, tmp_path, monkeypatch
):
    monkeypatch.setattr(pii, "fit_to_corpus", lambda docs: tagger)
    rows = (
        corpus.make_document_rows(corpus.random_texts(1, TEXT_FRAGMENTS, 300, 25))
        + corpus.edge_case_rows()
    )
    actual = collect_rows(
        queries.personal_data(spark, corpus.write_corpus(tmp_path, documents=rows))
    )
    expected = [
        (row[0], *corpus.span_digest(expected_base_spans(row[1]), PII_KINDS))
        for row in rows
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    spans_by_doc = {row[0]: row[6].split(",") for row in actual}
    for doc_id, text, *_ in rows:
        assert {":".join(map(str, span)) for span in expected_base_spans(text)} <= set(
            spans_by_doc[doc_id]
        )


def test_masks_spans_detected_only_by_tagger(spark, tagger):
    expected_by_input = {
        None: None,
        CODE: CODE,
        "😀 é 1.2.3.4@x.org or call (030) 555-0199 today": "😀 é [EMAIL] or call [PHONE] today",
    }
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, corpus.make_document_rows(expected_by_input))
    )
    masked_df = pii.mask_pii(docs, tagger)
    assert sorted(collect_rows(masked_df, "doc_id", "text")) == list(
        enumerate(expected_by_input.values())
    )
    corpus.assert_conflicting_columns_preserved(masked_df)


def test_learns_new_entity_type_from_labelled_spans(spark):
    def make_example(seed):
        prefix = corpus.generate_prose(seed, 2 + seed % 40)
        badge_id = random.Random(seed).randrange(10**5, 10**6)
        span = "badge", len(prefix) + 1, len(prefix) + 10
        return f"{prefix} ID/{badge_id} {corpus.generate_prose(-seed, 3)}", [span]

    schema = "text string, spans array<struct<kind:string,start:int,end:int>>"
    invalid_rows = [(None, None), ("plain", [(None, 0, 2), ("badge", None, 3)])]
    labelled_df = spark.createDataFrame(
        [*map(make_example, range(300)), *invalid_rows], schema
    )
    texts, expected = zip(*map(make_example, range(1000, 1040)))
    assert pii.fit_to_spans(labelled_df, steps=120).tag(
        encode_single_byte(pa.array(texts))
    ) == list(expected)


def test_fit_to_empty_corpus_returns_tagger(spark):
    assert pii.fit_to_corpus(corpus.create_documents_df(spark, []), steps=1).tag(
        [b""]
    ) == [[]]


def test_ignores_luhn_failures_but_masks_adjacent_cards(spark):
    class StubTagger:
        """Tag the first run of digits and spaces as a card, and its first 12 bytes as a phone."""

        def tag(self, texts):
            spans = (re.search(rb"[0-9][0-9 ]+[0-9]", text).span() for text in texts)
            return [
                [("card", start, end), ("phone", start, start + 12)]
                for start, end in spans
            ]

    expected_by_input = {
        "order 4111111111111112 is late": "order 4111111111111112 is late",
        "orders 4111111111111112 4111111111111113": "orders 4111111111111112 4111111111111113",
        "cards 4111111111111111 5555555555554444": "cards [CARD]",
        "card 4111 1111 1111 1111 12 27, thanks": "card [CARD], thanks",
    }
    masked_df = pii.mask_pii(
        corpus.create_documents_df(spark, corpus.make_document_rows(expected_by_input)),
        StubTagger(),
    )
    assert_same_rows(
        collect_rows(masked_df, "doc_id", "text"),
        list(enumerate(expected_by_input.values())),
    )
