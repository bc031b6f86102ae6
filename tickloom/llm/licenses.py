"""Finding licence notices through a positional index of their rare words.

Each word of a template weighs its inverse document frequency among all templates. The rarest ones
are its *anchors*: just so many that a text which lacks them all cannot reach the least score.
Every anchor in a text proposes where the template would start. A proposal stands if the template's
key phrases occur around it, and its score is the share of the template's weight whose postings lie
at the right relative positions, give or take a few inserted or missing words.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate
from tickloom.llm.texts import (
    LOWERCASE_ALNUM_TABLE,
    TokenizedTexts,
    group_structs_by_text,
    with_text_fields,
)

MIN_SCORE = 0.7

# How far a word may stand from where its template has it.
SLACK_WORDS = 6

_NOTICE_TYPE = "struct<label:string,start:long,score:double,is_base:boolean>"
_SCHEMA = f"n_words long, notices array<{_NOTICE_TYPE}>"


class _Postings:
    """Where each licence word stands in a batch of texts, which lie far apart on one line."""

    def __init__(
        self, codes: np.ndarray, places: np.ndarray, vocabulary_size: int
    ) -> None:
        known = np.flatnonzero(codes)
        by_word = known[np.argsort(codes[known], kind="stable")]
        self._places = places[by_word]
        self._starts = np.searchsorted(codes[by_word], np.arange(vocabulary_size + 2))

    def of(self, word: int) -> np.ndarray:
        return self._places[self._starts[word] : self._starts[word + 1]]

    def of_phrase(self, words: np.ndarray) -> np.ndarray:
        """Where the words stand in a row: their postings, intersected by relative position."""
        starts = self.of(words[0])
        for offset, word in enumerate(words[1:], 1):
            starts = starts[
                _any_between(self.of(word), starts + offset, starts + offset)
            ]
        return starts


def _any_between(places: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return np.searchsorted(places, low) < np.searchsorted(places, high, "right")


@dataclass(frozen=True)
class _IndexedTemplate:
    """A template in the index: its words' codes and shares of its weight, and their roles."""

    label: str
    words: np.ndarray
    shares: np.ndarray
    anchors: np.ndarray
    key_phrases: list[np.ndarray]

    def find(
        self, postings: _Postings, min_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """The start and score of each occurrence; of proposals close together, the best."""
        proposed = np.concatenate(
            [postings.of(self.words[at]) - at for at in self.anchors]
        )
        starts, votes = np.unique(proposed, return_counts=True)
        for phrase in self.key_phrases:
            if not len(starts):
                return starts, np.zeros(0)
            last = starts + len(self.words) - len(phrase) + SLACK_WORDS
            stands = _any_between(
                postings.of_phrase(phrase), starts - SLACK_WORDS, last
            )
            starts, votes = starts[stands], votes[stands]

        scores = np.zeros(len(starts))
        for at, (word, share) in enumerate(zip(self.words, self.shares)):
            low = starts + at - SLACK_WORDS
            high = starts + at + SLACK_WORDS
            scores += share * _any_between(postings.of(word), low, high)
        scores = scores.round(9)
        apart = np.diff(starts, prepend=starts[:1]) > min(
            2 * SLACK_WORDS, len(self.words) - 1
        )
        occurrence = np.cumsum(apart)
        ranked = np.lexsort((-votes, -scores, occurrence))
        best = ranked[np.unique(occurrence, return_index=True)[1]]
        best = best[scores[best] >= min_score]
        return starts[best], scores[best]


class LicenseIndex:
    """The index of some templates and base phrases. It travels with the tasks."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        phrases: Mapping[str, str] = BASE_PHRASES,
        min_score: float = MIN_SCORE,
    ) -> None:
        def words_of(*texts: str) -> TokenizedTexts:
            return TokenizedTexts.of(
                pa.array(texts, pa.string()), LOWERCASE_ALNUM_TABLE
            )

        def coded(text: str) -> np.ndarray:
            codes = words_of(text).codes_in(self._vocabulary)
            if not len(codes):
                raise ValueError(f"a template or phrase has no words: {text!r}")
            return codes

        wordings = (
            text for each in templates for text in (each.text, *each.key_phrases)
        )
        self._vocabulary = words_of(*wordings, *phrases).values.unique()
        self._phrases = [(label, coded(phrase)) for phrase, label in phrases.items()]
        self._min_score = min_score

        bodies = [coded(template.text) for template in templates]
        frequency = np.zeros(len(self._vocabulary) + 1)
        for words in bodies:
            frequency[np.unique(words)] += 1
        self._entries = []
        for template, words in zip(templates, bodies):
            weights = np.log1p(len(templates) / frequency[words])
            shares = weights / weights.sum()
            rarest = np.argsort(-shares, kind="stable")
            needed = (
                np.searchsorted(np.cumsum(shares[rarest]), 1 - min_score, "right") + 1
            )
            keys = [coded(phrase) for phrase in template.key_phrases]
            self._entries.append(
                _IndexedTemplate(template.label, words, shares, rarest[:needed], keys)
            )
        self._margin = max(map(len, bodies), default=0) + 2 * SLACK_WORDS

    def scan(self, texts: pa.Array) -> dict[str, object]:
        """The columns that :func:`scan_licenses` adds, for a batch of texts."""
        words = TokenizedTexts.of(texts, LOWERCASE_ALNUM_TABLE)
        # A margin on both sides of each text keeps any proposal from reaching into the next one.
        shifts = self._margin * (2 * np.arange(len(texts)) + 1)
        places = np.arange(len(words.values)) + shifts[words.owner]
        postings = _Postings(
            words.codes_in(self._vocabulary), places, len(self._vocabulary)
        )

        exact = [postings.of_phrase(phrase) for _, phrase in self._phrases]
        found = [(starts, np.ones(len(starts))) for starts in exact]
        found += [entry.find(postings, self._min_score) for entry in self._entries]
        labels = [label for label, _ in self._phrases] + [
            entry.label for entry in self._entries
        ]
        source = np.repeat(np.arange(len(found)), [len(starts) for starts, _ in found])
        starts, scores = map(np.concatenate, zip(*found))

        order = np.argsort(starts, kind="stable")
        origins = words.bounds[:-1] + shifts
        owner = np.searchsorted(origins - self._margin, starts[order], "right") - 1
        notices = group_structs_by_text(
            owner,
            len(texts),
            label=pa.array(labels).take(source[order]),
            start=np.maximum(starts[order] - origins[owner], 0),
            score=scores[order],
            is_base=source[order] < len(exact),
        )
        return {"n_words": words.counts, "notices": notices}


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Add ``n_words`` and all ``notices`` in a text, in order of their ``start`` in words from 0.

    A notice has a ``label`` and a ``score`` up to 1. ``is_base`` marks an exact occurrence of a
    base phrase, which scores 1; the others match a template, and every template that fits a place
    is reported. Case and ASCII punctuation don't matter. A null or empty text has no notices.
    """
    return with_text_fields(docs, (index or LicenseIndex()).scan, _SCHEMA)
