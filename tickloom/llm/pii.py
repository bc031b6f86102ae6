"""PII detection and masking using a character-level BiLSTM-CRF and validated regex patterns.

The tagger processes the full text of every document. It is trained on labelled spans, either
supplied by the caller or matched by the patterns and augmented by :mod:`.pii_augmentation`. Valid
pattern matches are always reported; the tagger adds spans that they miss.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    regexp_extract_all,
    struct,
    substring,
    transform,
    xxhash64,
)

from tickloom.llm.pii_augmentation import generate_augmented_examples
from tickloom.llm.pii_patterns import holds_card, encode_single_byte, find_pattern_spans
from tickloom.llm.rows import (
    ROW_COLUMN,
    bounded_sample,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from tickloom.llm.tagger import TRAINING_STEPS, Span, Tagger, train_tagger
from tickloom.llm.texts import with_text_fields

# Maximum number of training passages, and maximum characters per passage.
MAX_PASSAGES = 4_000
PASSAGE_CHARS = 200

# Predicted spans below this length are ignored, as they are too short to identify a person.
MIN_SPAN_CHARS = 7

# Minimum requirements for each PII kind in any format. These prevent false positives on
# out-of-distribution text, and on order and serial numbers, which only a checksum tells from cards.
_REQUIRED_PATTERN_CHECKS = {
    "email": re.compile(rb"\w@\w|[(\[]at[)\]]").search,
    "ip": re.compile(rb"(?:[^.:]+[.:]){3}").match,
    "card": holds_card,
    "phone": re.compile(rb"(?:\W{0,3}[0-9]){9}").match,
}

_AUGMENTED_EXAMPLES = 30_000

_SCHEMA = "pii array<struct<kind:string,start:long,end:long,is_base:boolean>>"


def fit_to_spans(
    labelled_docs: DataFrame,
    max_passages: int = MAX_PASSAGES,
    steps: int = TRAINING_STEPS,
) -> Tagger:
    """Train a tagger on ``text`` and ``spans`` (structs of ``kind``, ``start`` and ``end``).

    Texts are split into passages, of which at most ``max_passages`` are sampled. A null ``spans``
    array is treated as empty, and a span with a null field is ignored.
    """
    offset = col("number") * PASSAGE_CHARS

    def overlaps_passage(span: Column) -> Column:
        overlaps = (span["start"] < offset + PASSAGE_CHARS) & (span["end"] > offset)
        return span["kind"].isNotNull() & overlaps

    def clip_span(span: Column) -> Column:
        start = greatest(span["start"] - offset, lit(0))
        return struct(
            span["kind"], start, least(span["end"] - offset, lit(PASSAGE_CHARS))
        )

    chunks = regexp_extract_all(text_or_empty(), lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    exploded = labelled_docs.select(
        "spans", posexplode(chunks).alias("number", "passage")
    )
    passages = exploded.withColumn(
        "spans", transform(F.filter("spans", overlaps_passage), clip_span)
    )
    sample = bounded_sample(passages, max_passages, "passage", "number").toArrow()
    spans = (
        [tuple(span.values()) for span in row_spans or ()]
        for row_spans in sample["spans"].to_pylist()
    )
    return train_tagger(list(zip(encode_single_byte(sample["passage"]), spans)), steps)


def fit_to_corpus(
    docs: DataFrame, max_passages: int = MAX_PASSAGES, steps: int = TRAINING_STEPS
) -> Tagger:
    """Train a tagger with weak supervision, using pattern matches as labels.

    Samples one random passage from each of at most ``max_passages`` documents. Passages with a long
    number or an ``@`` outside any span are excluded, as they may contain PII the patterns missed.
    """
    doc_hash = xxhash64("doc_id", "text")
    start = pmod(doc_hash, greatest(length(text_or_empty()) - PASSAGE_CHARS, lit(1)))
    passage = substring(text_or_empty(), start.cast("int") + 1, PASSAGE_CHARS).alias(
        "passage"
    )
    sample = bounded_sample(
        docs.select(passage, doc_hash.alias("key")), max_passages, "key"
    )

    examples = []
    for text in encode_single_byte(sample.toArrow()["passage"]):
        spans = find_pattern_spans(text)
        candidate_offsets = (
            match.start() for match in re.finditer(rb"@|[0-9]{3}", text)
        )
        if all(
            any(start <= offset < end for _, start, end in spans)
            for offset in candidate_offsets
        ):
            examples.append((text, spans))
    return train_tagger(
        examples + generate_augmented_examples(examples, _AUGMENTED_EXAMPLES), steps
    )


def _is_plausible(text: bytes, kind: str, start: int, end: int) -> bool:
    """Check that a span is long enough, does not split a number, and passes its kind's check."""
    splits_number = any(
        0 < i < len(text) and text[i - 1 : i + 1].isdigit() for i in (start, end)
    )
    has_required_pattern = _REQUIRED_PATTERN_CHECKS.get(kind, bool)
    return (
        end - start >= MIN_SPAN_CHARS
        and not splits_number
        and has_required_pattern(text[start:end])
    )


def _reconcile_spans(
    text: bytes, tagged: list[Span]
) -> list[tuple[str, int, int, bool]]:
    """Merge pattern matches with the plausible predicted spans that do not overlap them."""
    pattern_spans = find_pattern_spans(text)
    starts = [start for _, start, _ in pattern_spans]
    prefix_max_end = [0, *accumulate((end for _, _, end in pattern_spans), max)]
    model_spans = [
        (kind, start, end, False)
        for kind, start, end in tagged
        if prefix_max_end[bisect_left(starts, end)] <= start
        and _is_plausible(text, kind, start, end)
    ]
    return sorted(
        [(*span, True) for span in pattern_spans] + model_spans,
        key=lambda span: span[1],
    )


def _detect_spans(
    texts: pa.Array, tagger: Tagger
) -> list[list[tuple[str, int, int, bool]]]:
    encoded = encode_single_byte(texts)
    return list(map(_reconcile_spans, encoded, tagger.tag(encoded)))


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``pii`` array of spans with ``kind``, ``start``, ``end`` and ``is_base`` fields.

    ``is_base`` is true for pattern matches. Offsets are in code points and ends are exclusive.
    Spans are sorted by start, then by kind in ``PII_KINDS`` order. Only pattern matches of
    different kinds can overlap. A null or empty text has no spans.
    """
    return with_text_fields(
        docs, lambda texts: {"pii": _detect_spans(texts, tagger)}, _SCHEMA
    )


def mask_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. A null text stays null.
    """

    def mask_text(raw: bytes, spans: list[tuple[str, int, int, bool]]) -> str:
        text = raw.decode(errors="replace")
        parts = []
        cursor = 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join((*parts, text[cursor:]))

    def mask_batch(texts: pa.Array) -> dict[str, list]:
        detections = zip(
            texts.cast(pa.binary()).to_pylist(), _detect_spans(texts, tagger)
        )
        return {
            "masked": [
                mask_text(raw, spans) if spans else None for raw, spans in detections
            ]
        }

    packed = with_text_fields(
        pack_rows(docs, text=make_valid_utf8("text")), mask_batch, "masked string"
    )
    return unpack_rows(
        packed.withColumn("text", coalesce("masked", col(ROW_COLUMN)["text"])), "text"
    )
