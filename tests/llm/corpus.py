"""Helpers for building small test corpora. All text in this folder is synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pyarrow.parquet as pq

from tests.support.data import arrow_table, frame

DOCUMENTS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
TABLES = {
    "documents": DOCUMENTS,
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int"},
    "pages": {"page_id": "bigint", "url": "string"},
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "row_key",
        "group",
        "found",
        "parts",
        "keys",
        "possible",
        "identity",
        "component",
    ),
    *("leads", "values", "masked", "fences", "wanted", "_salt", "_salts", "odd.name"),
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_LOWER)


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def checksum(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def span_digest(spans, kinds):
    """Return the count per kind and the checksum of the (kind, start, end) spans."""
    sorted_spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    counts = (sum(span[0] == kind for span in spans) for kind in kinds)
    return *counts, checksum(":".join(map(str, span)) for span in sorted_spans)


def generate_prose(
    seed,
    num_words=60,
    syllables=("ta", "re", "no", "mi", "sul", "ké", "on", "da", "vi", "ur"),
):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def random_texts(seed, fragments, count, fragment_limit):
    """Generate random concatenations of ``fragments`` for fuzzing scanners."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]


def make_document_rows(texts, first=0):
    return [
        (first + n, text, "en", "src0", len(text or "")) for n, text in enumerate(texts)
    ]


def edge_case_rows():
    """Return rows covering nulls in each column, blank and long texts, and duplicate rows and IDs."""
    short_texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "İ ẞ K \u00a0\u2028\x1c\x00 😀\ufeff",
    ]
    return [
        *make_document_rows(
            [*short_texts, generate_prose(1, 30_000), "x" * 40_000, "la " * 5_000],
            first=9000,
        ),
        *[(9100, generate_prose(2), "de", "src1", 1)] * 3,
        (9100, generate_prose(3), None, "src1", None),
        (None, generate_prose(4), "en", None, 5),
        (None, None, None, None, None),
    ]


def create_documents_df(spark, rows):
    return frame(spark, DOCUMENTS, rows)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "map(1, 2) AS m",
    )


def assert_conflicting_columns_preserved(df):
    rows = df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).collect()
    assert rows and set(map(tuple, rows)) == {CONFLICTING_COLUMNS}


def write_corpus(folder, **tables):
    """Write a Parquet dataset to ``folder``. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
