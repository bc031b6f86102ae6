"""Detect credentials, including multi-part credentials, without Python UDFs.

A credential has up to three parts: an access identifier, a secret and an endpoint. *Base* patterns
are specific enough to be reported on their own. *Weak* patterns, such as a short password, a
username or a host, are reported only when an interval join finds a complementary part nearby in
the same *scope*, which is a paragraph or a section of a configuration file.

Scopes never cross documents, so the join is a binary search over each row's sorted arrays of
parts. The scan therefore needs no shuffle and never materializes pairs of parts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    decode,
    encode,
    flatten,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tickloom.llm.expressions import count_at_most, let, prefix_scan
from tickloom.llm.rows import (
    ROW_COLUMN,
    pack_rows,
    unpack_rows,
    text_or_empty,
    with_computed_columns,
)

# Maximum number of characters between two parts of the same credential.
MAX_LINK_DISTANCE = 300

PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose single capture group, the value, ends the match and has a minimum length.

    Every match contains one of the ``clues`` substrings, so texts with none of them can be skipped.
    """

    kind: str
    regex: str
    least_length: int
    clues: tuple[str, ...] = ("",)


def _assignment_pattern(
    kind: str, key_regex: str, value_regex: str, min_length: int
) -> SecretPattern:
    regex = rf"""(?i)(?:{key_regex})["']?\x20*[:=]\x20*["']?{value_regex}"""
    return SecretPattern(kind, regex, min_length, (":", "="))


def _url_part_pattern(kind: str, after_scheme: str) -> SecretPattern:
    return SecretPattern(kind, f"://{after_scheme}", 1, ("://",))


_PASSWORD_NAMES = (
    r"pass(?:word|wd|phrase)?|pwd|secret|token|(?:access|account|secret)[_-]?key"
)
_IDENTIFIER_NAMES = r"user(?:[_-]?(?:name|id))?|login|(?:client|app|key)[_-]?id|account[_-]?(?:name|sid|id)"
_HOST = r"([A-Za-z0-9][\w.-]*(?::[0-9]+)?)"
# A value that starts with a bracket, $, % or * is a placeholder or a variable.
_NOT_PLACEHOLDER = r"(?![\[<{$%*])"
# A long token that mixes lowercase letters, uppercase letters and digits.
_OPAQUE_TOKEN = (
    r"(?<![\w+/-])(?=[\w+/-]{24})(?=[\w+/-]*?[a-z])(?=[\w+/-]*?[A-Z])(?=[\w+/-]*?[0-9])"
    r"([\w+/-]+={0,2})"
)

BASE_PATTERNS = (
    _assignment_pattern(
        "assign", "password|passwd|secret|token|api_?key", "([A-Za-z0-9+/_.=-]+)", 8
    ),
    SecretPattern("access", "(AKIA[A-Z0-9]+)", 16, ("AKIA",)),
    SecretPattern("hex", "([0-9a-f]{32,})", 32),
)
WEAK_PATTERNS = (
    _assignment_pattern(
        "password", _PASSWORD_NAMES, rf"""{_NOT_PLACEHOLDER}([^\s"';,]+)""", 4
    ),
    _url_part_pattern("password", rf"[\w.+-]*:{_NOT_PLACEHOLDER}([^\s/@:]+)(?=@)"),
    SecretPattern("opaque", _OPAQUE_TOKEN, 24),
    _assignment_pattern("identifier", _IDENTIFIER_NAMES, r"([\w.@+-]+)", 2),
    _url_part_pattern("identifier", r"([\w.+-]+)(?=:[^\s/@:]+@)"),
    _assignment_pattern(
        "endpoint", "host(?:name)?|server|endpoint", rf"(?!\w+://){_HOST}", 2
    ),
    _url_part_pattern("endpoint", rf"(?:[^\s/@]+@)?{_HOST}"),
)
BASE_KINDS = tuple(pattern.kind for pattern in BASE_PATTERNS)

# A scope ends at a blank line, or before a [section] header or a --- separator.
_SCOPE_END = r"\n(?=[\t\r\x20]*\n|\[[\w\x20.-]+\][\t\r\x20]*\n|---)"

_MATCH_LENGTHS_TYPE = "array<struct<gap:int,length:int,value:int>>"


def _match_lengths(text: Column, regex: str, group: int = 1) -> Column:
    """Return the lengths of each match's preceding ``gap``, full text and captured ``value``."""

    def get_lengths(strings: Column) -> Column:
        return transform(strings, lambda string: F.length(string))

    def measure_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(matches))
        values = regexp_extract_all(text, lit(regex), group)
        lengths = arrays_zip(
            get_lengths(gaps), get_lengths(matches), get_lengths(values)
        ).cast(_MATCH_LENGTHS_TYPE)
        return when(size(matches) > 0, lengths).otherwise(array())

    return let(regexp_extract_all(text, lit(regex), 0), measure_matches)


def _match_end_offsets(match_lengths: Column) -> Column:
    """Compute match end offsets as a cumulative sum of lengths, since Spark reports no offsets."""
    increments = transform(match_lengths, lambda match: match["gap"] + match["length"])
    return prefix_scan(increments, lambda x, acc: x + acc)


def _find_credential_parts(text: Column) -> Column:
    """Find all sufficiently long matches. Base parts span the full match, weak parts the value."""
    patterns = (*BASE_PATTERNS, *WEAK_PATTERNS)
    kinds = lit([pattern.kind for pattern in patterns])
    min_lengths = lit([pattern.least_length for pattern in patterns])

    def locate_parts(match_lengths: Column, index: Column) -> Column:
        def build_part(match: Column, end: Column) -> Column:
            length = when(index < len(BASE_PATTERNS), match["length"]).otherwise(
                match["value"]
            )
            fields = struct(
                (end - length).alias("start"),
                index.alias("pattern"),
                end.alias("end"),
                (end - match["value"]).alias("value_start"),
                kinds[index].alias("kind"),
            )
            return when(match["value"] >= min_lengths[index], fields)

        return F.filter(
            zip_with(match_lengths, _match_end_offsets(match_lengths), build_part),
            lambda part: part.isNotNull(),
        )

    def match_pattern(pattern: SecretPattern) -> Column:
        may_match = reduce(
            or_, (text.contains(substring) for substring in pattern.clues)
        )
        return when(may_match, _match_lengths(text, pattern.regex)).otherwise(array())

    return flatten(transform(array(*map(match_pattern, patterns)), locate_parts))


def _filter_by_kind(parts: Column, *kinds: str) -> Column:
    return F.filter(parts, lambda part: part["kind"].isin(*kinds))


def _with_proximity_interval(parts: Column, scope_ends: Column, reach: int) -> Column:
    """Add to each part the ``low`` to ``high`` interval that a complementary part must overlap."""

    def add_interval(part: Column) -> Column:
        def clamp_to_scope(scope_index: Column) -> Column:
            low = greatest(part["start"] - reach - 1, get(scope_ends, scope_index - 1))
            high = least(part["end"] + reach + 1, get(scope_ends, scope_index))
            return part.withField("low", low).withField("high", high)

        return let(count_at_most(scope_ends, part["start"]), clamp_to_scope)

    return transform(parts, add_interval)


def _interval_join(
    left: Column,
    right: Column,
    low_field: str = "low",
    high_field: str = "high",
    anti: bool = False,
) -> Column:
    """Semi-join the left parts to the right parts on interval overlap, or anti-join if ``anti``.

    The overlap count is the number of right parts that start before the interval ends, minus the
    number that end at or before its start.
    """

    def probe(index: Column) -> Column:
        def should_keep(part: Column) -> Column:
            n_started = count_at_most(index["starts"], part[high_field] - 1)
            return (n_started > count_at_most(index["ends"], part[low_field])) != anti

        return F.filter(left, should_keep)

    def build_index(parts: Column) -> Column:
        starts = sort_array(parts["start"])
        ends = sort_array(parts["end"])
        return struct(starts.alias("starts"), ends.alias("ends"))

    return let(let(right, build_index), probe)


def _find_linked_secrets(parts: Column) -> Column:
    """Find passwords near an identifier or endpoint, and opaque tokens near an identifier.

    URLs often contain random tokens, so an endpoint alone does not make an opaque token a secret.
    """
    identifiers = _filter_by_kind(parts, "access", "identifier")
    identifiers_and_endpoints = _filter_by_kind(
        parts, "access", "identifier", "endpoint"
    )
    return concat(
        _interval_join(_filter_by_kind(parts, "password"), identifiers_and_endpoints),
        _interval_join(_filter_by_kind(parts, "opaque"), identifiers),
    )


def _find_related_parts(parts: Column, linked_secrets: Column) -> Column:
    """Find identifiers and endpoints near a secret.

    A bare hex string is often a checksum, so it is not enough to report a nearby endpoint.
    """
    secrets = concat(linked_secrets, _filter_by_kind(parts, "assign"))
    return concat(
        _interval_join(
            _filter_by_kind(parts, "identifier"),
            concat(secrets, _filter_by_kind(parts, "hex")),
        ),
        _interval_join(_filter_by_kind(parts, "endpoint"), secrets),
    )


def _merge_findings(parts: Column, weak_parts: Column) -> Column:
    """Return sorted spans for the base parts and any weak parts that do not overlap them."""

    def to_span(part: Column) -> Column:
        return struct(
            *(part[n].alias(n) for n in ("kind", "start", "end", "value_start"))
        )

    base_parts = _filter_by_kind(parts, *BASE_KINDS)
    non_overlapping = _interval_join(weak_parts, base_parts, "start", "end", anti=True)
    return transform(sort_array(concat(base_parts, non_overlapping)), to_span)


def _scan_documents(docs: DataFrame, reach: int) -> DataFrame:
    """Return packed rows with their non-null ``text`` and detected ``secrets``."""
    text = col("text")
    parts = col("parts")
    linked_secrets = col("linked")
    return with_computed_columns(
        pack_rows(docs, text=text_or_empty()),
        matches=_find_credential_parts(text),
        scope_ends=when(
            size("matches") > 0,
            _match_end_offsets(_match_lengths(text, _SCOPE_END, group=0)),
        ),
        parts=_with_proximity_interval(col("matches"), col("scope_ends"), reach),
        linked=_find_linked_secrets(parts),
        secrets=_merge_findings(
            parts, concat(linked_secrets, _find_related_parts(parts, linked_secrets))
        ),
    )


def find_secrets(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add a ``secrets`` array with each finding's ``kind``, ``start``, ``end`` and ``value_start``.

    Offsets are in code points and ends are exclusive. Findings are sorted by start, then by pattern
    order. Findings of different kinds may overlap. A null or empty text has no findings.
    """
    return unpack_rows(_scan_documents(docs, reach), "secrets")


def _redact_spans(utf32_text: Column, spans: Column, placeholder: str) -> Column:
    """Replace sorted spans in UTF-32 text with ``placeholder``, merging any that overlap or touch."""

    # A fixed-width encoding can be sliced at any offset without a scan. Prepend a byte order mark
    # so the decoder does not mistake a character in the text for one.
    def slice_text(start: Column, end: Column) -> Column:
        segment = F.substring(
            utf32_text, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        return decode(concat(lit(b"\x00\x00\xfe\xff"), segment), "UTF-32")

    def get_gap_text(prev_end: Column, span: Column) -> Column:
        start = coalesce(prev_end, lit(0))
        end = coalesce(span["start"], F.length(utf32_text) / 4)
        return when(
            prev_end.isNull() | span.isNull() | (start < end), slice_text(start, end)
        )

    running_max_ends = prefix_scan(spans["end"], lambda x, acc: greatest(x, acc))
    return array_join(
        zip_with(array_prepend(running_max_ends, None), spans, get_gap_text),
        placeholder,
    )


def redact_secrets(
    docs: DataFrame,
    reach: int = MAX_LINK_DISTANCE,
    placeholder: str = PLACEHOLDER,
    length_column: str | None = None,
) -> DataFrame:
    """Return all rows with the values detected by :func:`find_secrets` redacted from ``text``.

    The key in an assignment is preserved. Texts without findings, including nulls, are unchanged.
    If ``length_column`` is given, it is updated with the new length of each redacted text.
    """

    def to_value_span(span: Column) -> Column:
        return struct(span["value_start"].alias("start"), span["end"].alias("end"))

    has_secrets = size("values") > 0
    redacted_text = let(
        encode("text", "UTF-32"),
        lambda utf32: _redact_spans(utf32, col("values"), placeholder),
    )
    rows = with_computed_columns(
        _scan_documents(docs, reach),
        values=sort_array(transform("secrets", to_value_span)),
        text=when(has_secrets, redacted_text),
    )
    redacted_row = col(ROW_COLUMN).withField("text", col("text"))
    if length_column is not None:
        length = F.length("text").cast(docs.schema[length_column].dataType)
        redacted_row = redacted_row.withField(length_column, length)
    return unpack_rows(
        rows.withColumn(
            ROW_COLUMN, when(has_secrets, redacted_row).otherwise(col(ROW_COLUMN))
        )
    )
