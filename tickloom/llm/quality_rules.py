"""Quality rules with adaptive thresholds per language and source. No Python UDFs are used.

:func:`measure` computes counts for each text. :func:`sketch_signals` summarises the ratios
derived from those counts in mergeable quantile sketches: histograms with logarithmic bins, as in
Masson, Rim and Lee, "DDSketch" (2019). :func:`fit_thresholds` computes Tukey fences from each
group's quartiles, and :func:`apply_thresholds` joins them back. Unlike percentile cutoffs, these
fences reject nothing from a group that has no outliers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    explode,
    expm1,
    get,
    greatest,
    length,
    lit,
    log1p,
    map_from_arrays,
    map_from_entries,
    max_by,
    percentile,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickloom.llm.expressions import covered_length, let
from tickloom.llm.rows import (
    ROW_COLUMN,
    pack_rows,
    unpack_rows,
    text_or_empty,
    with_struct_fields,
)
from tickloom.operators.skew import lookup_join
from tickloom.session import materialize

GROUP_COLUMNS = ("lang", "source")

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Distance from a quartile to its outlier fence, in interquartile ranges.
IQR_MULTIPLIER = 4.0

# A group with fewer documents falls back to the merged sketch of its parent group.
MIN_GROUP_DOCUMENTS = 50

_WORD = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 8

# Sketches have a relative error of 0.5%, and an absolute resolution of 0.00001 near zero.
_BIN_GROWTH, _BIN_UNIT = math.log(1.01), 0.001


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts, flagged when unusually high or, if ``two_sided``, unusually low.

    ``least_spread`` is a lower bound on the interquartile range, needed for example when the count
    is zero for most documents in a group.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return col(self.count) / greatest(col(self.per), lit(1))


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.6, two_sided=True),
    Signal("symbols", "n_symbols", "word_chars", 0.01),
    Signal("capitals", "n_capitals", "word_chars", 0.04),
    Signal("non_letters", "n_non_letters", "word_chars", 0.07),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.07),
)


def _count_words_in_duplicate_windows(words: Column) -> Column:
    """Count the words covered by duplicate windows, sorting to make duplicates adjacent."""

    def build_window(start: Column) -> Column:
        window_words = (words[start + offset] for offset in range(_WINDOW_WORDS))
        return struct(
            concat_ws(" ", *window_words).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            before = get(ordered, i - 1)["words"]
            after = get(ordered, i + 1)["words"]
            return (window["words"] == before) | (window["words"] == after)

        return F.filter(ordered, is_duplicate)["start"]

    def to_span(start: Column) -> Column:
        return struct(start.alias("start"), (start + _WINDOW_WORDS).alias("end"))

    windows = transform(sequence(lit(0), size(words) - _WINDOW_WORDS), build_window)
    return covered_length(
        transform(let(sort_array(windows), find_duplicate_starts), to_span)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows, short-circuiting if all window hashes are distinct."""

    def merge_ngrams(ngrams: Column, width: int) -> Column:
        def hash_pairs(items: Column) -> Column:
            count = size(items) - width
            halves = F.slice(items, 1, count), F.slice(items, width + 1, count)
            return zip_with(*halves, lambda left, right: xxhash64(left, right))

        return let(ngrams, hash_pairs)

    hashes = merge_ngrams(merge_ngrams(merge_ngrams(words, 1), 2), 4)
    num_windows = size(words) - _WINDOW_WORDS + 1
    all_distinct = (num_windows < 2) | (size(array_distinct(hashes)) == num_windows)
    return when(all_distinct, 0).otherwise(_count_words_in_duplicate_windows(words))


def measure(docs: DataFrame) -> DataFrame:
    """Add counts over each full text, and a ``base_failed`` flag for short or repetitive texts.

    Words are split on ASCII whitespace and lines on line feeds. The counts are ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``, ``n_non_letters``,
    ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line) and
    ``n_repeat_words`` (words in eight-word windows that occur twice or more). All are 0 for a null
    or empty text, which fails the base rules.
    """
    text = text_or_empty()

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(_WORD), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    stats = let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return with_struct_fields(docs, stats).withColumn("base_failed", failed)


def _group_key(group_cols: Sequence[str]) -> Column:
    """Combine the grouping columns into a single null-safe join key."""
    return array(*(col(name).cast("string") for name in group_cols)).cast(
        "array<string>"
    )


def sketch_signals(
    doc_stats: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Count the ``documents`` that pass the base rules, per ``group``, ``signal`` and ``bin``.

    Sketches merge by summing counts, so the union of several corpora's sketches is the sketch of
    the combined corpus. A sketch has at most a few thousand bins, regardless of document count.
    """
    bins = [
        F.round(log1p(signal.value / _BIN_UNIT) / _BIN_GROWTH) for signal in SIGNALS
    ]
    names = lit([signal.name for signal in SIGNALS])
    binned = doc_stats.where(~col("base_failed")).select(
        _group_key(group_cols).alias("group"),
        explode(map_from_arrays(names, array(*bins).cast("array<int>"))),
    )
    grouped = binned.toDF("group", "signal", "bin").groupBy("group", "signal", "bin")
    return grouped.agg(F.count("*").alias("documents"))


def _compute_quartiles(sketches: DataFrame) -> DataFrame:
    """Merge sketches by ``pool`` and compute ``documents`` counts and per-signal ``quartiles``."""
    value = _BIN_UNIT * expm1(col("bin") * _BIN_GROWTH)
    per_signal = sketches.groupBy("pool", "signal").agg(
        F.sum("documents").alias("documents"),
        percentile(value, [0.25, 0.75], col("documents")).alias("values"),
    )
    return per_signal.groupBy("pool").agg(
        F.max("documents").alias("documents"),
        map_from_entries(collect_list(struct("signal", "values"))).alias("quartiles"),
    )


def fit_thresholds(
    sketches: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute each ``group``'s outlier ``fences``: a ``low`` and a ``high`` bound per signal.

    Uses the most specific ``pool`` with at least ``min_documents``: the group itself, then its
    language across all sources, and finally the whole corpus regardless of size.
    """
    group = col("group")
    pools = explode(
        transform(sequence(lit(0), size(group)), lambda depth: F.slice(group, 1, depth))
    )
    quartiles = _compute_quartiles(sketches.withColumn("pool", pools))
    eligible = quartiles.where(
        (col("documents") >= min_documents) | (size("pool") == 0)
    )

    def compute_bounds(signal: Signal) -> Column:
        q1, q3 = (col("quartiles")[signal.name][index] for index in (0, 1))
        margin = iqr_multiplier * greatest(q3 - q1, lit(signal.least_spread))
        low = q1 - margin if signal.two_sided else lit(0.0)
        return struct(low.alias("low"), (q3 + margin).alias("high")).alias(signal.name)

    bounds = eligible.select(
        "pool", struct(*map(compute_bounds, SIGNALS)).alias("fences")
    )
    candidates = (
        sketches.select("group")
        .distinct()
        .withColumn("pool", pools)
        .join(bounds, "pool")
    )
    most_specific = max_by(struct("pool", "fences"), size("pool")).alias("best")
    return candidates.groupBy("group").agg(most_specific).select("group", "best.*")


def apply_thresholds(
    doc_stats: DataFrame,
    thresholds: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
) -> DataFrame:
    """Add ``outliers`` (out-of-bounds signals) and ``kept`` (no outliers and base rules passed).

    Bounds are inclusive. A group without thresholds is checked against the base rules only.
    """

    def flag_outlier(signal: Signal) -> Column:
        bounds = col("fences")[signal.name]
        return when(
            ~col(signal.name).between(bounds["low"], bounds["high"]), signal.name
        )

    packed = pack_rows(
        doc_stats, group=_group_key(group_cols), **{s.name: s.value for s in SIGNALS}
    )
    flagged = (
        lookup_join(packed, thresholds, ["group"], "left")
        .withColumn("outliers", array_compact(array(*map(flag_outlier, SIGNALS))))
        .withColumn("kept", ~col(ROW_COLUMN)["base_failed"] & (size("outliers") == 0))
    )
    return unpack_rows(flagged, "outliers", "kept")


def fit_and_apply_thresholds(
    doc_stats: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Fit thresholds on the output of :func:`measure` and apply them to the same documents.

    The input is materialized so that its counts are computed only once; drop unneeded columns
    first. A null language or source forms its own group, and duplicate rows are all counted.
    """
    doc_stats = materialize(doc_stats)
    sketches = sketch_signals(doc_stats, group_cols)
    thresholds = materialize(fit_thresholds(sketches, iqr_multiplier, min_documents))
    return apply_thresholds(doc_stats, thresholds, group_cols)


def drop_low_quality(
    docs: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Return the rows kept by :func:`fit_and_apply_thresholds`, with only the original columns."""
    packed = pack_rows(docs, **{name: col(name) for name in ("text", *group_cols)})
    return unpack_rows(
        fit_and_apply_thresholds(measure(packed).drop("text"), group_cols).where("kept")
    )
