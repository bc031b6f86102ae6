"""URL classification using allow/block rules and an arbitrarily large blocklist.

Rules and blocklist URLs are encoded as join keys. Each page's URL yields a few lookup keys, and a
blocked Bloom filter discards nearly all keys with no matching entry. Only pages with a candidate
match reach the exact hash join, which removes false positives; other pages are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    url_decode,
    when,
)

from tickloom.llm.bloom import MAX_BYTES, BlockedBloomFilter
from tickloom.llm.rows import pack_rows, unpack_rows, with_computed_columns
from tickloom.operators.skew import lookup_join
from tickloom.session import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Query parameters that only track visitors and do not affect which page is served.
_TRACKING_PARAM_PATTERN = r"^(?:utm_[a-z]+|gclid|fbclid|msclkid|ref)(?:=|\z)"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _LOWER)


def split_url(url: Column) -> tuple[Column, Column, Column]:
    """Return the host (ASCII-lowercased), path and query. All are empty if ``://`` is missing."""
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, n) for n in (1, 2, 3)
    )
    return _ascii_lower(host), path, query


def _normalize_host(host: Column) -> Column:
    """Strip user info, the port, trailing dots and a leading ``www.`` from a host."""
    hostname = regexp_replace(substring_index(host, "@", -1), r":[0-9]*\z", "")
    return regexp_replace(rtrim(hostname, lit(".")), r"^www\.", "")


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, such as ``example.org/a/b?id=1``.

    Removes the scheme, user info, port, ``www.``, fragment, tracking parameters, and repeated or
    trailing slashes. Resolves dot segments, decodes percent-encoded unreserved characters in the
    path, and sorts the query parameters.
    """
    host, path, query = split_url(url)

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    # Double-encode all escapes except those of unreserved characters, so decoding preserves them.
    escaped = regexp_replace(
        path, r"(?i)%(?!2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)", "%25"
    )
    decoded = url_decode(replace(escaped, lit("+"), lit("%2B")))
    segments = F.filter(split(decoded, "/"), lambda segment: ~segment.isin("", "."))
    resolved = aggregate(segments, array().cast("array<string>"), resolve_segment)
    path_segments = when(decoded.contains(".."), resolved).otherwise(segments)
    parameters = F.filter(
        split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN)
    )
    base_url = concat(_normalize_host(host), lit("/"), array_join(path_segments, "/"))
    return rtrim(
        concat_ws("?", base_url, array_join(sort_array(parameters), "&")), lit("?")
    )


def _rule_key(host: Column, path: Column) -> Column:
    """Build a rule's join key. Canonical URLs have no ``#``, so no blocklist key can equal it."""
    return concat(host, lit("#"), path)


def _entries(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Build a lookup table with one row per ``key``. A greater ``decision`` takes precedence."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rule_entries = rules.where(
        (col("host") != "") & col("verdict").isin("allow", "block")
    ).select(
        _rule_key(host, path).alias("key"),
        concat(host, path).alias("rule"),
        "verdict",
        host.alias("host"),
        length(path).alias("path_length"),
    )
    url = trim("url")
    url = when(url.rlike("^[^/?#]*://"), url).otherwise(concat(lit("://"), url))
    blocklist_entries = blocklist.select(
        canonicalize_url(url).alias("key"),
        lit("block").alias("verdict"),
        _normalize_host(split_url(url)[0]).alias("host"),
    )
    decision = struct(length("rule").alias("priority"), "verdict", "rule", "key")
    return (
        rule_entries.unionByName(
            blocklist_entries.where(col("host") != ""), allowMissingColumns=True
        )
        .groupBy("key", "path_length", size(split("host", r"\.")).alias("labels"))
        .agg(F.max(decision).alias("decision"))
    )


def _build_lookup_keys(entries: DataFrame) -> Column:
    """Build a URL's lookup keys for each shape (host label count, path length) in ``entries``."""
    key_shapes = entries.select("labels", "path_length").distinct().collect()
    host, path = col("host"), col("path")

    def build_key(shape: Column) -> Column:
        label_count, path_length = shape[0], shape[1]

        def domain_suffix(hostname: Column) -> Column:
            return call_function("substring_index", hostname, lit("."), -label_count)

        rule_key = _rule_key(domain_suffix(host), left(path, path_length))
        return coalesce(rule_key, concat(domain_suffix(col("site")), lit("/")))

    shapes_array = array(*(array(*map(lit, shape)) for shape in key_shapes)).cast(
        "array<array<int>>"
    )
    return array_distinct(
        array_append(transform(shapes_array, build_key), col("canonical_url"))
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    max_filter_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``canonical_url`` and ``verdict`` (allow or block).

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host and
    all subdomains by path prefix. The longest match applies and is recorded in ``rule``; block
    takes precedence on ties. If no rule matches, a page is blocked when ``blocklist`` has a ``url``
    with the same canonical form, or a bare host equal to the page's host or a parent domain. That
    entry is recorded in ``listed_as``. All other URLs are allowed, including null or malformed
    ones. Rules and entries are deduplicated, and those without a host are ignored.
    """
    entries = materialize(_entries(rules, blocklist))
    bloom = BlockedBloomFilter(entries, max_bytes=max_filter_bytes)

    url = col("url")
    host, path, _ = split_url(url)
    screened = with_computed_columns(
        pack_rows(
            pages,
            host=host,
            path=path,
            site=_normalize_host(host),
            canonical_url=canonicalize_url(url),
        ),
        keys=_build_lookup_keys(entries),
        passes=bloom.may_contain(col("keys")),
        possible=F.filter("keys", lambda _, index: col("passes")[index]),
    )
    unmatched, candidates = (
        screened.where((size("possible") > 0) == has_hit) for has_hit in (False, True)
    )

    # Pages from a hot host share candidate keys, so deduplicate before the join to avoid skew.
    probe_keys = (
        candidates.select("possible").distinct().withColumn("key", explode("possible"))
    )
    matches = probe_keys.join(entries.hint("shuffle_hash"), "key")
    decisions = materialize(
        matches.groupBy("possible").agg(F.max("decision").alias("decision"))
    )
    with_decisions = lookup_join(candidates, decisions, ["possible"], "left")

    decision = col("decision")
    classified = with_decisions.unionByName(
        unmatched, allowMissingColumns=True
    ).withColumns(
        {
            "rule": decision["rule"],
            "verdict": coalesce(decision["verdict"], lit("allow")),
            "listed_as": when(decision["rule"].isNull(), decision["key"]),
        }
    )
    return unpack_rows(
        classified, "host", "path", "rule", "verdict", "canonical_url", "listed_as"
    )
