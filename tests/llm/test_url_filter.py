"""Test that URL verdicts match a brute-force reference despite Bloom filter false positives."""

from __future__ import annotations

import re
from itertools import product

import pytest
from pyspark.sql.functions import array, col

from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.data import frame
from tickloom.llm import queries, settings
from tickloom.llm.bloom import MAX_BYTES, BlockedBloomFilter
from tickloom.llm.url_filter import canonicalize_url, classify_urls

RULE_SCHEMA = dict.fromkeys(("verdict", "host", "path"), "string")


def create_urls_df(spark, urls):
    return frame(spark, {"url": "string"}, zip(urls))


def expected_verdict(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (corpus.lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(rule_host + path_prefix), rule_host + path_prefix, verdict)
        for verdict, rule_host, path_prefix in settings.URL_RULES
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    is_blocklisted = f".{host}".endswith(
        tuple(f".{site}" for site in settings.BLOCKED_URLS)
    )
    return (
        host,
        path,
        *max(matching_rules, default=(0, None, "block" if is_blocklisted else "allow"))[
            1:
        ],
    )


def test_uses_longest_matching_rule_with_fallback_to_blocklist(spark, tmp_path):
    hosts = (
        "net",
        ".net",
        "planet",
        "A.Example.NET",
        "myexample.net",
        "example.net:80",
        "É.org",
    )
    hosts += ("example.com", "u@x.example.com", "")
    hosts += ("m.free-bets.example.com", "adult-x.example.net")
    paths = (
        "",
        "/",
        "/en",
        "/en/",
        "/EN/1",
        "/de/x?/en/",
        "/fr/#x",
        "?/de/",
        "/%zz\n/%",
    )
    paths += ("/x" * 900,)
    edge_cases = [
        None,
        "",
        "example.net/",
        "://",
        "a?b=http://x.net/en/",
        *["http://x.net/"] * 3,
    ]
    pages = [
        *enumerate(
            [*(f"http://{h}{p}" for h, p in product(hosts, paths)), *edge_cases]
        ),
        (None, "x"),
    ]
    result_df = queries.url_verdicts(
        spark, corpus.write_corpus(tmp_path, pages=pages + pages[-4:])
    )
    assert_same_rows(
        collect_rows(result_df, "page_id", "host", "path", "rule", "verdict"),
        [(page_id, *expected_verdict(url)) for page_id, url in pages + pages[-4:]],
    )


def test_canonicalizes_url_variants(spark):
    cases = {
        "HTTPS://user@WWW.Example.org.:443/a//b/../%63/?z=1&utm_source=x&a=2#top": "/a/c?a=2&z=1",
        "http://example.org": "/",
        "http://example.org/../?ref=feed": "/",
        "http://example.org/A%2Fb+c%zz": "/A%2Fb+c%zz",
    }
    actual = collect_rows(
        create_urls_df(spark, cases).select(canonicalize_url(col("url")))
    )
    assert actual == [(f"example.org{suffix}",) for suffix in cases.values()]


@pytest.mark.parametrize("filter_bytes", [MAX_BYTES, 64], ids=["roomy", "saturated"])
def test_bloom_filter_false_positives_do_not_block_urls(crowded, filter_bytes):
    blocklist = [f"https://www.example.org/{n}/" for n in range(0, 2000, 2)] + [
        None,
        "",
        " bad.test ",
    ]
    rules = [
        ("allow", "example.org", "/10"),
        ("block", None, "/"),
        ("maybe", "org", "/"),
    ]
    rules += [(verdict, "tie.test", None) for verdict in ("allow", "block")]
    expected_blocked = {
        f"http://example.org/{n}#x": n % 2 == 0 and str(n)[:2] != "10"
        for n in range(300)
    }
    expected_blocked |= {
        "ftp://a.bad.test:21/b": True,
        "x://notbad.test": False,
        "x://tie.test": True,
    }
    pages_df = corpus.with_conflicting_columns(
        create_urls_df(crowded, expected_blocked)
    )
    verdicts_df = classify_urls(
        pages_df,
        frame(crowded, RULE_SCHEMA, rules),
        create_urls_df(crowded, blocklist * 2),
        filter_bytes,
    )
    assert_same_rows(
        collect_rows(verdicts_df.selectExpr("url", "verdict = 'block'")),
        expected_blocked.items(),
    )
    corpus.assert_conflicting_columns_preserved(verdicts_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).select("id", col("id").cast("string").alias("key"))
    bloom = BlockedBloomFilter(keys_df.where("id < 20000"))
    probed_df = keys_df.select(
        "id", bloom.may_contain(array("key"))[0].cast("int").alias("passes")
    )
    hit_rates = dict(collect_rows(probed_df.groupBy(col("id") < 20_000).avg("passes")))
    assert hit_rates[True] == 1 and hit_rates[False] < 0.005
