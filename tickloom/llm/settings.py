"""Settings for the built-in queries and the corpus pipeline. Operators do not depend on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tickloom.llm.mixing import MixtureConfig

TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# Blocklist of advertising, adult, gambling and spam sites, applied when no rule matches.
BLOCKED_URLS = (
    "ads-track.example.com",
    "adult-x.example.net",
    "casino-win.example.com",
    "cheap-pills.example.com",
    "free-bets.example.com",
    "spam-farm.example.com",
)

# Sources in each curated domain. All other sources default to "web".
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "encyclopedias": ("src4", "src5"),
    "news": ("src6", "src7", "src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 45, "books": 20, "encyclopedias": 15, "news": 20}
LANGUAGE_WEIGHTS = {"en": 50, "de": 17, "fr": 17, "es": 16}

MIXTURE = MixtureConfig(
    weights={
        **{(domain,): weight for domain, weight in DOMAIN_WEIGHTS.items()},
        **{
            (domain, language): weight
            for domain in DOMAIN_WEIGHTS
            for language, weight in LANGUAGE_WEIGHTS.items()
        },
    },
    max_epochs=2,
)


def with_domain(docs: DataFrame) -> DataFrame:
    """Add a ``domain`` column derived from each document's source."""
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return docs.withColumn("domain", coalesce(*domain_cases, lit("web")))
