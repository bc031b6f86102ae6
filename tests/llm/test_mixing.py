"""Test hierarchical token budget allocation and seeded sampling across epochs."""

from __future__ import annotations

import random
from collections import defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.llm import corpus
from tests.support.compare import collect_rows
from tickloom.llm import queries, settings
from tickloom.llm.mixing import MixtureConfig, allocate, mix


def allocate_budgets(spark, supplies, config):
    rows = [(list(path), supply) for path, supply in supplies.items()]
    budgets_df = allocate(
        spark.createDataFrame(rows, "path array<string>, supply long"), config
    )
    return {
        tuple(path): budget
        for path, budget in collect_rows(budgets_df, "path", "budget")
    }


def expected_budgets(supplies, config, path, node_budget):
    """Split the budget among children by weight, redistributing any excess over their capacity."""
    if path in supplies:
        return {path: node_budget}
    capacity = defaultdict(int)
    for leaf, supply in supplies.items():
        if leaf[: len(path)] == path:
            capacity[leaf[: len(path) + 1]] += supply * config.max_epochs
    allocated = dict.fromkeys(capacity, Fraction(0))
    while (
        remaining := node_budget - sum(allocated.values())
    ) and allocated != capacity:
        weights = {
            c: config.weights.get(c, 1) for c in capacity if allocated[c] < capacity[c]
        }
        for child, weight in weights.items():
            increment = Fraction(remaining * weight, sum(weights.values()))
            allocated[child] = min(capacity[child], allocated[child] + increment)
    subtrees = (
        expected_budgets(supplies, config, child, share)
        for child, share in allocated.items()
    )
    return {leaf: budget for subtree in subtrees for leaf, budget in subtree.items()}


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    supplies = {
        ("web", "en", "a"): 10,
        ("web", "en", "b"): 900,
        ("web", "de", "a"): 20,
        ("web", "fr", "a"): 900,
        ("books", "en", "c"): 900,
        ("books", "en", "banned"): 900,
    }
    weights = {("web",): 3, ("web", "en"): 3, ("books", "en", "banned"): 0}
    assert allocate_budgets(
        spark, supplies, MixtureConfig(weights, total_tokens=800, max_epochs=2)
    ) == {
        ("web", "en", "a"): 20,
        ("web", "en", "b"): 400,
        ("web", "de", "a"): 40,
        ("web", "fr", "a"): 140,
        ("books", "en", "c"): 200,
    }


@pytest.mark.parametrize("total", [7, 60_001, 10**9])
def test_integer_budgets_sum_to_total_and_approximate_exact_shares(spark, total):
    rng = random.Random(total)
    paths = {tuple(rng.choices(["a", "b", "c", None], k=3)) for _ in range(50)}
    supplies = {path: int(10 ** rng.uniform(0, 4)) for path in sorted(paths, key=str)}
    weighted_paths = [
        path[:depth] for path in supplies for depth in (1, 2, 3) if None not in path
    ]
    config = MixtureConfig(
        {path: rng.randint(1, 9) for path in weighted_paths}, total_tokens=total
    )
    actual = allocate_budgets(spark, supplies, config)
    assert sum(actual.values()) == min(total, 4 * sum(supplies.values()))
    expected = expected_budgets(supplies, config, (), total)
    assert actual.keys() == expected.keys() and all(
        abs(actual[p] - expected[p]) <= 3 for p in expected
    )


def test_chunked_allocation_for_skewed_parent_matches_reference(crowded):
    supplies = {(f"host{n}",): 1 + n * 37 % 500 for n in range(300)}
    config = MixtureConfig(levels=("source",), total_tokens=50_000, max_epochs=1)
    actual = allocate_budgets(crowded, supplies, config)
    expected = expected_budgets(supplies, config, (), 50_000)
    assert sum(actual.values()) == 50_000 and all(
        abs(actual[p] - expected[p]) < 1 for p in expected
    )


def test_each_leaf_samples_shortest_epoch_prefix_that_fills_budget(spark, crowded):
    rng = random.Random(0)
    sources = rng.choices(["hot", "rare", None], [30, 1, 6], k=400)
    rows = [
        (n, "text", "en", source, rng.randrange(30)) for n, source in enumerate(sources)
    ]
    config = MixtureConfig(
        levels=("lang", "source"), total_tokens=3000, max_epochs=3, seed=5
    )

    def collect_samples_by_source(docs, config):
        mixture_df = mix(docs, config, col("n_chars"))
        grouped = defaultdict(list)
        for source, budget, *sample in collect_rows(
            mixture_df,
            "source",
            "leaf_budget",
            "epoch",
            "draw",
            "doc_id",
            "n_tokens",
            "tokens_used",
        ):
            grouped[source, budget].append(tuple(sample))
        return {
            source: (budget, sorted(samples))
            for (source, budget), samples in grouped.items()
        }

    all_samples = collect_samples_by_source(
        corpus.create_documents_df(spark, rows), replace(config, total_tokens=10**9)
    )
    reordered_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(crowded, [*rows[::-1], (999, None)])
    )
    selected_samples = collect_samples_by_source(reordered_df, config)
    assert sum(budget for budget, _ in selected_samples.values()) == 3000
    for source, (budget, samples) in selected_samples.items():
        *_, token_counts, tokens_used = zip(*samples)
        assert [sample[:4] for sample in samples] == [
            sample[:4] for sample in all_samples[source][1][: len(samples)]
        ]
        assert tokens_used[:-1] == token_counts[:-1] and sum(tokens_used) == budget
        assert sum(token_counts[:-1]) < budget <= sum(token_counts)
    epoch_orders = [
        [sample[2] for sample in all_samples["hot"][1] if sample[0] == epoch]
        for epoch in range(3)
    ]
    assert epoch_orders[0] != epoch_orders[1] != epoch_orders[2]
    assert sorted(epoch_orders[2]) == [
        row[0] for row in rows if row[3] == "hot" and row[4]
    ]


def test_source_mixture_matches_domain_weights(spark, medium_dir):
    mixture_df = queries.source_mixture(spark, medium_dir)
    domain_tokens = dict(collect_rows(mixture_df.groupBy("domain").sum("tokens_used")))
    shares = {
        domain: 100 * count / sum(domain_tokens.values())
        for domain, count in domain_tokens.items()
    }
    assert shares == pytest.approx(settings.DOMAIN_WEIGHTS, abs=0.01)


@pytest.mark.parametrize(
    "mistake", [{"weights": {("a",): -1}}, {"max_epochs": 0}, {"levels": ()}]
)
def test_rejects_invalid_config(mistake):
    with pytest.raises(ValueError):
        MixtureConfig(**mistake)
