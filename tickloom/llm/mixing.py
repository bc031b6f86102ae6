"""Weighted data mixing with hierarchical token budgets.

The token budget is allocated top-down over a tree of domains, languages and sources. Each node
splits its budget among its children by weight, capping each at what its subtree can supply in
``max_epochs``. A child's shortfall is redistributed to its siblings, and moves up a level only when
they are all at capacity too.

Each leaf then samples its documents epoch by epoch, with a new seeded order each time, until its
budget is spent. Full epochs need no ordering and the final partial epoch needs only a cutoff, so
the documents are never sorted and their texts are only filtered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    expr,
    floor,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.rows import ROW_COLUMN, pack_rows, unpack_rows, text_or_empty
from tickloom.operators.ordered import OrderedRows, max_fold, sum_fold
from tickloom.operators.skew import lookup_join
from tickloom.session import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    ``levels`` are the columns that define the hierarchy. ``weights`` maps paths such as
    ``("web",)`` or ``("web", "en")`` to weights relative to their siblings. Unlisted paths and null
    values use ``default_weight``. A weight of 0 excludes a subtree, even if the others cannot fill
    the budget. ``total_tokens`` is the budget and defaults to the corpus token count.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    levels: Sequence[str] = ("domain", "lang", "source")
    total_tokens: int | None = None
    max_epochs: int = 4
    default_weight: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min([self.default_weight, self.total_tokens or 0, *self.weights.values()])
            < 0
        ):
            raise ValueError("weights and budgets must not be negative")
        if self.max_epochs < 1 or not self.levels:
            raise ValueError("a recipe needs at least one epoch and one level")

    def weight_of(self, path: Column) -> Column:
        entries = [
            lit(v) for key, w in self.weights.items() for v in (list(key), float(w))
        ]
        default = lit(float(self.default_weight))
        return coalesce(create_map(*entries)[path], default) if entries else default


def word_count() -> Column:
    """Count whitespace-delimited words, the default token count for a document."""
    return regexp_count(text_or_empty(), lit(r"\S+"))


def _allocate_to_children(children: DataFrame) -> DataFrame:
    """Allocate each parent's ``offered`` tokens to its children by weighted max-min fairness.

    Children saturate in ascending order of capacity per unit weight, and the unsaturated ones split
    the remainder. Rounding the running total rather than each share makes the integer budgets sum
    exactly. A parent with very many children is split across multiple tasks.
    """
    capacity = col("capacity")
    weight = col("weight")
    parent_budget = col("offered")
    is_saturated = col("is_dry")
    cumulative_budget = col("given")
    ranked = materialize(children.withColumn("scarcity", -capacity / weight))
    following_capacity = col("all_capacity") - col("ampler_capacity")
    unsaturated_weight = sum_fold(when(~is_saturated, weight))
    remaining = parent_budget - coalesce("dry_capacity", lit(0))
    allocations = (
        OrderedRows.of(ranked, ["parent"], ["scarcity", "path"], ranked.count())
        .through(ampler_capacity=sum_fold(capacity), ampler_weight=sum_fold(weight))
        .overall(all_capacity=sum_fold(capacity))
        .with_columns(
            is_dry=capacity
            <= (parent_budget - following_capacity) * (weight / col("ampler_weight"))
        )
        .through(so_far=unsaturated_weight)
        .overall(
            dry_capacity=sum_fold(when(is_saturated, capacity)),
            in_all=max_fold(col("so_far")),
        )
        .with_columns(
            given=F.round(remaining * (col("so_far") / col("in_all"))).cast("long")
        )
        .before(given_before=max_fold(cumulative_budget))
    )
    share = cumulative_budget - coalesce("given_before", lit(0))
    budget = when(is_saturated, capacity).otherwise(least(share, capacity))
    return allocations.frame().select("path", budget.alias("budget"))


def allocate(leaf_totals: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a token ``budget`` to each leaf, given its ``path`` and ``supply`` (tokens per epoch).

    Leaves that are excluded or have no tokens are dropped. The budgets sum to the configured total
    or the total capacity, whichever is smaller. Ties are broken by path.
    """
    depths = range(1, len(config.levels) + 1)
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = leaf_totals.agg(F.sum("supply")).first()[0] or 0
    leaves = leaf_totals.where(col("supply") > 0)
    for depth in depths:
        leaves = leaves.where(config.weight_of(F.slice("path", 1, depth)) > 0)

    budgets = None
    for depth in depths:
        nodes = (
            leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg((F.sum("supply") * config.max_epochs).alias("capacity"))
            .withColumn("parent", F.slice("path", 1, depth - 1))
            .withColumn("weight", config.weight_of(col("path")))
        )
        if budgets is None:
            budgets = _allocate_to_children(
                nodes.withColumn("offered", lit(total_budget).cast("long"))
            )
        else:
            budgets = _allocate_to_children(
                nodes.join(budgets.toDF("parent", "offered"), "parent")
            )
    return leaves.join(budgets, "path")


def _shuffle_key(seed: int, epoch_col: str) -> Column:
    """Return a document's seeded pseudorandom sort key for an epoch, in the range [0, 1)."""
    hash_value = xxhash64(lit(seed), col(epoch_col).cast("long"), "identity")
    return shiftrightunsigned(hash_value, 11) / 2.0**53


def _find_cutoff_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Return the row of each leaf at which the running token total reaches ``wanted``.

    In the result, ``wanted`` is the budget remaining after the preceding rows.
    """
    prior_tokens = F.sum("n_tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - col("n_tokens")
    with_remaining = df.withColumn("wanted", col("wanted") - prior_tokens)
    return with_remaining.where(col("wanted").between(1, col("n_tokens"))).drop(
        "n_tokens"
    )


def _find_epoch_cutoffs(doc_sizes: DataFrame, plans: DataFrame, seed: int) -> DataFrame:
    """Find each partial epoch's cutoff key (``last_draw``) and tokens used there (``last_tokens``).

    A leaf with n documents is range-bucketed by sort key into about sqrt(n) buckets. Tokens are
    accumulated across buckets first, then across the documents in the bucket where the budget runs
    out, so no task processes more than about sqrt(n) rows of a leaf.
    """
    partial_plans = plans.where(col("wanted") > 0)
    keyed = lookup_join(doc_sizes, partial_plans, ["path"]).withColumn(
        "draw", _shuffle_key(seed, "full_epochs")
    )
    keyed = keyed.withColumn("slice", floor(col("draw") * sqrt("documents")))
    token_sum = F.sum("n_tokens").alias("n_tokens")
    cutoff_buckets = materialize(
        _find_cutoff_rows(
            keyed.groupBy("path", "wanted", "slice").agg(token_sum), "slice"
        )
    )
    bucket_docs = lookup_join(keyed.drop("wanted"), cutoff_buckets, ["path", "slice"])
    key_totals = bucket_docs.groupBy("path", "wanted", "draw").agg(
        token_sum, count("*").alias("copies")
    )
    tokens_per_copy = ceil(col("wanted") / col("copies")).alias("last_tokens")
    return _find_cutoff_rows(key_totals, "draw").select(
        "path", col("draw").alias("last_draw"), tokens_per_copy
    )


def mix(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Build the mixture, with one row for each time a document is sampled.

    Adds ``epoch`` (0-based), ``draw`` (the sort key within an epoch), ``n_tokens``, ``tokens_used``
    and ``leaf_budget``. Pass a ``token_count`` column for exact counts; the default is the word
    count. ``tokens_used`` is the number of tokens within the budget, which equals ``n_tokens``
    except in a leaf's last document. Texts are never truncated; a consumer that stops at
    ``tokens_used`` meets every budget exactly.

    Documents with no tokens are never sampled. Duplicate rows (same ID and text) all count and
    share a sort key in every epoch; at the cutoff they split the remaining tokens evenly, rounded
    up. A null domain, language or source forms its own node.
    """
    packed = pack_rows(
        docs,
        path=array(*(col(level).cast("string") for level in config.levels)),
        identity=xxhash64("doc_id", "text"),
        n_tokens=(word_count() if token_count is None else token_count).cast("long"),
    )
    doc_sizes = materialize(packed.select("path", "identity", "n_tokens")).where(
        col("n_tokens") > 0
    )
    leaf_totals = doc_sizes.groupBy("path").agg(
        F.sum("n_tokens").alias("supply"), count("*").alias("documents")
    )
    plans = materialize(
        allocate(materialize(leaf_totals), config).select(
            "path",
            "documents",
            col("budget").alias("leaf_budget"),
            expr("budget div supply").alias("full_epochs"),
            (col("budget") % col("supply")).alias("wanted"),
        )
    )
    plans = materialize(
        plans.join(_find_epoch_cutoffs(doc_sizes, plans, config.seed), "path", "left")
    )

    in_partial_epoch = coalesce(
        _shuffle_key(config.seed, "full_epochs") <= col("last_draw"), lit(False)
    )
    n_epochs = (col("full_epochs") + in_partial_epoch.cast("int")).cast("int")
    repeats = posexplode(array_repeat("n_tokens", n_epochs)).alias("epoch", "n_tokens")
    cutoff = struct("full_epochs", "last_draw", "last_tokens").alias("stop")
    sampled = lookup_join(packed, plans, ["path"]).select(
        ROW_COLUMN, "identity", "leaf_budget", cutoff, repeats
    )
    sampled = sampled.where(col("n_tokens") > 0).withColumn(
        "draw", _shuffle_key(config.seed, "epoch")
    )
    is_cutoff = expr("epoch = stop.full_epochs AND draw = stop.last_draw")
    tokens_used = when(is_cutoff, col("stop.last_tokens")).otherwise(col("n_tokens"))
    sampled = sampled.withColumn("tokens_used", tokens_used)
    return unpack_rows(
        sampled, "epoch", "draw", "n_tokens", "tokens_used", "leaf_budget"
    )
