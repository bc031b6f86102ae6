"""Benchmark decontamination using suffix arrays over the training corpus.

Each task splits its documents into shards and builds a word-level suffix array for each shard.
Every suffix of every benchmark item is then located by binary search, which finds the longest exact
match and all documents containing a full window of it. The corpus is never shuffled; the benchmark
is broadcast in size-limited blocks. Words are compared exactly, never by hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    inline_outer,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from tickloom.llm.expressions import covered_length
from tickloom.llm.rows import (
    ROW_COLUMN,
    pack_rows,
    unpack_rows,
    text_or_empty,
    with_computed_columns,
)
from tickloom.llm.suffix_array import SuffixArray
from tickloom.llm.texts import (
    LOWERCASE_ALNUM_TABLE,
    TokenizedTexts,
    group_structs_by_text,
    split_by_size,
    expand_ranges,
    make_text_udf,
)
from tickloom.operators.skew import lookup_join
from tickloom.session import materialize

WINDOW_WORDS = 10

SHARD_BYTES = 4 * 2**20

# Maximum size of benchmark text per broadcast. Each additional block costs another corpus scan.
BLOCK_BYTES = 8 * 2**20

_PAIRS_PER_BATCH = 2**19

_PASSAGE_TYPE = "struct<item_id:string,item_start:long,doc_start:long,length:long>"
_OVERLAP_SCHEMA = f"n_words long, hits array<struct<start:long,end:long>>, passages array<{_PASSAGE_TYPE}>"

# An encoded benchmark block: its ``vocabulary``, the word ``codes`` with a -1 separator after each
# item, the item offsets into those codes (``bounds``), and the ``item_ids``.
Block = Mapping[str, np.ndarray | pa.Array]


def _iter_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Block]:
    """Deduplicate the benchmark items and hash-partition them into one or more encoded blocks.

    Each block either fits within ``block_bytes`` or contains a single item.
    """
    items_df = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = F.sum(octet_length(concat_ws(" ", "item_id", "text")))

    def assign_blocks(num_blocks: int) -> DataFrame:
        return items_df.withColumn(
            "block", pmod(xxhash64("item_id", "text"), lit(num_blocks))
        )

    num_blocks = 1
    too_large = ((total_bytes > block_bytes) & (count("*") > 1)).alias("too_large")
    while (
        assign_blocks(num_blocks)
        .groupBy("block")
        .agg(too_large)
        .where("too_large")
        .count()
    ):
        num_blocks += 1 + num_blocks // 2
    for block_id in range(num_blocks):
        table = assign_blocks(num_blocks).where(col("block") == block_id).toArrow()
        if len(table) or block_id == 0:
            table = table.sort_by([("item_id", "ascending"), ("text", "ascending")])
            words = TokenizedTexts.of(
                table["text"].combine_chunks(), LOWERCASE_ALNUM_TABLE
            )
            vocabulary = words.values.unique()
            codes, bounds = words.spaced_out(words.codes_in(vocabulary), 1)
            yield {
                "vocabulary": vocabulary,
                "codes": np.where(codes > 0, codes, -1),
                "bounds": bounds,
                "item_ids": table["item_id"].combine_chunks(),
            }


def _segment_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, positions, "right") - 1


class _ShardSearch:
    """A shard's suffix array and the insertion rank of every suffix in a benchmark block.

    Words outside the block's vocabulary can never match, so they are treated as separators.
    """

    def __init__(self, texts: pa.Array, block: Block) -> None:
        self._block, self._tests = block, block["codes"]
        self._words = TokenizedTexts.of(texts, LOWERCASE_ALNUM_TABLE)
        codes, self._bounds = self._words.spaced_out(
            self._words.codes_in(block["vocabulary"]), 1
        )
        self._array = suffix_array = SuffixArray(codes)
        self._starts = np.flatnonzero((self._tests > 0) & (len(suffix_array.order) > 0))
        self._item = _segment_indices(block["bounds"], self._starts)
        suffix_lengths = block["bounds"][self._item + 1] - 1 - self._starts
        self._ranks = suffix_array.search(self._tests, self._starts, suffix_lengths)
        neighbours = np.clip(
            [self._ranks - 1, self._ranks], 0, len(suffix_array.order) - 1
        )
        self._places, self._longest = suffix_array.best_of(
            *neighbours, self._tests, self._starts
        )

    def _passages(
        self, suffix: np.ndarray, position: np.ndarray, length: np.ndarray
    ) -> pa.Array:
        """Group benchmark suffix matches at the given shard positions by document."""
        sort_order = np.lexsort((suffix, position))
        suffix = suffix[sort_order]
        position = position[sort_order]
        length = length[sort_order]
        item_idx = self._item[suffix]
        doc_idx = _segment_indices(self._bounds, position)
        return group_structs_by_text(
            doc_idx,
            len(self._bounds) - 1,
            item_id=self._block["item_ids"].take(item_idx),
            item_start=self._starts[suffix] - self._block["bounds"][item_idx],
            doc_start=position - self._bounds[doc_idx],
            length=length,
        )

    def longest_matches(self, min_words: int) -> dict[str, object]:
        """Return each benchmark suffix's longest match in the shard under one matching document."""
        suffix = np.flatnonzero(self._longest >= min_words)
        return {
            "passages": self._passages(
                suffix, self._places[suffix], self._longest[suffix]
            )
        }

    def _best_per_item(self, *matches: np.ndarray) -> tuple[np.ndarray, ...]:
        """Keep the longest (suffix, position, length) match for each document and item."""
        suffix, position, length = matches
        doc_item_keys = (
            _segment_indices(self._bounds, position) * len(self._block["bounds"])
            + self._item[suffix]
        )
        sort_order = np.lexsort((suffix, -length, doc_item_keys))
        best_idx = sort_order[
            np.unique(doc_item_keys[sort_order], return_index=True)[1]
        ]
        return suffix[best_idx], position[best_idx], length[best_idx]

    def _hits(self, positions: np.ndarray, widths: np.ndarray) -> pa.Array:
        """Merge matched windows into contiguous word spans for each document."""
        size = self._bounds[-1]
        coverage_delta = np.bincount(positions, minlength=size) - np.bincount(
            positions + widths, minlength=size
        )
        start, end = (
            np.flatnonzero(np.diff(np.cumsum(coverage_delta) > 0, prepend=False))
            .reshape(-1, 2)
            .T
        )
        doc_idx = _segment_indices(self._bounds, start)
        doc_offset = self._bounds[doc_idx]
        return group_structs_by_text(
            doc_idx,
            len(self._bounds) - 1,
            start=start - doc_offset,
            end=end - doc_offset,
        )

    def overlaps(self, window_words: int) -> dict[str, object]:
        """Return each document's word count, matched spans and longest passage per item."""
        suffix_array = self._array
        size = len(self._array.order)
        widths = np.minimum(np.diff(self._block["bounds"]) - 1, window_words)[
            self._item
        ]
        matched_suffixes = np.flatnonzero(self._longest >= widths)
        starts, widths = self._starts[matched_suffixes], widths[matched_suffixes]
        rank_bounds = (
            suffix_array.search(self._tests, starts, widths, upper)
            for upper in (False, True)
        )
        # Identical windows share a suffix range, so deduplicate to visit each range only once.
        (low, high, width), window_ids = np.unique(
            [*rank_bounds, widths], axis=1, return_inverse=True
        )
        hit_window_ids, rank = expand_ranges(low, high)
        hits = self._hits(suffix_array.order[rank], width[hit_window_ids])

        # Group occurrences by (window, document). A group's best match for a benchmark suffix is
        # one of its two suffixes adjacent to that suffix in sort order.
        window_doc_keys = hit_window_ids * len(self._bounds) + _segment_indices(
            self._bounds, suffix_array.order[rank]
        )
        group_keys, group_ids = np.unique(window_doc_keys, return_inverse=True)
        group_rank_keys = np.sort(group_ids * size + rank)
        group_offsets = np.searchsorted(
            group_rank_keys, np.arange(len(group_keys) + 1) * size
        )
        window_offsets = np.searchsorted(
            group_keys, np.arange(len(low) + 1) * len(self._bounds)
        )
        window_ids, best_matches = window_ids.ravel(), []
        for batch in split_by_size(
            np.diff(window_offsets)[window_ids], _PAIRS_PER_BATCH
        ):
            index, group_ids = expand_ranges(
                window_offsets[window_ids[batch]], window_offsets[window_ids[batch] + 1]
            )
            suffix = matched_suffixes[batch][index]
            insert_idx = np.searchsorted(
                group_rank_keys, group_ids * size + self._ranks[suffix]
            )
            nearest = np.clip(
                [insert_idx - 1, insert_idx],
                group_offsets[group_ids],
                group_offsets[group_ids + 1] - 1,
            )
            neighbours = group_rank_keys[nearest] - group_ids * size
            matches = suffix_array.best_of(
                *neighbours, self._tests, self._starts[suffix]
            )
            best_matches.append(self._best_per_item(suffix, *matches))
        passages = self._passages(
            *self._best_per_item(*map(np.concatenate, zip(*best_matches)))
        )
        return {"n_words": self._words.counts, "hits": hits, "passages": passages}


def _iter_block_searches(
    benchmark: DataFrame,
    block_bytes: int,
    extract_results: Callable[[_ShardSearch], dict],
    schema: str,
) -> Iterator[Callable[[Column], Column]]:
    """Yield one UDF per benchmark block that applies ``extract_results`` to each shard's search."""
    spark = benchmark.sparkSession
    for block in _iter_benchmark_blocks(benchmark, block_bytes):
        broadcast_block = spark.sparkContext.broadcast(block)

        def search_shard(texts: pa.Array, broadcast_block=broadcast_block) -> dict:
            return extract_results(_ShardSearch(texts, broadcast_block.value))

        yield make_text_udf(spark, search_shard, schema, SHARD_BYTES)


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _find_block_matches(
    docs: DataFrame, search_udf: Callable[[Column], Column]
) -> DataFrame:
    """Materialize a block's ``hits`` and ``passages``, one row per matching text's ``digest``."""
    results_df = with_computed_columns(
        docs.select("text"), found=search_udf(text_or_empty())
    )
    matches_df = results_df.where(F.size("found.hits") > 0).select(
        _text_digest().alias("digest"), "found.*"
    )
    return materialize(matches_df.dropDuplicates(["digest"]))


def _search_all_blocks(
    docs: DataFrame, benchmark: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    """Return packed rows with ``n_words`` and the ``hits`` and ``passages`` from all blocks.

    Blocks before the last materialize only their matches, which avoids copying the corpus.
    """
    search_udfs = _iter_block_searches(
        benchmark, block_bytes, lambda s: s.overlaps(window_words), _OVERLAP_SCHEMA
    )
    search_udf, match_dfs = next(search_udfs), []
    for next_udf in search_udfs:
        match_dfs.append(_find_block_matches(docs, search_udf))
        search_udf = next_udf
    last_block_result = search_udf(coalesce(col(ROW_COLUMN)["text"], lit("")))
    if not match_dfs:
        return with_computed_columns(pack_rows(docs), found=last_block_result).select(
            ROW_COLUMN, "found.*"
        )

    array_columns = ("hits", "passages")
    agg_exprs = (
        sort_array(flatten(collect_list(name))).alias(name) for name in array_columns
    )
    prior_matches_df = materialize(
        reduce(DataFrame.union, match_dfs).groupBy("digest").agg(*agg_exprs)
    )
    joined_df = lookup_join(
        pack_rows(docs, digest=_text_digest()), prior_matches_df, ["digest"], "left"
    )
    merged_columns = (
        concat(coalesce(name, array()), f"found.{name}").alias(name)
        for name in array_columns
    )
    return with_computed_columns(joined_df, found=last_block_result).select(
        ROW_COLUMN, "found.n_words", *merged_columns
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with a ``benchmark`` of ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Matching ignores case and ASCII punctuation. ``n_words`` is the document's word count, ``n_hit``
    counts the words covered by a matched window, and ``hits`` lists those spans. ``passages`` holds
    the longest exact match with each matched item: its ``item_id`` as a string, and ``item_start``,
    ``doc_start`` and ``length`` in words. Ties are broken by the earliest position in the item.

    Documents and items with null or empty text never match. Duplicate items count once, and items
    with a null ID are still searched.
    """
    results_df = _search_all_blocks(docs, benchmark, window_words, block_bytes)
    annotated_df = results_df.withColumn("n_hit", covered_length(col("hits")))
    return unpack_rows(annotated_df, "n_words", "n_hit", "hits", "passages")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows with no :func:`find_contamination` hits, keeping only the input columns."""
    results_df = _search_all_blocks(docs, benchmark, window_words, block_bytes)
    return unpack_rows(results_df.where(F.size("hits") == 0))


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each benchmark suffix's longest exact corpus match of at least ``min_words`` words.

    Each row has ``item_id``, ``item_start``, ``length`` and one location (``doc_id``,
    ``doc_start``). Use this to measure benchmark leakage and choose a window size.
    """
    best_df = None
    schema = f"passages array<{_PASSAGE_TYPE}>"
    for search_udf in _iter_block_searches(
        benchmark, block_bytes, lambda s: s.longest_matches(min_words), schema
    ):
        matches_df = docs.select(
            "doc_id", inline_outer(search_udf(text_or_empty())["passages"])
        )
        matches_df = matches_df if best_df is None else matches_df.unionByName(best_df)
        longest_match = F.max(struct("length", "doc_id", "doc_start")).alias("best")
        by_suffix = matches_df.where(col("length").isNotNull()).groupBy(
            "item_id", "item_start"
        )
        best_df = materialize(
            by_suffix.agg(longest_match).select("item_id", "item_start", "best.*")
        )
    return best_df
