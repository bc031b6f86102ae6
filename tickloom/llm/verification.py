"""Verification of near-duplicate candidates in tiles of bounded size.

Candidate pairs are represented implicitly. A *tile* is a small group of rows, each holding a
``node``, its current ``component`` and its ``side``. It represents every pair of a ``LEFT`` and a
``RIGHT`` row, or of two ``BOTH`` rows. Signatures are compared first, and texts are fetched only
for the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm.minhash import SimilarityConfig
from tickloom.llm.texts import (
    SLICE_BYTES,
    split_by_size,
    expand_ranges,
    get_utf8_buffer,
)
from tickloom.operators.skew import lookup_join
from tickloom.session import materialize

LEFT, BOTH, RIGHT = -1, 0, 1

# Sentinel ``band`` for a tile whose pairs occur in no other tile.
ANY_BAND = -1

_PAIRS_PER_BATCH = 2**15
_CANDIDATE_SCHEMA = "tile string, node long, component long, partners array<long>"
_EDGE_SCHEMA = "left long, right long"


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into small batches without splitting any tile."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows_per_slice = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_slice):
            combined = pa.concat_batches([*pending, batch.slice(start, rows_per_slice)])
            last_tile_start = pc.index(combined["tile"], combined["tile"][-1]).as_py()
            if last_tile_start:
                yield combined.slice(0, last_tile_start)
            pending = [combined.slice(last_tile_start)]
    yield from pending


def _map_tiles(
    tile_members: DataFrame,
    process_batch: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    *sort_cols: str,
) -> DataFrame:
    partitioned = tile_members.repartition("tile").sortWithinPartitions(
        "tile", *sort_cols
    )
    return partitioned.mapInArrow(
        lambda batches: map(process_batch, _rebatch_by_tile(batches)), schema
    )


def _prune_candidates(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Keep rows in potentially similar pairs, listing each right node in its left's ``partners``."""
    side, band, node, component, size = (
        batch[name].to_numpy()
        for name in ("side", "band", "node", "component", "n_shingles")
    )
    signatures = np.frombuffer(
        get_utf8_buffer(batch["signature"])[0], np.uint8
    ).reshape(len(batch), -1)
    tile = batch["tile"].dictionary_encode().indices.to_numpy()
    ends = np.searchsorted(tile, tile, "right")
    next_side_start = np.searchsorted(3 * tile + side, 3 * tile + side, "right")
    starts = np.where(side == BOTH, np.arange(len(batch)) + 1, next_side_start)

    candidate_pairs = []
    for chunk in split_by_size(ends - starts, _PAIRS_PER_BATCH):
        left, right = expand_ranges(starts[chunk], ends[chunk])
        left += chunk.start
        min_size = np.minimum(size[left], size[right])
        max_size = np.maximum(size[left], size[right])
        is_candidate = component[left] != component[right]
        is_candidate &= 100 * min_size >= similarity.percent * max_size
        left, right = similarity.survivors(
            signatures, left[is_candidate], right[is_candidate]
        )
        first_band = similarity.first_common_band(signatures[left], signatures[right])
        belongs_to_tile = (band[left] == ANY_BAND) | (band[left] == first_band)
        candidate_pairs.append((left[belongs_to_tile], right[belongs_to_tile]))
    left, right = map(np.concatenate, zip(*candidate_pairs))

    offsets = np.searchsorted(left, np.arange(len(batch) + 1)).astype(np.int32)
    partners = pa.ListArray.from_arrays(offsets, node[right])
    with_partners = batch.select(["tile", "node", "component"]).append_column(
        "partners", partners
    )
    return with_partners.take(np.union1d(left, right))


def _verify_candidates(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Check exact Jaccard similarity and return a spanning forest of the matching components."""
    nodes, first_rows, node_indices = np.unique(
        batch["node"], return_index=True, return_inverse=True
    )
    shingle_sets = similarity.exact_sets(batch["text"].take(first_rows))
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    ends = np.cumsum(sizes)
    component = batch["component"].to_numpy()[first_rows]
    in_source_set = np.zeros(len(shingles), bool)

    edges = []
    for source, partners in zip(
        node_indices, batch["partners"].to_numpy(zero_copy_only=False)
    ):
        targets = np.searchsorted(nodes, partners)
        targets = targets[component[targets] != component[source]]
        if not len(targets):
            continue
        in_source_set[shingle_sets[source]] = True
        target_indices, positions = expand_ranges(
            ends[targets] - sizes[targets], ends[targets]
        )
        intersection = np.bincount(
            target_indices[in_source_set[shingles[positions]]], minlength=len(targets)
        )
        in_source_set[shingle_sets[source]] = False
        union = sizes[source] + sizes[targets] - intersection
        matched_components = np.unique(
            component[targets[100 * intersection >= similarity.percent * union]]
        )
        edges += [
            (component[source], component_id) for component_id in matched_components
        ]
        component[np.isin(component, matched_components)] = component[source]
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"left": left, "right": right})


def find_verified_edges(
    tile_members: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return ``left``-``right`` edges connecting components that share a similar pair in a tile.

    ``tile_members`` has ``tile``, ``band``, ``side``, ``node`` and ``component`` columns. A pair is
    verified only in its first matching band. ``nodes`` provides each node's ``n_shingles``,
    ``signature`` and ``row_key``, and ``texts`` maps row keys to ``text``. The ``node`` key can be
    heavily skewed, so both joins on it are sort-merge joins, whose skewed partitions adaptive query
    execution (AQE) can split.
    """
    with_signatures = tile_members.join(
        nodes.select("node", "n_shingles", "signature").hint("merge"), "node"
    )
    candidates = materialize(
        _map_tiles(
            with_signatures,
            lambda batch: _prune_candidates(batch, similarity),
            _CANDIDATE_SCHEMA,
            "side",
        )
    )
    candidate_keys = nodes.join(candidates.select("node").distinct(), "node").select(
        "node", "row_key"
    )
    candidate_texts = lookup_join(
        texts, materialize(candidate_keys), ["row_key"]
    ).select("node", "text")
    # Materialize the texts so the join gets its own shuffle. AQE cannot split skewed partitions
    # in a shuffle shared with the deduplication.
    candidate_texts = materialize(candidate_texts.dropDuplicates(["node"]))
    with_texts = candidates.join(candidate_texts.hint("merge"), "node")
    return _map_tiles(
        with_texts, lambda batch: _verify_candidates(batch, similarity), _EDGE_SCHEMA
    )
