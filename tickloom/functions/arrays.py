"""NumPy helpers for the few steps that run inside Arrow tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tickloom.functions.decimals import PRICE_SCALE

ARROW_PRICE = pa.decimal128(20, PRICE_SCALE)


def to_unscaled_prices(
    prices: pa.Array | pa.ChunkedArray, headroom: int = 2
) -> np.ndarray:
    """Convert decimal prices to their exact unscaled integer values.

    Returns int64 if the values can safely be multiplied by ``headroom``, otherwise Python integers.
    """
    if isinstance(prices, pa.ChunkedArray):
        prices = prices.combine_chunks()
    unscaled = prices.view(pa.decimal128(prices.type.precision, 0))
    max_abs = np.abs(unscaled.cast(pa.float64()).to_numpy()).max(initial=0)
    if max_abs * headroom < 2.0**62:
        return unscaled.cast(pa.int64()).to_numpy()
    return np.array([int(value) for value in unscaled.to_pylist()], dtype=object)


def prices_from_units(units: np.ndarray) -> pa.Array:
    """Convert unscaled integers to decimal prices; the inverse of :func:`to_unscaled_prices`."""
    return pa.array(units.astype(object), pa.decimal128(ARROW_PRICE.precision)).view(
        ARROW_PRICE
    )


def first_at_least(
    values: np.ndarray, starts: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Find the first index at or after each start whose value is at least the paired target.

    Returns ``len(values)`` where there is no match. The vectorized search walks up and then down a
    max segment tree, skipping blocks below the target, so each lookup takes logarithmic time.
    """
    size = len(values)
    if size == 0:
        return np.zeros(len(starts), dtype=np.int64)
    max_tree = [values]
    while len(max_tree[-1]) > 1:
        max_tree.append(
            np.maximum.reduceat(max_tree[-1], np.arange(0, len(max_tree[-1]), 2))
        )
    position = np.asarray(starts, dtype=np.int64)
    levels = range(len(max_tree))
    for level in (*levels, *reversed(levels)):
        block = position >> level
        below_target = (position < size) & (
            max_tree[level].take(block, mode="clip") < targets
        )
        position = np.where(below_target, (block + 1) << level, position)
    return np.minimum(position, size)


def component_labels(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component.

    Nodes are ``0..num_nodes-1``, and edge ``i`` connects ``left[i]`` and ``right[i]``.
    """
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        unmerged = labels[left] != labels[right]
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
    return labels
