"""A suffix array over one shard's word codes, with vectorized multi-pattern search."""

from __future__ import annotations

import numpy as np

# Maximum number of codes compared in one step, across all suffix-pattern pairs.
_CODES_PER_BATCH = 2**21


def _sort_suffixes(codes: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied on each pass."""
    size = len(codes)
    # Each separator gets a unique rank below all words, so the first separator breaks any tie.
    rank = np.where(codes > 0, size + codes.astype(np.int64), np.arange(size))
    order = np.flatnonzero(codes)
    tied = np.arange(len(order))
    prefix_length = 1
    radix = max(2 * size, rank.max(initial=0) + 1)
    while len(tied):
        starts = order[tied]
        keys = rank[starts] * radix + rank[starts + prefix_length]
        key_order = np.argsort(keys)
        order[tied], keys = starts[key_order], keys[key_order]
        is_first = np.append(True, keys[1:] != keys[:-1])
        rank[order[tied]] = size + np.maximum.accumulate(np.where(is_first, tied, 0))
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        prefix_length = 2 * prefix_length
    return order


class SuffixArray:
    """A suffix array over ``codes``, with the suffix offsets stored in sorted ``order``.

    Words have positive codes. A 0 separates texts and terminates the array; no suffix starts at
    one. Patterns are suffixes of a separate ``patterns`` array, each terminated by -1.
    """

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.order = _sort_suffixes(codes)

    def common_length(
        self,
        ranks: np.ndarray,
        patterns: np.ndarray,
        starts: np.ndarray,
        limits: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the longest common prefix length of each pattern and the suffix at its given rank.

        Lengths are in words and capped at ``limits``.
        """
        limits = np.full(len(starts), len(patterns)) if limits is None else limits
        suffix_starts = self.order[ranks]
        lengths = np.zeros(len(starts), np.int64)
        active, width = np.arange(len(starts)), 1
        while len(active):
            offsets = lengths[active] + np.arange(width)[:, None]
            suffix_codes = self.codes.take(suffix_starts[active] + offsets, mode="clip")
            is_equal = suffix_codes == patterns.take(
                starts[active] + offsets, mode="clip"
            )
            n_matched = (
                np.logical_and.accumulate(is_equal).sum(axis=0)
                if width > 1
                else is_equal[0]
            )
            lengths[active] += n_matched
            active = active[(n_matched == width) & (lengths[active] < limits[active])]
            width = max(1, min(2 * width, _CODES_PER_BATCH // (len(active) + 1)))
        return np.minimum(lengths, limits)

    def search(
        self,
        patterns: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        upper_bound: bool = False,
    ) -> np.ndarray:
        """Binary search for the lower (or upper) bound rank of suffixes starting with each pattern.

        Only the first ``lengths`` words of each pattern are compared.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            lcp = self.common_length(middle, patterns, starts[active], lengths[active])
            is_less = (
                self.codes[self.order[middle] + lcp] < patterns[starts[active] + lcp]
            )
            go_right = np.where(lcp == lengths[active], upper_bound, is_less)
            low[active[go_right]], high[active[~go_right]] = (
                middle[go_right] + 1,
                middle[~go_right],
            )
        return low

    def best_of(
        self,
        left_ranks: np.ndarray,
        right_ranks: np.ndarray,
        patterns: np.ndarray,
        starts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare two ranks per pattern and return the offset and length of the longer match."""
        left_lcp, right_lcp = (
            self.common_length(ranks, patterns, starts)
            for ranks in (left_ranks, right_ranks)
        )
        return self.order[
            np.where(left_lcp >= right_lcp, left_ranks, right_ranks)
        ], np.maximum(left_lcp, right_lcp)
