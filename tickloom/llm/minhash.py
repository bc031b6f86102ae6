"""Shingling, MinHash signatures and sequential Bayesian pruning of candidate pairs.

Pruning follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012), using the prune-only variant that verifies the remaining pairs exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tickloom.llm.texts import LOWERCASE_TABLE, TokenizedTexts, expand_ranges

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, signature binary"

# Odd multipliers, derived from the golden ratio, for mixing the bits of 64-bit and 32-bit values.
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_32 = np.uint32(0x9E3779B9)


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))


def _binomial_pmf(trials: int, successes: int, p: float) -> float:
    log_comb = math.log(math.comb(trials, successes))
    failures = trials - successes
    return math.exp(log_comb + successes * math.log(p) + failures * math.log1p(-p))


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative rate for near-duplicate detection.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words, or its whole word
    sequence if that is shorter. Two sets match if their Jaccard similarity is at least ``percent``
    percent. ``miss_probability`` is split evenly between LSH banding and pruning, and determines
    the number of bands and the signature length. A signature stores one byte per hash.
    """

    percent: int = 75
    shingle_words: int = 5
    miss_probability: float = 1e-6
    band_hashes: int = 5
    batch_hashes: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "percent must lie inside (0, 100) and miss_probability inside (0, 1)"
            )

    @property
    def bands(self) -> int:
        """Number of LSH bands for a pair at the threshold to collide with high probability."""
        band_miss_probability = 1 - (self.percent / 100) ** self.band_hashes
        return math.ceil(
            math.log(self.miss_probability / 2) / math.log(band_miss_probability)
        )

    @property
    def batches(self) -> int:
        return math.ceil(self.bands * self.band_hashes / self.batch_hashes)

    def least_agreements(self) -> list[int]:
        """Return the minimum cumulative hash matches needed to avoid pruning after each batch.

        With a uniform prior, m matches among n hashes give a Beta(m+1, n-m+1) posterior over the
        similarity. Its mass above a threshold t equals the probability of at most m successes in
        n+1 trials with success probability t.
        """
        epsilon = self.miss_probability / 2 / self.batches
        min_matches = []
        for batch in range(1, self.batches + 1):
            n_hashes = batch * self.batch_hashes
            pmf = (
                _binomial_pmf(n_hashes + 1, m, self.percent / 100)
                for m in range(n_hashes)
            )
            min_matches.append(
                sum(posterior < epsilon for posterior in accumulate(pmf))
            )
        return min_matches

    def _shingle_starts(
        self, words: TokenizedTexts, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.maximum(
            words.counts - self.shingle_words + 1, np.minimum(words.counts, 1)
        )
        return expand_ranges(bounds[:-1], bounds[:-1] + counts)[1], np.append(
            0, np.cumsum(counts)
        )

    def sketch(self, texts: pa.Array) -> dict[str, list]:
        """Compute each text's shingle set size, 128-bit set fingerprint and MinHash signature.

        The fingerprint and signature are null for a text with no words.
        """
        words = TokenizedTexts.of(texts, LOWERCASE_TABLE)
        encoded = words.values.dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )
        hashes, bounds = words.spaced_out(
            vocab_hashes[encoded.indices.to_numpy()], self.shingle_words
        )
        starts, shingle_bounds = self._shingle_starts(words, bounds)
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(self.shingle_words):
            shingles = (shingles ^ hashes[starts + offset]) * _MIX_64
            shingles ^= shingles >> np.uint64(32)

        n_hashes = self.batches * self.batch_hashes
        non_empty = words.counts > 0
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=n_hashes, dtype=np.uint32
        )
        shingles32 = shingles.astype(np.uint32)
        offsets = shingle_bounds[:-1][non_empty]
        minhashes = np.array(
            [np.minimum.reduceat(shingles32 * (m | 1), offsets) for m in multipliers]
        )
        signatures = np.zeros((len(texts), n_hashes), np.uint8)
        signatures[non_empty] = (minhashes.T * _MIX_32) >> 24

        shingle_sets = [
            _distinct(shingles[start:end]) for start, end in pairwise(shingle_bounds)
        ]
        return {
            "n_shingles": [len(shingle_set) for shingle_set in shingle_sets],
            "fingerprint": [
                xxhash.xxh3_128_digest(s) if len(s) else None for s in shingle_sets
            ],
            "signature": [
                row.tobytes() if valid else None
                for row, valid in zip(signatures, non_empty)
            ],
        }

    def exact_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as 0-based dictionary-encoded IDs rather than hashes."""
        words = TokenizedTexts.of(texts, LOWERCASE_TABLE)
        encoded = words.values.dictionary_encode()
        codes, bounds = words.spaced_out(
            encoded.indices.to_numpy() + 1, self.shingle_words
        )
        starts, shingle_bounds = self._shingle_starts(words, bounds)
        ids = np.zeros(len(starts), np.int32)
        for offset in range(self.shingle_words):
            prefixes = (
                ids.astype(np.int64) * (len(encoded.dictionary) + 1)
                + codes[starts + offset]
            )
            ids = pa.array(prefixes).dictionary_encode().indices.to_numpy()
        return [_distinct(ids[start:end]) for start, end in pairwise(shingle_bounds)]

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signature pairs batch by batch, pruning those with too few matching hashes."""
        n_matches = np.zeros(len(left), np.int32)
        for batch, min_matches in zip(
            np.hsplit(signatures, self.batches), self.least_agreements()
        ):
            n_matches += (batch[left] == batch[right]).sum(axis=1, dtype=np.int32)
            keep_mask = n_matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            n_matches = n_matches[keep_mask]
        return left, right

    def first_common_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each signature pair's first matching band, assuming one exists."""
        equal = (left == right)[:, : self.bands * self.band_hashes]
        return (
            equal.reshape(-1, self.bands, self.band_hashes).all(axis=2).argmax(axis=1)
        )
