"""A blocked Bloom filter, built with a Spark aggregation and probed inside tasks.

A key sets one bit in each of the eight words of a single 512-bit block, so a probe touches one
cache line. See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters"
(2007).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    transform,
    xxhash64,
)

BITS_PER_KEY = 16

# Size limit for the broadcast filter. At this limit, more keys only raise the false positive rate.
MAX_BYTES = 64 * 2**20

_WORDS, _BLOCK_BYTES, _BITS_PER_CHOICE = 8, 64, 6


class BlockedBloomFilter:
    """A Bloom filter over all values in a DataFrame's ``key`` column."""

    def __init__(
        self,
        keys: DataFrame,
        bits_per_key: int = BITS_PER_KEY,
        max_bytes: int = MAX_BYTES,
    ) -> None:
        size_bytes = min(keys.count() * bits_per_key // 8 + _BLOCK_BYTES, max_bytes)
        self.blocks = max(size_bytes // _BLOCK_BYTES, 1)
        key = col("key")

        def aggregate_word(index: int) -> Column:
            shifted_hash = shiftrightunsigned(
                self._choices(key), _BITS_PER_CHOICE * index
            )
            bit_position = shifted_hash.bitwiseAND(63).cast("int")
            bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_position)
            return bit_or(bit_mask).alias(f"word_{index}")

        populated_blocks = (
            keys.groupBy(self._block(key))
            .agg(*map(aggregate_word, range(_WORDS)))
            .toArrow()
        )
        block_ids, *words = (column.to_numpy() for column in populated_blocks.columns)
        bitset = np.zeros((self.blocks, _WORDS), np.int64)
        bitset[block_ids] = np.column_stack(words)
        self._table = keys.sparkSession.sparkContext.broadcast(bitset)

    def _block(self, key: Column) -> Column:
        return pmod(xxhash64(key), lit(self.blocks))

    @staticmethod
    def _choices(key: Column) -> Column:
        """Return a second hash in which each 6-bit group selects a bit in one word of the block."""
        return xxhash64(key, lit(1))

    def may_contain(self, keys: Column) -> Column:
        """Test each key in an array for membership; false means the key is definitely absent."""
        broadcast_bitset = self._table

        def probe(block_ids: pa.Array, hashes: pa.Array) -> pa.Array:
            shifts = _BITS_PER_CHOICE * np.arange(_WORDS)
            bit_positions = (hashes.flatten().to_numpy()[:, None] >> shifts) & 63
            is_set = (
                broadcast_bitset.value[block_ids.flatten().to_numpy()] >> bit_positions
            ) & 1
            offsets = pc.subtract(block_ids.offsets, block_ids.offsets[0])
            return pa.ListArray.from_arrays(offsets, is_set.all(axis=1))

        block_ids = transform(keys, lambda key: self._block(key))
        return arrow_udf(probe, "array<boolean>")(
            block_ids, transform(keys, self._choices)
        )
