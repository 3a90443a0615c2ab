"""A Bloom filter of bounded size, built by Spark and probed in NumPy."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

_BITS_PER_HASH = 128
_MAX_BITS = 1 << 28

# Each probe uses a different part of the hash, starting at these bit offsets.
_PROBE_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter capped at 32 MB.

    Exceeding its capacity raises the false positive rate but never causes false negatives.
    """

    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> "BloomFilter":
        """Build a filter from a materialized column of uniformly distributed 64-bit hashes."""
        n_bits = min(
            1 << ((hashes.count() + 1) * _BITS_PER_HASH).bit_length(), _MAX_BITS
        )
        probes = (
            F.shiftrightunsigned(hashes[0], shift).bitwiseAND(n_bits - 1)
            for shift in _PROBE_SHIFTS
        )
        bits_df = hashes.select(F.explode(F.array(*probes)).alias("bit"))
        words_df = bits_df.groupBy(F.shiftright("bit", 6)).agg(
            F.expr("bit_or(shiftleft(1L, bit & 63))")
        )
        indices, values = (column.to_numpy() for column in words_df.toArrow().columns)
        words = np.zeros(n_bits // 64, np.uint64)
        words[indices] = values.view(np.uint64)
        return cls(words)

    def possible(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that may be in the set."""
        indices = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bits = hashes >> shift & 64 * len(self.words) - 1
            is_set = (self.words[(bits >> 6).view(np.int64)] >> (bits & 63) & 1).astype(
                bool
            )
            indices, hashes = indices[is_set], hashes[is_set]
        return indices
