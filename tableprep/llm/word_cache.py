"""Deduplicate and cache words so that each distinct word is tokenized once.

Some byte pairs never occur inside a token, such as a letter followed by a space. Text can be split
at those pairs and the segments, called words here, tokenized independently. Most words repeat, so
their results can be reused.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tableprep.llm.batches import (
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    to_python_values,
)

_MAX_CACHED_WORD_LENGTH = 64


def find_unmergeable_byte_pairs(tokens: Iterable[bytes]) -> np.ndarray:
    """Return a mask of byte pairs that occur in no token and span a UTF-8 character boundary."""
    split_mask = np.ones((256, 256), bool)
    split_mask[:, 0x80:0xC0] = False
    for pair in {pair for token in tokens for pair in pairwise(token)}:
        split_mask[pair] = False
    return split_mask


@dataclass(frozen=True)
class DistinctWords:
    """Dictionary-encoded words: distinct values, an index per occurrence, and row offsets in words."""

    distinct: list
    occurrences: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, split_mask: np.ndarray) -> "DistinctWords":
        """Split texts into words at the character boundaries allowed by the byte-pair mask."""
        data, row_offsets = to_bytes_and_offsets(texts)
        split_offsets = (
            np.flatnonzero(split_mask.take(data[:-1].astype(np.uint16) << 8 | data[1:]))
            + 1
        )
        # Whitespace can attach to the next word, but its last UTF-8 byte does not distinguish it
        # from a letter. All multi-byte whitespace starts with C2, E1, E2 or E3.
        second_last, third_last = (
            data.take(split_offsets - n, mode="clip") for n in (2, 3)
        )
        maybe_whitespace = (second_last == 0xC2) | (
            (third_last >= 0xE1) & (third_last <= 0xE3)
        )
        return cls.cut(
            data, row_offsets, split_offsets[~maybe_whitespace], pa.large_string()
        )

    @classmethod
    def cut(
        cls,
        data: np.ndarray,
        row_offsets: np.ndarray,
        split_offsets: np.ndarray,
        data_type: pa.DataType,
    ) -> "DistinctWords":
        """Split a byte buffer at the row and split offsets, and dictionary-encode the words."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[row_offsets] = is_boundary[split_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_bytes_and_offsets(
            data, word_offsets, data_type
        ).dictionary_encode()
        return cls(
            to_python_values(words.dictionary),
            words.indices.to_numpy(),
            word_offsets.searchsorted(row_offsets),
        )


class WordCache:
    """A bounded cache of results for short words. All entries are evicted when it is full."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._known: dict = {}

    def results(self, words: list, compute: Callable[[list], list]) -> list:
        """Return a result for each word, calling ``compute`` once with all cache misses."""
        results = list(map(self._known.get, words))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        if len(self._known) + len(miss_indices) > self._capacity:
            self._known.clear()
        for index, result in zip(
            miss_indices, compute([words[i] for i in miss_indices]), strict=True
        ):
            results[index] = result
            if len(words[index]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[words[index]] = result
        return results
