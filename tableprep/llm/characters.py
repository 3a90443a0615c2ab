"""Vectorized word splitting and hashing for a batch of texts stored as one code point array."""

import unicodedata
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from tableprep.llm.batches import lengths_to_offsets, to_python_values

# No letter or digit lies beyond the first four planes of Unicode.
_CODE_POINT_TABLE_SIZE = 0x40000
_PROSE_PUNCTUATION = ".,;:?'\"()-–—‘’“”«»、。，"

_HASH_BASE = 0x9E3779B97F4A7C15
_POWER_CACHE_SIZE = 1 << 19


class CharacterClass(IntEnum):
    """Character classes, ordered so that letters and word characters form contiguous ranges."""

    LOWER = 0
    UPPER = 1
    MARK = 2
    DIGIT = 3
    PUNCTUATION = 4
    SYMBOL = 5
    SPACE = 6
    LINE_BREAK = 7


@dataclass(frozen=True)
class WordSpans:
    """Start and end character offsets of each word, with per-text word offsets in ``bounds``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that contains each word."""
        return offsets_to_row_indices(self.bounds)

    def hashes(self, symbols: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each word, given one symbol per character."""
        return span_hashes(symbols, self.starts, self.ends)


class CharacterBatch:
    """The concatenated code points of a batch of texts, each terminated by a newline."""

    def __init__(self, texts: pa.Array):
        self.texts: list[str] = to_python_values(texts)
        self.points = np.frombuffer(
            "\n".join([*self.texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.bounds = lengths_to_offsets([len(text) + 1 for text in self.texts])
        self.kinds = _character_class_table().take(self.points, mode="clip")

    def lower_case(self) -> np.ndarray:
        """Return lowercased code points, preserving length and character offsets."""
        code_points = self.points.copy()
        upper_indices = np.flatnonzero(self.kinds == CharacterClass.UPPER.value)
        code_points[upper_indices] = _lower_case_table()[code_points[upper_indices]]
        return code_points

    def up_to(self, max_class: CharacterClass) -> np.ndarray:
        """Return a boolean mask of the characters whose class is at most ``max_class``."""
        return self.kinds <= max_class.value

    def words(self) -> WordSpans:
        """Return the spans of consecutive letters, marks and digits."""
        return self._runs(self.up_to(CharacterClass.DIGIT))

    def tokens(self) -> WordSpans:
        """Return the spans of whitespace-delimited tokens."""
        return self._runs(self.up_to(CharacterClass.SYMBOL))

    def _runs(self, mask: np.ndarray) -> WordSpans:
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return WordSpans(
            boundaries[::2], boundaries[1::2], boundaries[::2].searchsorted(self.bounds)
        )


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array, given the row offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def span_hashes(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute position-independent polynomial hashes of spans from a single prefix sum."""
    fits_cache = len(symbols) <= _POWER_CACHE_SIZE
    powers, inverse_powers = (
        _get_cached_powers() if fits_cache else _compute_powers(len(symbols))
    )
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.multiply(symbols, powers[: len(symbols)], out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers using the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def combine_hashes(*hashes: np.ndarray) -> np.ndarray:
    """Combine hash arrays element-wise. The result depends on argument order."""
    combined = np.zeros(len(hashes[0]), np.uint64)
    for part in hashes:
        combined *= _HASH_BASE
        combined += part
    return mix64(combined)


@cache
def _get_cached_powers() -> tuple[np.ndarray, ...]:
    return _compute_powers(_POWER_CACHE_SIZE)


def _compute_powers(length: int) -> tuple[np.ndarray, ...]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.full(length, base, np.uint64)) for base in bases)


@cache
def _character_class_table() -> np.ndarray:
    return np.array(
        [
            _classify_character(chr(code_point))
            for code_point in range(_CODE_POINT_TABLE_SIZE)
        ],
        np.uint8,
    )


@cache
def _lower_case_table() -> np.ndarray:
    return np.array(
        [
            ord(chr(code_point).lower()[0])
            for code_point in range(_CODE_POINT_TABLE_SIZE)
        ],
        np.uint32,
    )


def _classify_character(character: str) -> CharacterClass:
    category = unicodedata.category(character)
    if category[0] == "L":
        return (
            CharacterClass.UPPER if category in ("Lu", "Lt") else CharacterClass.LOWER
        )
    if category[0] in "MN":
        return CharacterClass.MARK if category[0] == "M" else CharacterClass.DIGIT
    if character.isspace():
        return CharacterClass.LINE_BREAK if character == "\n" else CharacterClass.SPACE
    return (
        CharacterClass.PUNCTUATION
        if character in _PROSE_PUNCTUATION
        else CharacterClass.SYMBOL
    )
