"""Extract word-shape features from each token and its neighbours for sequence tagging."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tableprep.llm.batches import lengths_to_offsets
from tableprep.llm.characters import (
    CharacterBatch,
    CharacterClass,
    WordSpans,
    combine_hashes,
    span_hashes,
)

# Token attributes. For "Tel:555-0147" these are "tel:", "Aaa:999-9999", "Aa:9-9", the set of its
# four character classes, that set with its binned length, and "Tel:" with its binned length.
_WORD, _SHAPE, _OUTLINE, _CLASSES, _CLASSES_AND_LENGTH, _PREFIX_AND_LENGTH = range(6)

# Each template is an (attribute, offset) pair, with the offset relative to the current token.
_FEATURE_TEMPLATES = (
    *((_WORD, offset) for offset in (-2, -1, 0, 1)),
    (_SHAPE, 0),
    *((_OUTLINE, offset) for offset in (-1, 0, 1)),
    (_CLASSES, 0),
    (_CLASSES_AND_LENGTH, 0),
    (_PREFIX_AND_LENGTH, 0),
)

# Secret keys carry an issuer prefix, which is all that separates a key without digits from a word.
_PREFIX_CHARACTERS = 4

_LENGTH_BINS = np.array([1, 2, 3, 4, 5, 7, 10, 14, 19, 27])
_MIN_OCCURRENCES = 4
_CUE_WINDOW = 2
_CUE_FRACTION = 0.4

# Code 1 is reserved for out-of-vocabulary values.
_BEYOND_TEXT, _FIRST_KNOWN = 0, 2


@dataclass(frozen=True)
class ShapeFeatures:
    """A feature vocabulary for each token attribute. Out-of-vocabulary values share one feature."""

    known: list[pd.Index]

    @classmethod
    def learn(
        cls, characters: CharacterBatch, tokens: WordSpans, in_span: np.ndarray
    ) -> "ShapeFeatures":
        """Fit vocabularies of frequent shapes, span prefixes and words often in or before spans."""
        is_near_span = np.any(
            [np.roll(in_span, -offset) for offset in range(_CUE_WINDOW + 1)], axis=0
        )
        cue_masks = {_WORD: is_near_span, _PREFIX_AND_LENGTH: in_span}
        vocabularies = []
        for attribute, values in enumerate(
            _extract_token_attributes(characters, tokens)
        ):
            is_cue = cue_masks.get(attribute, np.ones_like(in_span))
            cue_stats = pd.Series(is_cue).groupby(values).agg(["sum", "mean"])
            is_selected = (cue_stats["sum"] >= _MIN_OCCURRENCES) & (
                cue_stats["mean"] >= _CUE_FRACTION
            )
            vocabularies.append(cue_stats.index[is_selected])
        return cls(vocabularies)

    def __len__(self) -> int:
        return int(self._template_bounds()[-1])

    def extract(self, characters: CharacterBatch, tokens: WordSpans) -> np.ndarray:
        """Return feature indices with one row per template and one column per token."""
        attributes = zip(
            self.known, _extract_token_attributes(characters, tokens), strict=True
        )
        codes = [
            vocabulary.get_indexer(values) + _FIRST_KNOWN
            for vocabulary, values in attributes
        ]
        positions = np.arange(len(tokens.rows)) - tokens.bounds[tokens.rows]
        n_following = np.diff(tokens.bounds)[tokens.rows] - positions - 1
        features = np.empty((len(_FEATURE_TEMPLATES), len(positions)), np.int32)
        for row, (attribute, offset) in zip(features, _FEATURE_TEMPLATES, strict=True):
            row[:] = np.roll(codes[attribute], -offset)
            row[(positions if offset < 0 else n_following) < abs(offset)] = _BEYOND_TEXT
        return features + self._template_bounds()[:-1, None]

    def _template_bounds(self) -> np.ndarray:
        return lengths_to_offsets(
            [
                len(self.known[attribute]) + _FIRST_KNOWN
                for attribute, _ in _FEATURE_TEMPLATES
            ]
        )


def _extract_token_attributes(
    characters: CharacterBatch, tokens: WordSpans
) -> list[np.ndarray]:
    is_word_char = characters.up_to(CharacterClass.DIGIT)
    char_classes = np.where(
        characters.kinds == CharacterClass.MARK.value,
        CharacterClass.LOWER.value,
        characters.kinds,
    )
    shapes = np.where(is_word_char, char_classes + 1, characters.points)
    is_run_start = np.diff(shapes, prepend=np.uint32(ord("\n"))) != 0
    run_offsets = lengths_to_offsets(is_run_start)
    first_word_ends = np.flatnonzero(~is_word_char)[
        lengths_to_offsets(~is_word_char)[tokens.starts]
    ]
    first_word_ends += first_word_ends + 1 < tokens.ends
    class_bitmasks = np.bitwise_or.reduceat(
        (1 << char_classes) * characters.up_to(CharacterClass.SYMBOL), tokens.starts
    )
    binned_lengths = _LENGTH_BINS.searchsorted(tokens.ends - tokens.starts)
    prefix_ends = np.minimum(tokens.starts + _PREFIX_CHARACTERS, tokens.ends)
    prefix_hashes = span_hashes(characters.points, tokens.starts, prefix_ends)
    return [
        span_hashes(characters.lower_case(), tokens.starts, first_word_ends),
        tokens.hashes(shapes),
        span_hashes(
            shapes[is_run_start], run_offsets[tokens.starts], run_offsets[tokens.ends]
        ),
        class_bitmasks.astype(np.int64),
        binned_lengths << len(CharacterClass) | class_bitmasks,
        combine_hashes(prefix_hashes, binned_lengths.astype(np.uint64)),
    ]
