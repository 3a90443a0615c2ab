"""Document-level statistics that describe text structure, independent of language and topic."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tableprep.llm.batches import (
    from_values_and_offsets,
    segment_sums,
    with_batch_udf_columns,
)
from tableprep.llm.characters import (
    CharacterBatch,
    CharacterClass,
    WordSpans,
    combine_hashes,
    offsets_to_row_indices,
)
from tableprep.llm.expressions import sanitized_text

_TOKEN_LENGTH_BINS = np.array([1, 3, 6, 10, 20])
_REPEAT_NGRAM_SIZES = (1, 2, 4, 8)

# One fraction per character class, token length bin and repeated n-gram size, then four more:
# consecutive repeated words, tokens ending in punctuation, capitalised words and log word count.
N_STATISTICS = (
    len(CharacterClass) + len(_TOKEN_LENGTH_BINS) + 1 + len(_REPEAT_NGRAM_SIZES) + 4
)


def with_statistics(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add or replace ``statistics``, an array of fractions and the scaled log word count."""
    return with_batch_udf_columns(
        docs, sanitized_text(text), _compute_statistics_batch, "statistics array<float>"
    )


def _compute_statistics_batch(texts: pa.Array) -> tuple[pa.Array]:
    characters = CharacterBatch(texts)
    tokens = characters.tokens()
    words = characters.words()
    word_row_hashes = combine_hashes(
        words.hashes(characters.lower_case()), words.rows.astype(np.uint64)
    )
    length_bins = _TOKEN_LENGTH_BINS.searchsorted(tokens.ends - tokens.starts)
    statistics = np.column_stack(
        [
            _class_fractions(characters.kinds, len(CharacterClass), characters.bounds),
            _class_fractions(length_bins, len(_TOKEN_LENGTH_BINS) + 1, tokens.bounds),
            *(
                _repeated_ngram_fraction(word_row_hashes, words, ngram_size)
                for ngram_size in _REPEAT_NGRAM_SIZES
            ),
            _flagged_fraction(
                np.diff(word_row_hashes, prepend=np.uint64(0)) == 0, words.bounds
            ),
            _flagged_fraction(
                characters.kinds[tokens.ends - 1] == CharacterClass.PUNCTUATION,
                tokens.bounds,
            ),
            _flagged_fraction(
                characters.kinds[words.starts] == CharacterClass.UPPER, words.bounds
            ),
            np.log1p(np.diff(words.bounds)) / 10,
        ]
    ).astype(np.float32)
    return (
        from_values_and_offsets(
            statistics.ravel(), np.arange(len(texts) + 1) * N_STATISTICS
        ),
    )


def _flagged_fraction(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segment_sums(flags, offsets) / np.maximum(np.diff(offsets), 1)


def _class_fractions(
    classes: np.ndarray, n_classes: int, offsets: np.ndarray
) -> np.ndarray:
    flat_indices = offsets_to_row_indices(offsets) * n_classes + classes
    counts = np.bincount(
        flat_indices, minlength=(len(offsets) - 1) * n_classes
    ).reshape(-1, n_classes)
    return counts / np.maximum(np.diff(offsets), 1)[:, None]


def _repeated_ngram_fraction(
    hashes: np.ndarray, words: WordSpans, ngram_size: int
) -> np.ndarray:
    """Return the fraction of each text's word n-grams that duplicate an earlier n-gram in it."""
    n_texts = len(words.bounds) - 1
    starts = np.flatnonzero(
        np.arange(len(hashes)) + ngram_size <= words.bounds[1:][words.rows]
    )
    ngram_hashes = combine_hashes(
        *(hashes[starts + offset] for offset in range(ngram_size))
    )
    # Pack the row index into the high bits so a single sort groups the duplicates in every text.
    keys = np.sort(words.rows[starts].astype(np.uint64) << 44 | ngram_hashes >> 20)
    repeat_row_indices = (keys[1:][keys[1:] == keys[:-1]] >> 44).astype(np.int64)
    return np.bincount(repeat_row_indices, minlength=n_texts) / np.maximum(
        np.diff(words.bounds) - ngram_size + 1, 1
    )
