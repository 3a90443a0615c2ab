"""TF-IDF vectorisation with supervised feature selection.

A term is a lowercased word or its prefix of four to seven letters, which acts as a
language-independent stem for matching inflected forms. Over the full vocabulary, a few abusive
words barely affect the cosine similarity of two long texts, so only terms associated with the label
get their own dimension. Dimension 0 counts every word, so the vector still reflects text length.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tableprep.llm.batches import (
    from_values_and_offsets,
    flat_map_batches,
    to_values_and_offsets,
    with_batch_udf_columns,
)
from tableprep.llm.characters import CharacterBatch, offsets_to_row_indices, span_hashes
from tableprep.llm.expressions import sanitized_text

_STEM_LENGTHS = (4, 5, 6, 7)
_COUNT_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class TermSelection:
    """Selects all terms associated with the label, with no limit on vocabulary size.

    A term's G statistic must exceed ``min_evidence``, whose default corresponds to p = 0.001. Even
    weak associations are significant in a large sample, so the positive rate among examples with
    the term must also be at least ``base_rate + min_lift * (1 - base_rate)``. Set ``min_lift`` to
    None to disable that check.
    """

    min_evidence: float = 10.8
    min_lift: float | None = 0.3

    def apply(self, examples: DataFrame, n_examples: int, n_positive: int) -> DataFrame:
        """Return each selected ``term`` and its document frequency, ``n_texts``.

        ``examples`` must have ``text`` and ``label`` (0 or 1) columns.
        """
        partial_counts = flat_map_batches(
            examples.select(sanitized_text("text").alias("text"), "label"),
            _count_document_frequencies,
            "term long, n long, positive long",
            _COUNT_SLICE_BYTES,
        )
        doc_count = F.sum("n")
        positive_count = F.sum("positive")
        base_rate = n_positive / max(n_examples, 1)
        deviance_without_term = _deviance(
            n_positive - positive_count, n_examples - doc_count, base_rate
        )
        g_statistic = (
            _deviance(positive_count, doc_count, base_rate) + deviance_without_term
        )
        min_rate = (
            0 if self.min_lift is None else base_rate + self.min_lift * (1 - base_rate)
        )
        is_selected = (positive_count >= doc_count * min_rate) & (
            g_statistic > self.min_evidence
        )
        terms = partial_counts.groupBy("term").agg(
            doc_count.alias("n_texts"), is_selected.alias("is_chosen")
        )
        return terms.where("is_chosen").drop("is_chosen")


# Standard TF-IDF with no feature selection. Suitable for short texts such as comments.
ALL_TERMS = TermSelection(min_evidence=-1.0, min_lift=None)


@dataclass(frozen=True)
class Vocabulary:
    """Maps term hashes to vector dimensions, starting at 1."""

    hashes: np.ndarray

    @classmethod
    def of(cls, terms: DataFrame) -> "Vocabulary":
        """Collect the result of :meth:`TermSelection.apply`. Callers must check its size first."""
        sorted_terms = terms.toArrow().sort_by(
            [("n_texts", "descending"), ("term", "ascending")]
        )
        return cls(sorted_terms["term"].to_numpy())

    def __len__(self) -> int:
        return len(self.hashes) + 1

    def count(self, docs: DataFrame, text: str) -> DataFrame:
        """Add ``terms``, the text's sparse term frequencies as (dimension, count) structs."""
        schema = "terms array<struct<dimension: int, n: int>>"
        return with_batch_udf_columns(docs, sanitized_text(text), self._count, schema)

    def inverse_frequencies(self, term_counts: DataFrame) -> np.ndarray:
        """Compute each dimension's smoothed IDF over a full, materialized :meth:`count` result."""
        dimension_counts = (
            term_counts.select(F.explode("terms.dimension"))
            .groupBy("col")
            .count()
            .toArrow()
        )
        doc_frequencies = np.zeros(len(self))
        doc_frequencies[dimension_counts["col"].to_numpy()] = dimension_counts[
            "count"
        ].to_numpy()
        return np.log((1 + term_counts.count()) / (1 + doc_frequencies)) + 1

    @cached_property
    def _places(self) -> pd.Index:
        return pd.Index(self.hashes)

    def _count(self, texts: pa.Array) -> tuple[pa.Array]:
        rows, hashes, n_words = _extract_terms(texts)
        dimensions = self._places.get_indexer(hashes) + 1
        in_vocab_indices = (rows * len(self) + dimensions)[dimensions > 0]
        flat_indices, counts = np.unique(
            np.append(rows[:n_words] * len(self), in_vocab_indices), return_counts=True
        )
        entries = pa.StructArray.from_arrays(
            [flat_indices % len(self), counts], ["dimension", "n"]
        )
        return (
            from_values_and_offsets(
                entries,
                flat_indices.searchsorted(np.arange(len(texts) + 1) * len(self)),
            ),
        )


def compute_tfidf_vectors(
    terms: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised TF-IDF vectors as dimensions, weights and offsets, with sublinear TF."""
    entries, offsets = to_values_and_offsets(terms)
    dimensions, counts = (field.to_numpy() for field in entries.flatten())
    weights = (1 + np.log(counts)) * idf[dimensions]
    rows = offsets_to_row_indices(offsets)
    return dimensions, weights / np.sqrt(np.bincount(rows, weights**2))[rows], offsets


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each term's row index and hash, plus the number of whole words, which come first."""
    characters = CharacterBatch(texts)
    words = characters.words()
    spans = [(words.rows, words.starts, words.ends)]
    for length in _STEM_LENGTHS:
        long_enough = np.flatnonzero(words.ends - words.starts >= length)
        starts = words.starts[long_enough]
        spans.append((words.rows[long_enough], starts, starts + length))
    rows, starts, ends = map(np.concatenate, zip(*spans, strict=True))
    hashes = span_hashes(characters.lower_case(), starts, ends).view(np.int64)
    # Flip a bit to distinguish a whole word from a stem with the same letters.
    hashes[: len(words.rows)] ^= 1
    return rows, hashes, len(words.rows)


def _count_document_frequencies(
    texts: pa.Array, labels: pa.Array
) -> tuple[np.ndarray, ...]:
    rows, hashes, _ = _extract_terms(texts)
    term_ids, unique_hashes = pd.factorize(hashes)
    term_ids, rows = np.divmod(pd.unique(term_ids * len(texts) + rows), len(texts))
    positive_term_ids = term_ids[labels.to_numpy()[rows] == 1]
    return (
        unique_hashes,
        np.bincount(term_ids),
        np.bincount(positive_term_ids, minlength=len(unique_hashes)),
    )


def _deviance(positive_count: Column, doc_count: Column, base_rate: float) -> Column:
    """Return a group's binomial deviance at ``base_rate``, its contribution to the G statistic."""
    cells = (
        (positive_count, doc_count * base_rate),
        (doc_count - positive_count, doc_count * (1 - base_rate)),
    )
    contributions = (
        observed * F.log(F.try_divide(observed, expected))
        for observed, expected in cells
    )
    return 2 * sum(
        F.coalesce(contribution, F.lit(0.0)) for contribution in contributions
    )
