"""Detect benchmark contamination in training documents, allowing for word substitutions.

A spaced seed hashes only the words at the 1 positions of a mask, so it still matches when a word at
a 0 position differs. Benchmark and document seeds are joined, and each candidate match is verified
by comparing the surrounding words. Words are lowercased runs of letters and digits, so matching
ignores case, punctuation and whitespace.

Each document is read once. A Bloom filter drops nearly all of its seeds during the scan, before the
join. If the benchmark is too large to broadcast, the join is salted to handle skew, since one
passage may be quoted in a large part of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tableprep.llm.batches import from_values_and_offsets, flat_map_batches
from tableprep.llm.bloom import BloomFilter
from tableprep.llm.characters import CharacterBatch, combine_hashes
from tableprep.llm.expressions import column, let, sanitized_text
from tableprep.llm.rows import (
    broadcast_if_small,
    is_broadcastable,
    row_key,
    exclude_rows_by_key,
)
from tableprep.llm.salting import salted_join
from tableprep.sources.locations import materialize, staged

# Padding for positions outside a text. Each join side uses its own value, so padding never matches.
_BEYOND_DOCUMENT, _BEYOND_ITEM = 0, 1

# The match flags for the words on both sides of a seed must fit in one 64-bit long.
_MAX_WINDOW_SIZE = 32


def _set_bit_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words with at most ``substitutions`` mismatches.

    The default requires 13 matching words out of 16, which includes any exact 13-gram. Items with
    fewer words than that threshold must match in full. Items shorter than ``shortest_item`` are too
    common to indicate contamination and are ignored. Raises ``ValueError`` if the masks could miss
    an overlap.
    """

    window: int = 16
    substitutions: int = 3
    masks: tuple[str, ...] = ("1110111", "110010000111")
    shortest_item: int = 8

    def __post_init__(self):
        if not self.masks or not all(m[0] == m[-1] == "1" for m in self.masks):
            raise ValueError("each mask must start and end with 1")
        if self.window > _MAX_WINDOW_SIZE:
            raise ValueError(f"a window can have at most {_MAX_WINDOW_SIZE} words")
        if min(map(len, self.masks)) > self.shortest_item:
            raise ValueError(f"no mask fits into an item of {self.shortest_item} words")
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(mismatches) for positions in self._placements()
            ):
                raise ValueError(
                    f"the masks miss an overlap whose words {mismatches} differ"
                )

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    def _placements(self) -> Iterator[set[int]]:
        for mask in self.masks:
            for start in range(self.window - len(mask) + 1):
                yield {start + offset for offset in _set_bit_offsets(mask)}


DEFAULT_RULE = OverlapRule()


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    rule: OverlapRule = DEFAULT_RULE,
) -> DataFrame:
    """Return each document's ID, a ``contaminated`` flag and overlap details.

    The details are the smallest overlapping ``item_id``, the highest match count in any window
    (``equal_words``), and the zero-based word offsets of the first and last verified seeds
    (``first_word``, ``last_word``). They are null for clean documents.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Each row is
    checked on its own text, even if IDs are null or duplicated. Other columns are not read.
    """
    overlaps = broadcast_if_small(
        _find_overlaps(docs, benchmark, doc_id, item_id, text, rule)
    )
    keys = docs.select(row_key(docs, doc_id, text).alias("key"))
    return keys.join(overlaps, "key", "left").select(
        F.col("key.id").alias(doc_id),
        F.col("equal_words").isNotNull().alias("contaminated"),
        *overlaps.columns[1:],
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    rule: OverlapRule = DEFAULT_RULE,
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, preserving all columns."""
    overlaps = _find_overlaps(docs, benchmark, doc_id, item_id, text, rule)
    return exclude_rows_by_key(docs, row_key(docs, doc_id, text), overlaps)


def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str,
    item_id: str,
    text: str,
    rule: OverlapRule,
) -> DataFrame:
    item_seeds = _extract_seeds(benchmark, text, column(item_id), rule, None).toDF(
        "item_id", "seed", "place", "item_words", "expected"
    )
    # Deduplicate passages that appear in multiple benchmark items.
    benchmark_seeds = materialize(
        item_seeds.filter(F.col("item_words") >= rule.shortest_item)
        .groupBy("seed", "expected")
        .agg(F.min("item_id").alias("item_id"), F.min("item_words").alias("item_words"))
    )
    bloom_filter = BloomFilter.of(benchmark_seeds.select("seed"))
    doc_seeds = _extract_seeds(
        docs, text, row_key(docs, doc_id, text), rule, bloom_filter
    )
    if is_broadcastable(benchmark_seeds):
        return materialize(
            _verify_matches(doc_seeds.join(F.broadcast(benchmark_seeds), "seed"), rule)
        )
    with staged(doc_seeds) as staged_seeds:
        return materialize(
            _verify_matches(salted_join(staged_seeds, benchmark_seeds, "seed"), rule)
        )


def _verify_matches(matches: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one row per document that has enough matching words around a matched seed."""
    min_matches = F.least("item_words", F.lit(rule.window - rule.substitutions))
    equal_words = _max_matching_words(F.col("around"), F.col("expected"), rule)
    verified = matches.withColumn("equal_words", equal_words).filter(
        F.col("equal_words") >= min_matches
    )
    return verified.groupBy("key").agg(
        F.min("item_id").alias("item_id"),
        F.max("equal_words").alias("equal_words"),
        F.min("place").alias("first_word"),
        F.max("place").alias("last_word"),
    )


def _max_matching_words(
    doc_context: Column, item_context: Column, rule: OverlapRule
) -> Column:
    """Return the highest word match count across the candidate windows around a seed's start."""
    positions = range(rule.lead + rule.window)
    match_bits = sum(
        F.shiftleft((doc_context[i] == item_context[i]).cast("long"), i)
        for i in positions
    )
    window_masks = [(1 << rule.window) - 1 << start for start in range(rule.lead + 1)]

    def max_popcount(bits: Column) -> Column:
        return F.greatest(
            F.lit(0), *(F.bit_count(bits.bitwiseAND(mask)) for mask in window_masks)
        )

    return let(max_popcount, match_bits)


def _extract_seeds(
    df: DataFrame, text: str, key: Column, rule: OverlapRule, known: BloomFilter | None
) -> DataFrame:
    keyed_df = df.select(sanitized_text(text).alias("text"), key.alias("key"))
    key_type = keyed_df.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, seed long, place int, n_words int, around array<int>"
    return flat_map_batches(
        keyed_df, partial(_extract_seeds_batch, rule, known), schema
    )


def _extract_seeds_batch(
    rule: OverlapRule, known: BloomFilter | None, texts: pa.Array, keys: pa.Array
) -> tuple:
    """All seeds of benchmark items, or those seeds of documents that the filter may know."""
    characters = CharacterBatch(texts)
    words = characters.words()
    hashes = words.hashes(characters.lower_case())
    seeds_per_mask = []
    for mask in rule.masks:
        n_starts = max(len(hashes) - len(mask) + 1, 0)
        seeds = combine_hashes(
            *(hashes[offset : offset + n_starts] for offset in _set_bit_offsets(mask))
        )
        starts = np.arange(n_starts) if known is None else known.possible(seeds)
        starts = starts[words.rows[starts] == words.rows[starts + len(mask) - 1]]
        seeds_per_mask.append((starts, seeds[starts].view(np.int64)))
    starts, seeds = map(np.concatenate, zip(*seeds_per_mask, strict=True))

    rows = words.rows[starts]
    text_starts = words.bounds[rows]
    text_ends = words.bounds[rows + 1]
    positions = starts[:, None] + np.arange(-rule.lead, rule.window)
    context_hashes = np.where(
        (positions >= text_starts[:, None]) & (positions < text_ends[:, None]),
        hashes.take(positions, mode="clip").astype(np.int32),
        np.int32(_BEYOND_ITEM if known is None else _BEYOND_DOCUMENT),
    )
    contexts = from_values_and_offsets(
        context_hashes.ravel(), np.arange(len(starts) + 1) * positions.shape[1]
    )
    return (
        keys.take(rows),
        seeds,
        starts - text_starts,
        text_ends - text_starts,
        contexts,
    )
