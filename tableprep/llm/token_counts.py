"""Count byte-level BPE tokens without materializing the token sequence.

A word's symbols are stored in a linked list, with a min-heap of adjacent pairs keyed by merge rank.
Each merge removes one symbol, so the token count is the byte count minus the merge count. A word of
n bytes takes O(n log n) time, which keeps long texts without spaces tractable.
"""

import json
import re
import string
from collections.abc import Iterable, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tableprep.llm.batches import segment_sums, with_batch_udf_columns
from tableprep.llm.expressions import sanitized_text
from tableprep.llm.word_cache import (
    DistinctWords,
    WordCache,
    find_unmergeable_byte_pairs,
)
from tableprep.sources.locations import PathLike

_WORD_CACHE_SIZE = 600_000
_SLICE_BYTES = 4 << 20

# Two-letter contraction suffixes that the byte-level pre-tokenizer splits off before merging.
_CONTRACTIONS = (b"'re", b"'ve", b"'ll")


def count_tokens(
    docs: DataFrame, tokenizer_file: PathLike, *, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each document's full text, without a shuffle.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, and the counts match that library's output.
    No BOS or EOS tokens are added; a special token that appears in the text counts as one token.
    Both counts are zero for null and empty texts. Duplicate rows are preserved, empty input gives
    empty output, and existing columns with the output names are overwritten.
    """
    counter = TokenCounter(json.loads(Path(tokenizer_file).read_text(encoding="utf-8")))
    schema = "n_bytes long, n_tokens long"
    return with_batch_udf_columns(
        docs, sanitized_text(text), counter.measure, schema, _SLICE_BYTES
    )


def count_merges(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges in a word, applying the lowest rank first and the leftmost on ties."""
    get_rank = ranks.get
    heap = [
        (rank, i)
        for i, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    # The trailing None is a sentinel for both ends of the list; pairs containing it have no rank.
    symbols = [*word, None]
    prev_links = list(range(-1, len(word)))
    next_links = list(range(1, len(word) + 1))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_index = prev_links[left]
        next_index = next_links[right]
        next_links[left], prev_links[next_index] = next_index, left
        n_merges += 1
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Counts tokens from a tokenizer's merge ranks and special tokens; no vocabulary is needed."""

    def __init__(self, config: dict):
        _validate_plain_byte_bpe(config)
        merges = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._separable = _find_splittable_byte_pairs(
            map("".join, self._ranks), special_tokens
        )
        self._cache = WordCache(_WORD_CACHE_SIZE)

    def measure(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the byte count and token count of each text."""
        words = DistinctWords.of_texts(texts, self._separable)
        counts = self._cache.results(
            words.distinct, lambda misses: list(map(self._count, misses))
        )
        tokens_per_word = np.array(counts, np.int64)[words.occurrences]
        return pc.binary_length(texts), segment_sums(tokens_per_word, words.bounds)

    def _count(self, word: str) -> int:
        segments = self._special.split(word)
        n_tokens = len(segments) - 1
        for segment in segments:
            for symbols, _ in self._splitter.pre_tokenize_str(segment):
                n_tokens += len(symbols) - count_merges(symbols, self._ranks)
        return n_tokens


def _find_splittable_byte_pairs(
    tokens: Iterable[str], special_tokens: Iterable[str]
) -> np.ndarray:
    """Return a mask of byte pairs that can be split without affecting merges or pre-tokenization.

    Whitespace and apostrophes affect how the following text is pre-tokenized, and the character
    before an apostrophe determines whether it starts a contraction.
    """
    symbols = sorted(ByteLevel.alphabet())
    printable = [ord(symbol) for symbol in symbols if ord(symbol) < 256]
    byte_values = printable + sorted(set(range(256)).difference(printable))
    symbol_to_byte = dict(zip(map(ord, symbols), byte_values, strict=True))
    token_bytes = [
        token.translate(symbol_to_byte).encode("latin-1") for token in tokens
    ]
    split_mask = find_unmergeable_byte_pairs(
        [*token_bytes, *_CONTRACTIONS, *(text.encode() for text in special_tokens)]
    )
    split_mask[list(f"'{string.whitespace}".encode())] = split_mask[:, ord("'")] = False
    return split_mask


def _validate_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "tokens can be counted only for a plain byte-level BPE tokenizer"
        )
