"""SentencePiece encoding and decoding using the ``tokenizers`` library.

Texts are split into words at boundaries that no piece can span. Each worker caches results by word
and tokenizes only cache misses, in multithreaded batches, then concatenates the ids for each text.
Cache misses are also encoded with the reference ``sentencepiece`` library to verify parity.
"""

import os
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tableprep.llm.batches import (
    lengths_to_offsets,
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    from_values_and_offsets,
    to_python_values,
    concat_ranges,
    segment_sums,
    to_values_and_offsets,
    with_batch_udf_columns,
)
from tableprep.llm.expressions import column, sanitized_text
from tableprep.llm.piece_model import (
    SPACE_MARKER,
    PieceKind,
    PieceModel,
    disable_normaliser,
)
from tableprep.llm.word_cache import (
    DistinctWords,
    WordCache,
    find_unmergeable_byte_pairs,
)
from tableprep.sources.locations import PathLike

_WORD_CACHE_SIZE = 300_000
_ID_BYTES = 4


def encode_pieces(
    docs: DataFrame, model_file: PathLike, *, text: str = "text", threads: int = 2
) -> DataFrame:
    """Encode each text with a unigram or BPE model, without truncation or a shuffle.

    Adds ``ids`` (no BOS or EOS token), ``n_tokens``, ``parity`` (``sentencepiece`` produces the
    same normalised text and the same ids for each word) and ``round_trip`` (the ids decode to the
    exact input; false if normalisation changed it or it contains the marker U+2581). Each Python
    worker uses ``threads`` threads.

    Null and empty texts produce no ids and pass both checks. Duplicate rows are preserved, empty
    input gives empty output, and existing output columns are replaced.
    """
    codec = PieceCodec(Path(model_file).read_bytes(), threads)
    schema = "ids array<int>, n_tokens long, parity boolean, round_trip boolean"
    return with_batch_udf_columns(
        docs, sanitized_text(text), codec.encode_and_verify, schema
    )


def decode_pieces(
    encoded_df: DataFrame, model_file: PathLike, *, ids: str = "ids", threads: int = 2
) -> DataFrame:
    """Decode each array of token ids to text, adding or replacing the ``decoded`` column.

    Control tokens, null ids and out-of-vocabulary ids are skipped. A null or empty array decodes to
    an empty string.
    """
    codec = PieceCodec(Path(model_file).read_bytes(), threads)
    id_lists = F.array_compact(column(ids).cast("array<int>"))
    return with_batch_udf_columns(encoded_df, id_lists, codec.decode, "decoded string")


class PieceCodec:
    """Encodes and decodes Arrow arrays. Tokenizer objects are created lazily on the workers."""

    def __init__(self, serialized: bytes, threads: int = 1):
        self._serialized = serialized
        self._threads = threads
        self._model = PieceModel.parse(serialized)
        self._is_control = np.array(
            [p.kind == PieceKind.CONTROL for p in self._model.pieces]
        )
        self._is_byte = np.array([p.kind == PieceKind.BYTE for p in self._model.pieces])
        normal_pieces = (
            p.text for p in self._model.pieces if p.kind == PieceKind.NORMAL
        )
        self._separable = find_unmergeable_byte_pairs(
            text.replace(SPACE_MARKER, " ").encode() for text in normal_pieces
        )
        if not self._model.byte_fallback:
            # Consecutive unknown characters fuse into one token, so only split before a space.
            self._separable[:, np.arange(256) != ord(" ")] = False
        self._encoded = WordCache(_WORD_CACHE_SIZE)
        self._decoded = WordCache(_WORD_CACHE_SIZE)

    def encode_and_verify(self, texts: pa.Array) -> tuple:
        """Encode a batch of texts and return the output columns of :func:`encode_pieces`."""
        normalised, matches_reference = self._normalise(texts)
        words = DistinctWords.of_texts(normalised, self._separable)
        records = self._encoded.results(words.distinct, self._encode_words)
        values = np.frombuffer(b"".join(records), np.int32)
        offsets = (
            lengths_to_offsets(np.fromiter(map(len, records), np.int64)) // _ID_BYTES
        )
        starts = offsets[words.occurrences]
        lengths = np.diff(offsets)[words.occurrences] - 1

        ids = from_values_and_offsets(
            values[concat_ranges(starts + 1, lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )
        parity = matches_reference & (segment_sums(values[starts], words.bounds) == 0)
        (decoded,) = self.decode(ids)
        return ids, ids.value_lengths(), parity, pc.equal(decoded, texts)

    def decode(self, id_lists: pa.Array) -> tuple[pa.Array]:
        """Decode a batch of id lists and return the output column of :func:`decode_pieces`."""
        values, row_offsets = to_values_and_offsets(id_lists)
        ids = values.to_numpy()
        keep_mask = (
            (ids >= 0)
            & (ids < len(self._is_control))
            & ~self._is_control.take(ids, mode="clip")
        )
        if not keep_mask.all():
            ids = ids[keep_mask]
            row_offsets = lengths_to_offsets(keep_mask)[row_offsets]
        is_byte = self._is_byte[ids]
        split_offsets = np.flatnonzero(~(is_byte & np.roll(is_byte, 1))) * _ID_BYTES
        words = DistinctWords.cut(
            ids.view(np.uint8),
            row_offsets * _ID_BYTES,
            split_offsets,
            pa.large_binary(),
        )
        decoded_words = pa.array(
            self._decoded.results(words.distinct, self._decode_words), pa.string()
        )
        data, word_offsets = to_bytes_and_offsets(decoded_words.take(words.occurrences))
        texts = from_bytes_and_offsets(
            data, word_offsets[words.bounds], pa.large_string()
        )
        if self._model.adds_prefix:
            unprefixed = pc.utf8_slice_codeunits(texts, 1)
            texts = pc.if_else(pc.starts_with(texts, " "), unprefixed, texts)
        return (texts,)

    def _normalise(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return normalised texts (spaces, not markers) and whether each matches the reference."""
        normalised, matches_reference = [], []
        for text in to_python_values(texts):
            result = (
                text
                if self._normaliser is None
                else self._normaliser.normalize_str(text)
            )
            prefix = " " if result and self._model.adds_prefix else ""
            normalised.append(prefix + result.replace(SPACE_MARKER, " "))
            expected = self._original.normalize(text.encode()).replace(
                SPACE_MARKER.encode(), b" "
            )
            matches_reference.append(normalised[-1].encode() == expected)
        return pa.array(normalised, pa.large_string()), np.array(matches_reference)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode each word as a packed int32 record: a parity mismatch flag, then its token ids."""
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        expected = self._original_for_words.encode(words, num_threads=self._threads)
        return [
            array("i", [ids != expected_ids, *ids]).tobytes()
            for ids, expected_ids in zip(
                (encoding.ids for encoding in encodings), expected, strict=True
            )
        ]

    def _decode_words(self, packed_ids: list[bytes]) -> list[str]:
        id_lists = [array("i", ids).tolist() for ids in packed_ids]
        return self._tokenizer.decode_batch(id_lists, skip_special_tokens=False)

    @cached_property
    def _normaliser(self):
        return self._model.normaliser()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # tokenizers reads its thread pool size from the environment and defaults to all cores.
        os.environ.update(
            RAYON_NUM_THREADS=str(self._threads), TOKENIZERS_PARALLELISM="true"
        )
        return self._model.tokenizer()

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _original_for_words(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=disable_normaliser(self._serialized))
