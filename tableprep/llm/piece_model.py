"""Parse a SentencePiece model file and convert it to ``tokenizers`` library components."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers from the published SentencePiece protobuf schema.
_MODEL_FIELDS = {"piece": 1, "trainer": 2, "normaliser": 3}
_PIECE_FIELDS = {"text": 1, "score": 2, "kind": 3}
_TRAINER_FIELDS = {
    "algorithm": 3,
    "marker_as_suffix": 24,
    "byte_fallback": 35,
    "unknown_text": 44,
}
_NORMALISER_FIELDS = {
    "character_map": 2,
    "adds_prefix": 3,
    "trims_spaces": 4,
    "marks_spaces": 5,
}

_UNIGRAM, _BPE = 1, 2

# Protobuf wire types.
_VARINT = 0
_EIGHT_BYTES = 1
_SIZED = 2
_FOUR_BYTES = 5

# Low enough that literal text such as "<0x41>" is not tokenized as the matching byte piece.
_EXCLUDED_SCORE = -1e6


class PieceKind(IntEnum):
    """Piece type, using the enum values from the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the model."""

    text: str
    score: float
    kind: PieceKind

    @property
    def name(self) -> str:
        """The vocabulary key: the piece text, prefixed with a space for special pieces.

        Input spaces are replaced by the space marker, so prefixed keys never match the input.
        """
        return (
            self.text
            if self.kind in (PieceKind.NORMAL, PieceKind.BYTE)
            else f" {self.text}"
        )


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and encoding/decoding settings parsed from a model file."""

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_text: str
    character_map: bytes
    adds_prefix: bool
    trims_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a unigram or BPE model; raise ``ValueError`` if it cannot be converted exactly."""
        fields = {number: [] for number in _MODEL_FIELDS.values()}
        for number, value in _fields(serialized):
            fields.get(number, []).append(value)
        trainer = _parse_message(
            b"".join(fields[_MODEL_FIELDS["trainer"]]), _TRAINER_FIELDS
        )
        normaliser = _parse_message(
            b"".join(fields[_MODEL_FIELDS["normaliser"]]), _NORMALISER_FIELDS
        )
        pieces = list(map(_parse_piece, fields[_MODEL_FIELDS["piece"]]))
        algorithm = trainer.get("algorithm", _UNIGRAM)
        kinds = {piece.kind for piece in pieces}

        if algorithm not in (_UNIGRAM, _BPE) or PieceKind.UNKNOWN not in kinds:
            raise ValueError("not a unigram or BPE SentencePiece model")
        if kinds & {PieceKind.USER_DEFINED, PieceKind.UNUSED}:
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        if trainer.get("marker_as_suffix") or not normaliser.get("marks_spaces", 1):
            raise ValueError(
                "only models that mark the start of each word are supported"
            )
        return cls(
            pieces=pieces,
            is_unigram=algorithm == _UNIGRAM,
            byte_fallback=bool(trainer.get("byte_fallback")),
            unknown_text=trainer.get("unknown_text", " ⁇ ".encode()).decode(),
            character_map=normaliser.get("character_map", b""),
            adds_prefix=bool(normaliser.get("adds_prefix", 1)),
            trims_spaces=bool(normaliser.get("trims_spaces", 1)),
        )

    def normaliser(self) -> normalizers.Normalizer | None:
        """Build the normaliser for character mapping and space trimming, or None if both are off."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.trims_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""))
        return normalizers.Sequence(steps) if steps else None

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for normalised text that already has its prefix space."""
        unk_id = next(
            i for i, piece in enumerate(self.pieces) if piece.kind == PieceKind.UNKNOWN
        )
        tokenizer = Tokenizer(
            self._unigram(unk_id) if self.is_unigram else self._bpe(unk_id)
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Metaspace(SPACE_MARKER, "never", split=False),
                *self._byte_name_splitters(),
            ]
        )
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.Replace(self.pieces[unk_id].name, self.unknown_text),
                decoders.Replace(SPACE_MARKER, " "),
                decoders.ByteFallback(),
            ]
        )
        return tokenizer

    def _unigram(self, unk_id: int) -> models.Model:
        scores = [
            (p.name, _EXCLUDED_SCORE if p.kind == PieceKind.BYTE else p.score)
            for p in self.pieces
        ]
        return models.Unigram(scores, unk_id, self.byte_fallback)

    def _byte_name_splitters(self) -> list[pre_tokenizers.PreTokenizer]:
        """Build pre-tokenizers that isolate out-of-vocabulary characters used in byte piece names.

        Otherwise, a literal name containing them would match the byte piece regardless of score.
        """
        byte_names = "".join(
            piece.text for piece in self.pieces if piece.kind == PieceKind.BYTE
        )
        oov_chars = set(byte_names).difference(piece.text for piece in self.pieces)
        return [
            pre_tokenizers.Split(character, "isolated")
            for character in sorted(oov_chars)
        ]

    def _bpe(self, unk_id: int) -> models.Model:
        """Build a BPE model, deriving merges from the vocabulary because the file stores none.

        Two pieces can merge if their concatenation is a piece, ranked by that piece's score.
        SentencePiece breaks ties by merging the leftmost pair. Ranking longer left pieces first
        reproduces this for runs of spaces, whose pieces all have the same score.
        """
        scores = {p.text: p.score for p in self.pieces if p.kind == PieceKind.NORMAL}
        splits = ((text[:n], text[n:]) for text in scores for n in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        return models.BPE(
            {piece.name: i for i, piece in enumerate(self.pieces)},
            merges,
            cache_capacity=0,
            unk_token=self.pieces[unk_id].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def disable_normaliser(serialized: bytes) -> bytes:
    """Disable normalisation by appending overrides; protobuf uses the last value of a field."""
    overrides = bytes(
        [
            *(_NORMALISER_FIELDS["character_map"] << 3 | _SIZED, 0),
            *(_NORMALISER_FIELDS["adds_prefix"] << 3 | _VARINT, 0),
            *(_NORMALISER_FIELDS["trims_spaces"] << 3 | _VARINT, 0),
        ]
    )
    header = bytes([_MODEL_FIELDS["normaliser"] << 3 | _SIZED, len(overrides)])
    return serialized + header + overrides


def _parse_piece(serialized: bytes) -> Piece:
    fields = _parse_message(serialized, _PIECE_FIELDS)
    (score,) = struct.unpack("<f", fields.get("score", bytes(4)))
    return Piece(
        fields["text"].decode(), score, PieceKind(fields.get("kind", PieceKind.NORMAL))
    )


def _parse_message(serialized: bytes, field_numbers: dict[str, int]) -> dict:
    values = dict(_fields(serialized))
    return {
        name: values[number]
        for name, number in field_numbers.items()
        if number in values
    }


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        if tag & 7 == _VARINT:
            value, offset = _read_varint(data, offset)
        else:
            size = {_EIGHT_BYTES: 8, _FOUR_BYTES: 4}.get(tag & 7)
            if tag & 7 == _SIZED:
                size, offset = _read_varint(data, offset)
            if size is None or offset + size > len(data):
                raise ValueError("not a complete SentencePiece model file")
            value = data[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(data: bytes, start: int) -> tuple[int, int]:
    value = 0
    for n, byte in enumerate(data[start : start + 10]):
        value |= (byte & 0x7F) << 7 * n
        if byte < 0x80:
            return value, start + n + 1
    raise ValueError("not a complete SentencePiece model file")
