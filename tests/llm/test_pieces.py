"""Tests for encoding and decoding parity between the rebuilt tokenizer and SentencePiece."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tableprep.llm import jobs
from tableprep.llm.piece_model import SPACE_MARKER, PieceKind, PieceModel
from tableprep.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from tests.llm.samples import EDGE_CASE_ROWS, edge_case_texts
from tests.support.compare import collect_sorted_rows, run_sql, collect_column


@pytest.fixture(scope="module")
def file():
    return jobs.tokenizer_file(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def original(file):
    return SentencePieceProcessor(model_file=file)


def encode_varint(number):
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + encode_varint(number >> 7)
    )


def encode_field(field_number, value):
    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def unigram_model(byte_fallback=True):
    """Build a serialized unigram model with a small synthetic vocabulary and random scores."""
    rng = random.Random(3)
    vocab = [
        *"▁aThes'-.é1",
        "▁a",
        "aa",
        "▁The",
        "Th",
        "he",
        "'s",
        "--",
        "▁▁",
        "aaa",
        "a▁a",
    ]
    pieces = [("<unk>", 0.0, PieceKind.UNKNOWN), ("<s>", 0.0, PieceKind.CONTROL)]
    pieces += [
        (f"<0x{n:02X}>", 0.0, PieceKind.BYTE) for n in range(256 * byte_fallback)
    ]
    pieces += [(text, -rng.randrange(64, 512) / 64, PieceKind.NORMAL) for text in vocab]
    piece_protos = (
        encode_field(1, t.encode()) + encode_field(2, score) + encode_field(3, kind)
        for t, score, kind in pieces
    )
    settings = encode_field(
        2, encode_field(3, 1) + encode_field(35, byte_fallback)
    ) + encode_field(3, b"")
    return b"".join(encode_field(1, piece) for piece in piece_protos) + settings


def test_job_matches_sentencepiece_for_all_documents(spark, data_dir, original):
    input_dir = data_dir("sf0.001")
    expected = [
        (doc_id, ids := original.encode(text), len(ids), True, True)
        for doc_id, text in run_sql(
            "SELECT doc_id, text FROM documents", input_dir
        ).fetchall()
    ]
    assert collect_sorted_rows(jobs.piece_ids(spark, input_dir)) == sorted(expected)


def test_edge_case_texts_match_sentencepiece_and_round_trip(corpus, file, original):
    texts = edge_case_texts(3000) + [" " * n + "a" for n in range(40)]
    rows = decode_pieces(encode_pieces(corpus(*texts), file), file).collect()
    assert [row.ids for row in rows] == original.encode(texts)
    for row in rows:
        assert row.parity and row.round_trip == (SPACE_MARKER not in row.text)
        assert row.decoded == row.text.replace(SPACE_MARKER, " ")


def test_handles_edge_case_rows_and_empty_input(
    odd_documents, no_documents, file, original
):
    expected = original.encode([row[1] or "" for row in EDGE_CASE_ROWS])
    assert collect_column(encode_pieces(odd_documents, file), "ids") == expected
    assert encode_pieces(no_documents, file).collect() == []


def test_decoding_skips_control_null_and_out_of_range_ids(frame, file, original):
    id_lists = [None, [], [1, *original.encode("so é"), 2, None, -1, 10**6], [0]]
    decoded = collect_column(
        decode_pieces(frame("ids array<int>", *id_lists), file), "decoded"
    )
    assert decoded == ["", "", "so é", "⁇ "]


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc"])
def test_rebuilt_unigram_model_preserves_scores_and_normalizer(byte_fallback, rule):
    flags = ["add_dummy_prefix", "escape_whitespaces", "remove_extra_whitespaces"]
    options = dict.fromkeys(flags, True)
    normalizer_proto = SentencePieceNormalizer(
        rule_name=rule, **options
    ).serialized_model_proto()
    serialized = unigram_model(byte_fallback) + normalizer_proto
    reference = SentencePieceProcessor(model_proto=serialized)
    texts = [text for text in edge_case_texts(1000) if SPACE_MARKER not in text] + [
        "ﬁ Ｔhe"
    ]
    ids, _, parity, _ = PieceCodec(serialized).encode_and_verify(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts) and parity.all()


def test_incorrectly_rebuilt_model_fails_parity_check(file, monkeypatch):
    serialized = Path(file).read_bytes()
    wrong_tokenizer = PieceModel.parse(
        serialized + encode_field(2, encode_field(3, 1))
    ).tokenizer()
    monkeypatch.setattr(PieceModel, "tokenizer", lambda _: wrong_tokenizer)
    texts = pa.array(["a", "the internationalisation of tokenizers"])
    assert PieceCodec(serialized).encode_and_verify(texts)[2].tolist() == [True, False]


@pytest.mark.parametrize(
    "serialized",
    [
        b"",
        b"plain text",
        unigram_model()[:99],
        unigram_model() + encode_field(2, encode_field(24, True)),
    ],
    ids=["empty", "text", "cut short", "marker as suffix"],
)
def test_rejects_malformed_or_unsupported_models(serialized):
    with pytest.raises(ValueError, match="model"):
        PieceModel.parse(serialized)
