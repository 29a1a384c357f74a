"""Tests that the rebuilt tokenizer matches the sentencepiece library in encoding and decoding."""

from __future__ import annotations

import random
import struct

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from ratelens.functions.literals import create_local_df
from ratelens.llm import queries, sentence_pieces
from ratelens.llm.piece_model import PieceType, PieceModel
from ratelens.llm.token_ids import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_input_columns_preserved,
    documents,
    prose,
)
from tests.support import column, read_records, records


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path(queries.PIECE_MODEL)


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(number << 3) + encode_varint(value)


def build_unigram_model(
    byte_fallback: bool, extra_tokens: tuple[str, ...] = ()
) -> bytes:
    """Build a unigram model protobuf with synthetic scores and the library's default normaliser."""
    rng = random.Random(0)
    syllables = [
        marker + syllable for marker in ("", "▁") for syllable in SYLLABLES["en"]
    ]
    tokens = [*"▁<>/.abcdeghilnorstuwy", *syllables, *extra_tokens]
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("</s>", 0.0, PieceType.CONTROL),
    ]
    pieces += [("<cut>", 0.0, PieceType.USER_DEFINED)]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(token, -rng.uniform(2, 9), PieceType.NORMAL) for token in tokens]
    piece_fields = (
        field(1, field(1, t.encode()) + field(2, s) + field(3, k)) for t, s, k in pieces
    )
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    trainer_spec = field(2, field(35, byte_fallback))
    return b"".join(piece_fields) + normalizer.serialized_model_proto() + trainer_spec


def test_edge_case_and_random_texts_match_sentencepiece_and_round_trip(
    spark, model_path
):
    rng = random.Random(0)
    symbols = [*"     ab.\n\té\u00a0ж漢😀=-", "the", "ing", "    "]
    random_rows = [
        (i, "".join(rng.choices(symbols, k=i % 40))) for i in range(1000, 3000)
    ]
    docs = documents(spark, EDGE_CASE_ROWS + random_rows)
    encoded_df = sentence_pieces.encode(docs, model_path, verify=True)
    results = records(sentence_pieces.decode(encoded_df, model_path))

    reference = SentencePieceProcessor(model_file=model_path)
    assert PieceModel.parse(reference.serialized_model_proto()).encodes_by_word
    assert len(results) == len(EDGE_CASE_ROWS + random_rows)
    for row in results:
        assert row["ids"] == reference.encode(row["text"] or ""), row["text"]
        assert (
            row["decoded"] == (row["text"] or "")
            and row["parity"]
            and row["round_trip"]
        )
    assert_input_columns_preserved(results, replaced=["ids"])


@pytest.mark.parametrize(
    ("byte_fallback", "extra"), [(True, ()), (False, ()), (True, ("h▁t",))]
)
def test_unigram_model_with_normaliser_matches_sentencepiece(
    spark, tmp_path, byte_fallback, extra
):
    model_proto = build_unigram_model(byte_fallback, extra)
    (path := tmp_path / "unigram.model").write_bytes(model_proto)
    texts = [
        "",
        "  ",
        " ｔｈｅ  ﬁrst\tline ",
        "漢字 ?? th th",
        "a<cut>b <s>",
        *map(prose, range(20)),
    ]
    encoded_df = sentence_pieces.encode(documents(spark, enumerate(texts)), str(path))
    results = records(sentence_pieces.decode(encoded_df, str(path)), "doc_id")

    reference = SentencePieceProcessor(model_proto=model_proto)
    assert PieceModel.parse(model_proto).encodes_by_word == (not extra)
    assert [row["ids"] for row in results] == reference.encode(texts)
    assert [row["decoded"] for row in results] == [
        reference.decode(row["ids"]) for row in results
    ]


def test_verification_detects_backend_mismatch(spark, model_path, monkeypatch):
    monkeypatch.setattr(PieceModel, "_normalizers", lambda model: [])
    docs = documents(spark, enumerate(["", "two words"]))
    encoded_df = sentence_pieces.encode(docs, model_path, verify=True)
    assert column(encoded_df, "parity", "doc_id") == [True, False]


def test_text_containing_space_marker_does_not_round_trip(spark, model_path):
    (row,) = sentence_pieces.encode(
        documents(spark, [(1, "a▁ b")]), model_path, True
    ).collect()
    assert row.parity and not row.round_trip


def test_decode_skips_null_out_of_range_and_control_ids(spark, model_path):
    (token_id,) = SentencePieceProcessor(model_file=model_path).encode("the")
    id_lists = [None, [], [1, None, token_id, -1, 10**6, 2]]
    df = create_local_df(spark, enumerate(id_lists), "n int, ids array<int>")
    assert column(sentence_pieces.decode(df, model_path), "decoded", "n") == [
        "",
        "",
        "the",
    ]


@pytest.mark.parametrize("content", [b"", b"\x0a\x7f", b"\xff" * 20])
def test_parse_rejects_corrupt_model(content):
    with pytest.raises(ValueError):
        PieceModel.parse(content)


def test_encodes_sample_corpus_and_empty_corpus(spark, small_dir, model_path):
    texts = [row["text"] for row in read_records(small_dir, "documents")]
    actual_ids = column(queries.sentence_piece_ids(spark, small_dir), "ids", "doc_id")
    assert actual_ids == SentencePieceProcessor(model_file=model_path).encode(texts)
    assert sentence_pieces.encode(documents(spark, []), model_path).collect() == []
