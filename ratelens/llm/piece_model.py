"""Parse a SentencePiece model file and convert it to a Hugging Face `tokenizers` tokenizer."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

SPACE_MARKER = "▁"

# Field numbers of the model file's protobuf messages: model, piece, trainer and normaliser.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary and its encoding options. Token ids are indices into `pieces`."""

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a unigram or BPE model with prefix space markers. Raise ValueError for any other."""
        fields = list(_iter_protobuf_fields(content))
        sections = dict(fields)
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(sections.get(n, b"")))
            for n in (_TRAINER, _NORMALIZER)
        )
        algorithm = trainer_spec.get(_ALGORITHM, _UNIGRAM)
        if _PIECES not in sections or algorithm not in (_UNIGRAM, _BPE):
            raise ValueError("not a unigram or BPE SentencePiece model")
        if trainer_spec.get(_MARKER_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError(
                "only models that put the space marker before a word are supported"
            )
        unknown_surface = trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        pieces = [
            _parse_piece(value, unknown_surface)
            for field_number, value in fields
            if field_number == _PIECES
        ]
        if algorithm == _BPE and any(
            piece.kind == PieceType.USER_DEFINED for piece in pieces
        ):
            raise ValueError("user-defined pieces are supported in unigram models only")
        return cls(
            pieces=pieces,
            is_unigram=algorithm == _UNIGRAM,
            byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK)),
            character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
        )

    @property
    def encodes_by_word(self) -> bool:
        """Whether a word encodes to the same ids in isolation as after another word and a space."""
        spans_words = re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}").search
        return self.dummy_prefix and not any(
            spans_words(piece.text) for piece in self.pieces
        )

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer(self._unigram() if self.is_unigram else self._bpe())
        tokenizer.normalizer = normalizers.Sequence(list(self._normalizers()))
        tokenizer.decoder = decoders.Sequence(list(self._decoders()))
        control_tokens = [
            piece.text for piece in self.pieces if piece.kind == PieceType.CONTROL
        ]
        tokenizer.add_special_tokens(
            [AddedToken(text, normalized=False) for text in control_tokens]
        )
        return tokenizer

    @property
    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def _unigram(self) -> models.Unigram:
        """Build the unigram model, penalising control and byte pieces so they never match literally."""
        penalty_score = min(piece.score for piece in self.pieces) - 10
        vocab = [
            (
                text,
                (
                    score
                    if kind in (PieceType.NORMAL, PieceType.USER_DEFINED)
                    else penalty_score * len(text)
                ),
            )
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocab, self._unknown_id, self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model, with a merge for each pair of pieces that concatenates to a third.

        Merges are ranked by descending score. Ties go to the longer left piece, so that the
        leftmost pair is merged first.
        """
        scores = {
            text: score for text, score, kind in self.pieces if kind == PieceType.NORMAL
        }
        merges = [
            (text[:split], text[split:])
            for text in scores
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        ]
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        return models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(self.pieces)},
            merges,
            unk_token=self.pieces[self._unknown_id].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def _normalizers(self) -> Iterator[normalizers.Normalizer]:
        if self.character_map:
            yield normalizers.Precompiled(self.character_map)
        if self.squeeze_spaces:
            yield normalizers.Replace(Regex(" {2,}"), " ")
            yield normalizers.Replace(Regex(r"\A | \z"), "")
        if self.dummy_prefix:
            yield normalizers.Prepend(SPACE_MARKER)
        yield normalizers.Replace(" ", SPACE_MARKER)

    def _decoders(self) -> Iterator[decoders.Decoder]:
        if self.byte_fallback:
            yield decoders.ByteFallback()
        yield decoders.Fuse()
        yield decoders.Metaspace(SPACE_MARKER, prepend_scheme="never")
        if self.dummy_prefix:
            yield decoders.Strip(" ", left=1)


def _parse_piece(message: bytes, unknown_surface: bytes) -> Piece:
    """Parse a piece message. The unknown piece uses its decoded form, `unknown_surface`, as text."""
    fields = dict(_iter_protobuf_fields(message))
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    kind = PieceType(fields.get(_KIND, PieceType.NORMAL))
    return Piece(
        (unknown_surface if kind == PieceType.UNKNOWN else fields[_TEXT]).decode(),
        score,
        kind,
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield a protobuf message's (field number, value) pairs: varints as ints, others as bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
            yield field_number, value
            continue
        size, offset = (
            _read_varint(message, offset)
            if wire_type == 2
            else ({1: 8, 5: 4}.get(wire_type), offset)
        )
        if size is None or offset + size > len(message):
            raise ValueError("the model file is damaged")
        yield field_number, message[offset : offset + size]
        offset += size


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, start + i + 1
    raise ValueError("the model file is damaged")
