"""Reading a SentencePiece model file and rebuilding it from parts of the tokenizers library."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from typing import Any, NamedTuple

from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

# The character that represents a space inside pieces.
SPACE_MARKER = "▁"

_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    """Piece types, with the enum values used in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The SentencePiece model fields that control encoding and decoding.

    Attributes:
        end_id, pad_id: Ids of the EOS and padding control pieces, or None if not defined.
    """

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    adds_prefix: bool
    trims_spaces: bool
    end_id: int | None
    pad_id: int | None

    @classmethod
    def parse(cls, proto: bytes) -> PieceModel:
        """Parse a serialised ``ModelProto``. Field numbers and defaults follow its public schema."""
        model = _ProtobufMessage(proto)
        trainer = model.child(2)
        normalizer = model.child(3)
        pieces = [
            Piece(
                text=piece.value(1, b"").decode(),
                score=struct.unpack("<f", piece.value(2, bytes(4)))[0],
                kind=PieceType(piece.value(3, PieceType.NORMAL)),
            )
            for piece in model.children(1)
        ]
        model_type = trainer.value(3, _UNIGRAM)
        whitespace_as_suffix = trainer.value(24, False)
        escape_whitespaces = normalizer.value(5, True)
        denormalizer_map = model.child(5).value(2, b"")
        if not any(piece.kind is PieceType.UNKNOWN for piece in pieces):
            raise ValueError("not a SentencePiece model: it has no unknown piece")
        if (
            model_type > _BPE
            or whitespace_as_suffix
            or denormalizer_map
            or not escape_whitespaces
        ):
            raise ValueError(
                "only unigram and BPE models that mark word starts are supported"
            )
        control_ids = {
            p.text.encode(): i
            for i, p in enumerate(pieces)
            if p.kind is PieceType.CONTROL
        }
        return cls(
            pieces,
            is_unigram=model_type == _UNIGRAM,
            byte_fallback=bool(trainer.value(35, False)),
            unknown_surface=trainer.value(44, " ⁇ ".encode()),
            character_map=normalizer.value(2, b""),
            adds_prefix=bool(normalizer.value(3, True)),
            trims_spaces=bool(normalizer.value(4, True)),
            end_id=control_ids.get(trainer.value(47, b"</s>")),
            pad_id=control_ids.get(trainer.value(48, b"<pad>")),
        )

    @property
    def unknown_id(self) -> int:
        """The token id for out-of-vocabulary text."""
        return next(
            i for i, piece in enumerate(self.pieces) if piece.kind is PieceType.UNKNOWN
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for chunks of normalised text. It does not add a prefix space."""
        tokens = [
            _rebuilt_piece_name(piece, piece_id)
            for piece_id, piece in enumerate(self.pieces)
        ]
        tokenizer = Tokenizer(
            self._unigram(tokens) if self.is_unigram else self._bpe(tokens)
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, "never", split=False
        )
        pieces = zip(tokens, self.pieces, strict=True)
        user_defined = [
            token for token, piece in pieces if piece.kind is PieceType.USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(token, normalized=False) for token in user_defined]
        )
        return tokenizer

    def surface(self, piece: Piece) -> bytes:
        """Return the bytes that a piece decodes to."""
        match piece.kind:
            case PieceType.BYTE:
                return bytes.fromhex(piece.text[3:5])
            case PieceType.UNKNOWN:
                return self.unknown_surface
            case PieceType.CONTROL:
                return b""
        return piece.text.replace(SPACE_MARKER, " ").encode()

    def _unigram(self, tokens: list[str]) -> models.Model:
        # Low enough that text containing a byte piece's literal name is never encoded as that piece.
        penalty = 8 * min(piece.score for piece in self.pieces) - 100
        scores = [
            piece.score if piece.kind is PieceType.NORMAL else penalty
            for piece in self.pieces
        ]
        vocabulary = list(zip(tokens, scores, strict=True))
        return models.Unigram(vocabulary, self.unknown_id, self.byte_fallback)

    def _bpe(self, tokens: list[str]) -> models.Model:
        """Build a BPE model that merges any two pieces forming a third, ranked by that piece's score.

        SentencePiece breaks score ties, such as in runs of spaces, from left to right. Preferring
        the longer left piece reproduces that.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind is PieceType.NORMAL
        }
        merges = [
            (text[:split_idx], text[split_idx:])
            for text in scores
            for split_idx in range(1, len(text))
            if text[:split_idx] in scores and text[split_idx:] in scores
        ]
        merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
        return models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            merges,
            unk_token=tokens[self.unknown_id],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            cache_capacity=0,
        )


def _rebuilt_piece_name(piece: Piece, piece_id: int) -> str:
    """Return a piece's name in the rebuilt vocabulary. Names with spaces never match space-escaped text."""
    if piece.kind in (PieceType.NORMAL, PieceType.BYTE):
        return piece.text
    return (
        piece.text.replace(SPACE_MARKER, " ")
        if piece.kind is PieceType.USER_DEFINED
        else f"<id {piece_id}>"
    )


class _ProtobufMessage:
    """A parsed protobuf message whose values are accessed by field number."""

    def __init__(self, data: bytes) -> None:
        self._fields: dict[int, list[Any]] = defaultdict(list)
        stream = BytesIO(data)
        while stream.tell() < len(data):
            field_number, wire_type = divmod(_read_varint(stream), 8)
            self._fields[field_number].append(_read_field(stream, wire_type))

    def value(self, field_number: int, default: Any) -> Any:
        return self._fields[field_number][-1] if self._fields[field_number] else default

    def child(self, field_number: int) -> _ProtobufMessage:
        return _ProtobufMessage(b"".join(self._fields[field_number]))

    def children(self, field_number: int) -> list[_ProtobufMessage]:
        return [_ProtobufMessage(data) for data in self._fields[field_number]]


def _read_field(stream: BytesIO, wire_type: int) -> int | bytes:
    match wire_type:
        case 0:
            return _read_varint(stream)
        case 1:
            return _read_exact(stream, 8)
        case 2:
            return _read_exact(stream, _read_varint(stream))
        case 5:
            return _read_exact(stream, 4)
    raise ValueError(f"not a SentencePiece model: wire type {wire_type}")


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while (byte := _read_exact(stream, 1)[0]) >= 128:
        value |= (byte - 128) << shift
        shift += 7
    return value | byte << shift


def _read_exact(stream: BytesIO, size: int) -> bytes:
    if len(data := stream.read(size)) < size:
        raise ValueError("not a SentencePiece model: it ends inside a field")
    return data
