"""Parse SentencePiece model files and split texts into pre-tokens at boundaries that no piece can span."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import flatten_bytes
from tillhouse.llm.words import Words, split_words

# Field numbers and enum values from the public sentencepiece_model.proto.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _ADD_DUMMY_PREFIX = 3, 3, 3
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Appending this normalizer_spec to a model disables its character map, dummy prefix and extra whitespace removal.
_IDENTITY_NORMALISER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_SPACE_SYMBOL = "▁"


class PieceModel:
    """A parsed SentencePiece model: its ``pieces`` (with plain spaces), ``kinds`` and ``scores``, indexed by id."""

    def __init__(self, proto: bytes):
        self._library = SentencePieceProcessor(model_proto=proto)
        self._verbatim = SentencePieceProcessor(
            model_proto=proto + _IDENTITY_NORMALISER_SPEC
        )
        ids = list(range(self._library.get_piece_size()))
        self.pieces = [
            piece.replace(_SPACE_SYMBOL, " ")
            for piece in self._library.id_to_piece(ids)
        ]
        self.scores = np.array(self._library.get_score(ids))
        self.unknown_id = self._library.unk_id()

        fields = list(_parse_protobuf_fields(proto))
        entries = (
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        )
        self.kinds = np.array([entry.get(_PIECE_TYPE, NORMAL) for entry in entries])
        specs = dict(fields)
        self.algorithm = dict(
            _parse_protobuf_fields(specs.get(_TRAINER_SPEC, b""))
        ).get(_MODEL_TYPE, UNIGRAM)
        self.adds_blank = bool(
            dict(_parse_protobuf_fields(specs.get(_NORMALIZER_SPEC, b""))).get(
                _ADD_DUMMY_PREFIX, True
            )
        )
        # Byte pieces are named <0x00> to <0xFF>, so sorting by name sorts them by value.
        self.byte_ids = np.array(
            sorted(np.flatnonzero(self.kinds == BYTE), key=self.pieces.__getitem__),
            np.int32,
        )
        self._separable = self._separable_bytes()

    def pretokens(self, texts: pa.Array) -> Words:
        """Normalise the texts and split them between any two bytes that are never adjacent within a piece."""
        normalised = [
            self._library.normalize(text).replace(_SPACE_SYMBOL, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = flatten_bytes(pa.array(normalised, pa.large_string()))
        separable = self._separable.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        return split_words(data, offsets, np.flatnonzero(separable) + 1)

    def encode_by_library(self, pretokens: pa.Array) -> pa.Array:
        """Encode each pre-token to a list of ids with the SentencePiece library, without normalising it again."""
        return pa.array(
            self._verbatim.encode(pretokens.to_pylist(), num_threads=1),
            pa.list_(pa.int32()),
        )

    def _separable_bytes(self) -> np.ndarray:
        # Without byte fallback, adjacent unknown characters merge into one piece, so one side of a split must be known.
        in_vocab = np.full(256, len(self.byte_ids) > 0)
        in_vocab[[ord(piece) for piece in self.pieces if len(piece.encode()) == 1]] = (
            True
        )
        separable = in_vocab[:, None] | in_vocab
        separable[:, 0x80:0xC0] = False
        is_text_piece = np.isin(self.kinds, (NORMAL, USER_DEFINED, UNUSED))
        data, offsets = flatten_bytes(pa.array(self.pieces).filter(is_text_piece))
        interior_idx = np.setdiff1d(np.arange(len(data)), offsets)
        separable[data[interior_idx - 1], data[interior_idx]] = False
        return separable


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte = message[offset]
            value, shift, offset = value | (byte & 0x7F) << shift, shift + 7, offset + 1
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size
