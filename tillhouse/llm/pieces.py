"""SentencePiece encoding and decoding of DataFrames, without a shuffle."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    get_value_lengths,
)
from tillhouse.llm.corpus import valid_utf8_text
from tillhouse.llm.piece_model import CONTROL, PieceModel
from tillhouse.llm.tasks import with_computed_columns, worker_state
from tillhouse.llm.tokenizing import broadcast_file
from tillhouse.llm.viterbi import Segmenter
from tillhouse.llm.words import WordCache

_UNKNOWN_SYMBOL = " ⁇ "
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_INVALID_BYTE_PATTERN = re.compile(r"[\udc80-\udcff]")


def with_piece_ids(documents: DataFrame, model_path: str) -> DataFrame:
    """Add an ``ids`` column with the text's piece ids under a unigram or BPE model, without BOS or EOS tokens.

    Null and empty texts produce no ids. Out-of-vocabulary characters fall back to byte pieces if the model has them,
    otherwise to the unknown piece. Ties between unigram paths go to the path with the longest last piece.
    """
    proto = broadcast_file(documents.sparkSession, model_path)
    return with_computed_columns(
        documents,
        valid_utf8_text(),
        lambda texts: [worker_state(PieceEncoder, proto.value).encode(texts)],
        "ids array<int>",
    )


def with_decoded_text(df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from each row's ``ids``.

    A null list decodes to an empty string, a null or out-of-range id to the unknown piece, and an invalid UTF-8 byte
    to U+FFFD. The output is normalised text, so U+2581, the SentencePiece space symbol, becomes a space.
    """
    proto = broadcast_file(df.sparkSession, model_path)
    return with_computed_columns(
        df,
        col("ids"),
        lambda ids: [worker_state(PieceDecoder, proto.value).decode(ids)],
        "decoded string",
    )


def with_round_trip(documents: DataFrame, model_path: str) -> DataFrame:
    """Add both ``ids`` and their ``decoded`` text in one Python worker, to check which texts a model preserves."""
    proto = broadcast_file(documents.sparkSession, model_path)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        encoder, decoder = worker_state(_build_encoder_and_decoder, proto.value)
        ids = encoder.encode(texts)
        return [ids, decoder.decode(ids)]

    return with_computed_columns(
        documents,
        valid_utf8_text(),
        encode_and_decode,
        "ids array<int>, decoded string",
    )


class PieceEncoder:
    """Encodes texts to piece ids, running the Viterbi search only for words missing from the worker's cache."""

    def __init__(self, proto: bytes):
        self._model = PieceModel(proto)
        self._cache = WordCache(Segmenter(self._model).encode)

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._cache.ids_of_texts(self._model.pretokens(texts))


class PieceDecoder:
    """Decodes piece ids to text, gathering the bytes for a whole batch in one vectorised lookup."""

    def __init__(self, proto: bytes):
        self._model = model = PieceModel(proto)
        piece_bytes = [
            b"" if piece_type == CONTROL else piece.encode()
            for piece, piece_type in zip(model.pieces, model.kinds)
        ]
        first_piece_bytes = [
            piece.removeprefix(b" ") if model.adds_blank else piece
            for piece in piece_bytes
        ]
        piece_bytes[model.unknown_id] = first_piece_bytes[model.unknown_id] = (
            _UNKNOWN_SYMBOL.encode()
        )
        for byte, piece_id in enumerate(model.byte_ids):
            piece_bytes[piece_id] = first_piece_bytes[piece_id] = bytes([byte])
        # Lookup table layout: each piece's mid-text form, then each start-of-text form, then U+FFFD for invalid bytes.
        self._readings = pa.array(
            [*piece_bytes, *first_piece_bytes, _REPLACEMENT_CHAR.encode()],
            pa.large_binary(),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        vocab_size = len(self._model.pieces)
        row_offsets = sizes_to_offsets(get_value_lengths(id_lists))
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < vocab_size), ids, self._model.unknown_id
        ).astype(np.int64)
        is_control = (self._model.kinds == CONTROL)[ids]
        non_control_idx = np.append(np.flatnonzero(~is_control), len(ids))
        first_idx = non_control_idx[np.searchsorted(non_control_idx, row_offsets[:-1])]
        ids[first_idx[first_idx < row_offsets[1:]]] += vocab_size
        # A control piece decodes to no bytes, but a multi-byte character must not continue across it.
        after_control_idx = np.flatnonzero(is_control[:-1]) + 1
        ids[
            after_control_idx[
                np.isin(ids[after_control_idx], self._model.byte_ids[0x80:0xC0])
            ]
        ] = (2 * vocab_size)
        data, byte_offsets = flatten_bytes(self._readings.take(ids))
        texts = to_binary_array(data, byte_offsets[row_offsets])
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [_INVALID_BYTE_PATTERN.sub(_REPLACEMENT_CHAR, text) for text in escaped]
            )


def _build_encoder_and_decoder(proto: bytes) -> tuple[PieceEncoder, PieceDecoder]:
    return PieceEncoder(proto), PieceDecoder(proto)
