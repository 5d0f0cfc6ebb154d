"""Encode text with a ``tokenizers`` file, using a word-level cache while matching the library's output exactly."""

import os
from collections.abc import Callable
from itertools import batched, product
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    get_value_lengths,
)
from tillhouse.llm.tasks import worker_state
from tillhouse.llm.words import WordCache, split_words

# Word endings, separators and word beginnings, combined to test whether a tokenizer uses context across boundaries.
_PROBE_PARTS = (
    ("of", "A.", "1", "é", "}", "中", "ΟΣ", "it'l"),
    (" ", "\n", "  ", "\n\n", " \n ", "\n\t", ".", ",", "...", ".\n"),
    ("the", "'s", "2", "(", "É", ""),
)
_WORDS_PER_CALL = 500


class IdColumns(NamedTuple):
    """Selects the token id output columns: ``ids`` (array) and ``id_bytes`` (packed little-endian 32-bit integers)."""

    as_array: bool = True
    as_bytes: bool = False

    def after(self, schema_ddl: str) -> str:
        """Append the selected columns to a DDL schema string."""
        return (
            schema_ddl
            + ", ids array<int>" * self.as_array
            + ", id_bytes binary" * self.as_bytes
        )

    def added_to(self, batch: pa.RecordBatch, ids: pa.Array) -> pa.RecordBatch:
        if self.as_array:
            batch = batch.append_column("ids", ids)
        if self.as_bytes:
            data = ids.flatten().to_numpy().astype("<i4", copy=False).view(np.uint8)
            batch = batch.append_column(
                "id_bytes",
                to_binary_array(data, 4 * sizes_to_offsets(get_value_lengths(ids))),
            )
        return batch


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file (a few MB regardless of corpus size), so executors need no access to its path."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def text_encoder(spark: SparkSession, path: str) -> Callable[[pa.Array], pa.Array]:
    """Return a function for tasks to encode texts as token id lists, without special tokens, truncation or padding."""
    tokenizer_json = broadcast_file(spark, path)
    return lambda texts: worker_state(TextEncoder, tokenizer_json.value).encode(texts)


class TextEncoder:
    """Splits texts at word boundaries and caches the library's encoding of each new word.

    Falls back to encoding whole texts if the tokenizer merges across word boundaries or marks the start of a text.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark allocates one core to the task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._by_library)
        added_token_probes = [
            f"a\n{token.content} b"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array([*map("".join, product(*_PROBE_PARTS)), *added_token_probes])
        self.cuts_words = self._by_word(probes).equals(self._by_library(probes))

    def encode(self, texts: pa.Array) -> pa.Array:
        return (
            self._by_word(texts)
            if self.cuts_words
            else self._by_library(texts.fill_null(""))
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        return self._cache.ids_of_texts(split_words(data, offsets, _word_ends(data)))

    def _by_library(self, texts: pa.Array) -> pa.Array:
        def encode_batch(batch: tuple[str, ...]) -> pa.Array:
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )

        strings = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        return pa.concat_arrays(
            [encode_batch(batch) for batch in batched(strings, _WORDS_PER_CALL)]
        )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Find word boundaries: the start of whitespace, a comma or full stop after a letter, or a line-initial letter."""
    spaces = np.flatnonzero((data[1:] == 0x20) | (data[1:] == 0x0A)) + 1
    previous_byte = data[spaces - 1]
    is_boundary = (previous_byte > 0x20) & (previous_byte < 0x7F)
    # In UTF-8, all non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    multibyte = np.flatnonzero(previous_byte >= 0x80)
    two_byte_lead = data[spaces[multibyte] - 2]
    three_byte_lead = data[spaces[multibyte] - 3]
    is_boundary[multibyte] = (
        (two_byte_lead >= 0xC3) | (three_byte_lead == 0xE0) | (three_byte_lead >= 0xE4)
    )
    spaces = spaces[is_boundary]

    punct = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    line_starts = spaces[(data[spaces] == 0x0A) & (spaces + 1 < len(data))] + 1
    return np.concatenate(
        [
            spaces,
            punct[_is_letter(data[punct - 1])],
            line_starts[_is_letter(data[line_starts])],
        ]
    )


def _is_letter(characters: np.ndarray) -> np.ndarray:
    return (characters | 0x20) - np.uint8(ord("a")) < 26
