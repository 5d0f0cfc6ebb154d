"""Word-level text encoding, with a cache to avoid re-encoding repeated words."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
    get_value_lengths,
    slice_by_size,
)

# A key stores the full word plus a length byte, so hash collisions cannot cause false hits.
KEY_BYTES = 19
_KEY_MASKS = (
    np.tri(KEY_BYTES + 2, 24, -1, np.uint8)
    * (np.arange(24) < KEY_BYTES)
    * np.uint8(255)
).view("<u8")
_LENGTH_SHIFT = np.uint64(24)
_VALUE_SHIFT = np.uint64(32)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PROBE_BATCH_SIZE = 1 << 15

# A full cache uses 100 MB for the hash table and 50 MB for the token ids.
_MAX_CACHED_WORDS = 1 << 21
_IDS_PER_CACHED_WORD = 6
_COUNT_BITS = 7
_ENCODE_BATCH_SIZE = 4 << 20


class Words(NamedTuple):
    """A flat array of the words in a batch of texts. Text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    values: pa.Array
    bounds: np.ndarray


def split_words(
    data: np.ndarray, text_offsets: np.ndarray, split_offsets: np.ndarray
) -> Words:
    """Split flattened texts before the given byte offsets, without dropping or copying any bytes."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_offsets] = is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return Words(
        to_binary_array(data, word_offsets), np.searchsorted(word_offsets, text_offsets)
    )


class WordTable:
    """An open-addressing hash table that maps words to positive 32-bit integers.

    Holds up to ``capacity`` words of 1 to ``KEY_BYTES`` bytes. Each slot is three 64-bit integers that store the key,
    with the value packed into the upper half of the last one.
    """

    def __init__(self, capacity: int):
        self._bits = max(1, (2 * capacity - 1).bit_length())
        self._slots = np.zeros((1 << self._bits, 3), np.uint64)

    def get(self, words: pa.Array) -> np.ndarray:
        """Return the value for each word, or 0 if it is not in the table."""
        values = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _PROBE_BATCH_SIZE):
            keys, slots = self._keys(words[start : start + _PROBE_BATCH_SIZE])
            pending = np.arange(start, start + len(slots))
            while len(pending):
                stored = self._slots.take(slots, axis=0)
                low, middle, high = (stored ^ keys).T
                hit = (low | middle | high << _VALUE_SHIFT) == 0
                values[pending] = (high >> _VALUE_SHIFT) * hit
                collided = np.flatnonzero(~hit & (stored[:, 2] != 0))
                pending = pending[collided]
                keys = keys.take(collided, axis=0)
                slots = (slots[collided] + 1) % len(self._slots)
        return values

    def put(self, words: pa.Array, values: np.ndarray) -> None:
        """Insert words with their values. The words must be distinct and not already in the table."""
        entries, slots = self._keys(words)
        entries[:, 2] |= values.astype(np.uint64) << _VALUE_SHIFT
        while len(slots):
            candidates = np.flatnonzero(self._slots[slots, 2] == 0)
            inserted = candidates[np.unique(slots[candidates], return_index=True)[1]]
            self._slots[slots[inserted]] = entries[inserted]
            entries = np.delete(entries, inserted, axis=0)
            slots = (np.delete(slots, inserted) + 1) % len(self._slots)

    def _keys(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's key and initial slot. Words over ``KEY_BYTES`` get a length that matches no stored key."""
        data, offsets = flatten_bytes(words)
        padded = np.concatenate([data, np.zeros(24, np.uint8)])
        lengths = np.minimum(np.diff(offsets), KEY_BYTES + 1)
        keys = (
            np.ndarray(len(data) + 1, "V24", padded, strides=(1,))[offsets[:-1]]
            .view("<u8")
            .reshape(-1, 3)
        )
        keys &= _KEY_MASKS.take(lengths, axis=0)
        keys[:, 2] |= lengths.view(np.uint64) << _LENGTH_SHIFT
        hashes = keys[:, 0] * _HASH_MULTIPLIER
        hashes = (
            (hashes ^ hashes >> _VALUE_SHIFT ^ keys[:, 1]) * _HASH_MULTIPLIER
            + keys[:, 2]
        ) * _HASH_MULTIPLIER
        return keys, (hashes >> np.uint64(64 - self._bits)).view(np.int64)


class WordCache:
    """Caches the token ids that ``encode`` returns for each word. The cache is cleared when it is full."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], capacity: int = _MAX_CACHED_WORDS
    ):
        self._encode, self._capacity = encode, capacity
        self._forget()

    def ids_of_texts(self, words: Words) -> pa.Array:
        """Return a list of token ids for each text."""
        starts, counts = self._looked_up(words.values)
        offsets = sizes_to_offsets(counts)
        return to_list_array(
            self._ids[
                np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
            ],
            offsets[words.bounds],
        )

    def counts(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each word."""
        return self._looked_up(words)[1]

    def _forget(self) -> None:
        self._table, self._room = WordTable(self._capacity), self._capacity
        # Reserve index 0 so that no table entry is 0, which signals a cache miss.
        self._ids, self._used = (
            np.zeros(self._capacity * _IDS_PER_CACHED_WORD, np.int32),
            1,
        )

    def _looked_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start offset in the id buffer and its token count, encoding any cache misses."""
        if not self._room or self._used > self._capacity * _IDS_PER_CACHED_WORD:
            self._forget()
        entries = self._table.get(words)
        starts = entries >> _COUNT_BITS
        counts = entries & ((1 << _COUNT_BITS) - 1)
        if len(misses := np.flatnonzero(entries == 0)):
            dict_encoded = words.take(misses).dictionary_encode()
            indices = dict_encoded.indices.to_numpy()
            starts[misses], counts[misses] = (
                column[indices] for column in self._learned(dict_encoded.dictionary)
            )
        return starts, counts

    def _learned(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = pa.concat_arrays(
            [
                self._encode(words[batch])
                for batch in slice_by_size(get_value_lengths(words), _ENCODE_BATCH_SIZE)
            ]
        )
        counts = get_value_lengths(encoded)
        offsets = self._used + sizes_to_offsets(counts)
        if offsets[-1] > len(self._ids):
            self._ids = np.pad(self._ids, (0, offsets[-1] - len(self._ids)))
        self._ids[self._used : offsets[-1]], self._used = (
            encoded.flatten().to_numpy(),
            offsets[-1],
        )

        entries = offsets[:-1] << _COUNT_BITS | counts
        is_cacheable = (
            (get_value_lengths(words) <= KEY_BYTES)
            & (counts < 1 << _COUNT_BITS)
            & (entries < 1 << 32)
        )
        insert_indices = np.flatnonzero(is_cacheable)[: self._room]
        self._table.put(words.take(insert_indices), entries[insert_indices])
        self._room -= len(insert_indices)
        return offsets[:-1], counts
