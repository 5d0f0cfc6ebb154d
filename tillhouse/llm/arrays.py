"""Conversions between Arrow columns and flat NumPy arrays within a task.

Variable-length values are stored as a flat array plus ``offsets``: value ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time, capped because working arrays are roughly a dozen times larger.
SLICE_SIZE = 2 << 20
_ROW_OVERHEAD = 64


def slice_by_size(sizes: np.ndarray, target_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds ``target_size`` by at most one row."""
    padded_sizes = sizes.astype(np.int64) + _ROW_OVERHEAD
    starts = np.flatnonzero(
        mark_run_starts((np.cumsum(padded_sizes) - padded_sizes) // target_size)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def get_value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    return (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``SLICE_SIZE`` bytes of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(get_value_lengths(batch["text"]))
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until each reaches ``target_bytes``, yielding any remainder as a final batch."""
    buffered: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            combined = pa.concat_batches(buffered)
            buffered = []
            buffered_bytes = 0
            yield combined
    if buffered:
        yield pa.concat_batches(buffered)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array, and its offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive values with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_element_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the value sizes, return each flattened element's parent index and its position within that parent."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(sizes)[parent_indices],
    )


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def lookup_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(values.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)
