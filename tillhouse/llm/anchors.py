"""Content-defined anchors (minimizers) that route identical strings to the same task regardless of position.

A window is a fixed-width substring starting at any byte offset. Its anchor is the k-gram within it that has the minimum
hash, with ties going to the leftmost. Identical windows therefore have the same anchor at the same relative offset, and
adjacent windows usually share an anchor. See Schleimer et al., "Winnowing" (2003).
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import mark_run_starts

_HASH_BASE = 0x9E3779B97F4A7C15
# Number of windows hashed per block, chosen so the working arrays fit in the CPU cache.
_BLOCK_SIZE = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. Positions are offsets into the flat byte array."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor_at: np.ndarray
    anchor: np.ndarray


def find_anchor_runs(data: np.ndarray, offsets: np.ndarray, width: int) -> AnchorRuns:
    """Group ``width``-byte windows into runs by anchor, excluding windows that cross a text boundary."""
    num_windows = len(data) - width + 1
    if num_windows <= 0:
        return AnchorRuns(*[np.zeros(0, np.int64)] * 5)
    blocks = [
        _find_anchor_changes(data, block_start, width)
        for block_start in range(0, num_windows, _BLOCK_SIZE)
    ]
    run_starts, anchor_offsets, anchor_hashes = map(np.concatenate, zip(*blocks))
    is_new_run = mark_run_starts(anchor_offsets)
    run_starts = run_starts[is_new_run]
    anchor_offsets = anchor_offsets[is_new_run]
    anchor_hashes = anchor_hashes[is_new_run]

    row = np.searchsorted(offsets, anchor_offsets, "right") - 1
    start = np.maximum(run_starts, offsets[row])
    stop = np.minimum(
        np.append(run_starts[1:], num_windows) + width - 1, offsets[row + 1]
    )
    is_valid = stop - start >= width
    return AnchorRuns(
        row[is_valid],
        start[is_valid],
        stop[is_valid],
        anchor_offsets[is_valid],
        anchor_hashes[is_valid],
    )


def _find_anchor_changes(
    data: np.ndarray, block_start: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets in one block where the anchor changes, with each new anchor's offset and hash."""
    # Shorter anchors would often repeat by chance, and longer ones would be shared by fewer windows.
    anchor_length = max(1, width // 5)
    block = data[block_start : block_start + _BLOCK_SIZE + width - 1]
    powers, inverse_powers, positions = _tables(_BLOCK_SIZE + width)
    prefix_hashes = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(block * powers[1 : len(block) + 1], out=prefix_hashes[1:])
    hashes = prefix_hashes[anchor_length:] - prefix_hashes[:-anchor_length]
    hashes *= inverse_powers[: len(hashes)]

    # Pack the position into the low bits so the sliding minimum also yields the anchor's offset.
    position_mask = np.uint64((1 << len(positions).bit_length()) - 1)
    window_mins = hashes & ~position_mask | positions[: len(hashes)]
    span = 1
    kgrams_per_window = width - anchor_length + 1
    while span < kgrams_per_window:
        shift = min(span, kgrams_per_window - span)
        window_mins = np.minimum(window_mins[:-shift], window_mins[shift:])
        span += shift
    run_starts = np.flatnonzero(mark_run_starts(window_mins))
    anchor_offsets = (window_mins[run_starts] & position_mask).astype(np.int64)
    return (
        run_starts + block_start,
        anchor_offsets + block_start,
        hashes[anchor_offsets].view(np.int64),
    )


@lru_cache(maxsize=1)
def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return powers of the hash base, powers of its inverse modulo 2**64, and position indices."""
    powers, inverse_powers = (
        np.cumprod(np.full(size, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    return powers, inverse_powers, np.arange(size, dtype=np.uint64)
