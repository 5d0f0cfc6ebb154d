"""Suffix sorting by mergesort, using prefix hashes for logarithmic-time comparisons.

The polynomial hash of any substring can be derived from two prefix hashes, so a binary search finds the longest common
prefix (LCP) of two suffixes, and the next byte determines their order. Hashes can collide, so the result is verified
against the raw bytes. In the rare case that verification fails, the sort is retried with a different base.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import sizes_to_offsets, mark_run_starts, get_element_indices

# A prime small enough for the product of two residues to fit in 64 bits.
MODULUS = (1 << 31) - 1
_VERIFY_BATCH_BYTES = 1 << 20


class _HashCollisionError(Exception):
    """Raised when a hash collision between substrings corrupts the sort order."""


class HashedText:
    """Vectorised comparison of suffixes of ``data`` on their first ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int, base: int, modulus: int = MODULUS):
        powers = np.ones(1, np.int64)
        while len(powers) < len(data):
            powers = np.concatenate(
                [powers, powers * pow(base, len(powers), modulus) % modulus]
            )
        self._data = data
        self._depth = depth
        self._modulus = modulus
        self._powers = powers
        self._prefixes = (
            sizes_to_offsets(data * powers[: len(data)] % modulus) % modulus
        )

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the hash-based LCP length for each pair of suffix positions, capped at ``depth``."""
        # A substring's hash is scaled by base ** position, so cross-multiply to make two hashes comparable.
        left_scale = self._powers[right]
        right_scale = self._powers[left]

        def hash_difference(length: np.ndarray | int) -> np.ndarray:
            difference = (
                self._prefixes[left + length] * left_scale
                - self._prefixes[right + length] * right_scale
            )
            return difference - difference // self._modulus * self._modulus

        baseline = hash_difference(0)
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(self._depth.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), self._depth)
            lcp = np.where(hash_difference(candidate) == baseline, candidate, lcp)
        return lcp

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return True where the left suffix is less than or equal to the right suffix."""
        offset = np.minimum(self.common_extension(left, right), self._depth - 1)
        return self._data[left + offset] <= self._data[right + offset]


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    modulus: int = MODULUS,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes, within each run of equal ``buckets``.

    Return the suffix array and a mask of the entries that share their first ``depth`` bytes with an adjacent entry.
    """
    if not len(starts):
        return starts, np.zeros(0, bool)
    _, rank = get_element_indices(
        np.diff(np.flatnonzero(mark_run_starts(buckets)), append=len(buckets))
    )
    rng = np.random.default_rng(0)
    while True:
        text = HashedText(data, depth, int(rng.integers(2, modulus)), modulus)
        try:
            suffixes = _mergesort(text, starts, rank)
            return suffixes, _verify_and_flag_duplicates(data, suffixes, rank, depth)
        except _HashCollisionError:
            continue


def _mergesort(text: HashedText, suffixes: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Run a bottom-up mergesort, vectorised per level. ``rank`` is each entry's index within its bucket."""
    for level in range(int(rank.max()).bit_length()):
        width = 1 << level
        in_right_run = (rank & width) > 0
        indices = np.flatnonzero(in_right_run)
        right_suffixes = suffixes[indices]
        left_starts = indices - (rank[indices] & (2 * width - 1))
        # Binary search for the number of left-run suffixes that precede each right-run suffix.
        n_preceding = np.zeros(len(indices), np.int64)
        for stride in [*(1 << bit for bit in reversed(range(level))), 1]:
            n_preceding += stride * text.in_order(
                suffixes[left_starts + n_preceding + stride - 1], right_suffixes
            )
        targets = indices - width + n_preceding
        if (np.diff(targets) <= 0).any():
            raise _HashCollisionError
        merged = np.full(len(suffixes), -1)
        merged[targets] = right_suffixes
        merged[merged < 0] = suffixes[~in_right_run]
        suffixes = merged
    return suffixes


def _verify_and_flag_duplicates(
    data: np.ndarray, suffixes: np.ndarray, rank: np.ndarray, depth: int
) -> np.ndarray:
    """Verify the order of adjacent suffixes byte by byte, and flag duplicates, which a correct sort makes adjacent."""
    prefixes = sliding_window_view(data, depth)
    is_duplicate = np.zeros(len(suffixes), bool)
    successors = np.flatnonzero(rank)
    for indices in np.array_split(
        successors, len(successors) * depth // _VERIFY_BATCH_BYTES + 1
    ):
        previous = suffixes[indices - 1]
        current = suffixes[indices]
        first_mismatch = (prefixes[previous] != prefixes[current]).argmax(axis=1)
        previous_byte = data[previous + first_mismatch]
        current_byte = data[current + first_mismatch]
        if (previous_byte > current_byte).any():
            raise _HashCollisionError
        duplicates = indices[previous_byte == current_byte]
        is_duplicate[duplicates] = is_duplicate[duplicates - 1] = True
    return is_duplicate
