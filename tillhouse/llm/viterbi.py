"""Viterbi segmentation of words into SentencePiece pieces, vectorised over words of equal length.

For a unigram model, a path's score is the sum of its pieces' log probabilities. BPE scores only rank merges, so
maximising their sum would not reproduce BPE. However, a segmentation matches BPE if and only if every pair of adjacent
pieces, re-encoded in isolation, yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). A BPE transition therefore scores 0 if the piece can follow the previous one, and negative infinity otherwise.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import (
    sizes_to_offsets,
    mark_run_starts,
    flatten_bytes,
    to_list_array,
    lookup_sorted,
)
from tillhouse.llm.piece_model import (
    BPE,
    NORMAL,
    UNIGRAM,
    UNUSED,
    USER_DEFINED,
    PieceModel,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NO_PIECE = -1
# Subtracted from a unigram model's minimum score to score an unknown character.
_UNKNOWN_PENALTY = 10
_BATCH_CHARACTERS = 1 << 16
_PAIR_CACHE_BITS = 20


class _MergeOrder:
    """Determines which pieces can be adjacent in a BPE segmentation."""

    def __init__(self, model: PieceModel, ids: dict[str, int]):
        self._size = len(model.pieces)
        scores = {
            piece: float(model.scores[piece_id]) for piece, piece_id in ids.items()
        }
        # For each piece and merge step, starting from characters: the next merge's score and the first and last symbol.
        shape = (self._size, max(map(len, ids)))
        self._next_score = np.full(shape, -np.inf)
        self._head, self._tail = np.full((2, *shape), model.unknown_id)
        self.reachable = {}
        for piece, piece_id in ids.items():
            symbols = list(piece)
            for step in range(len(piece)):
                self._head[piece_id, step], self._tail[piece_id, step] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                merge_scores = [
                    scores.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                    break
                self._next_score[piece_id, step], pos = best_score, merge_scores.index(
                    best_score
                )
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            if len(symbols) == 1:
                self.reachable[piece] = piece_id

        splits = ((piece[:i], piece[i:]) for piece in ids for i in range(1, len(piece)))
        pair_scores = {
            ids[a] * self._size + ids[b]: scores[a + b]
            for a, b in splits
            if a in ids and b in ids
        }
        self._join_keys = np.array(sorted(pair_scores), np.int64)
        self._join_scores = np.array(
            [*map(pair_scores.get, sorted(pair_scores)), -np.inf]
        )
        self._remembered = np.full(1 << _PAIR_CACHE_BITS, -1)

    def gains(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return transition scores: 0 where a piece can follow the previous one, otherwise negative infinity."""
        is_valid = pieces != _NO_PIECE
        pairs = previous[is_valid] * self._size + pieces[is_valid]
        slots = (
            pairs.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - _PAIR_CACHE_BITS)
        ).view(np.int64)
        # Each cache entry packs the pair key with a validity flag in the lowest bit.
        entries = self._remembered[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            self._remembered[slots[misses]] = entries[misses] = pairs[
                misses
            ] << 1 | self._stay_apart(pairs[misses])
        is_valid[is_valid] = entries & 1
        return np.where(is_valid, 0.0, -np.inf)

    def _stay_apart(self, pairs: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges, highest score then leftmost first. Return True where none crosses the boundary."""
        left, right = np.divmod(pairs, self._size)
        is_valid = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        left_step = np.zeros_like(left)
        right_step = np.zeros_like(right)
        while len(pending):
            left_score = self._next_score[left, left_step]
            right_score = self._next_score[right, right_step]
            boundary_pair = (
                self._tail[left, left_step] * self._size + self._head[right, right_step]
            )
            boundary_score = self._join_scores[
                lookup_sorted(self._join_keys, boundary_pair)
            ]
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_valid[pending[is_merged]] = False
            is_active = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            state = (
                pending,
                left,
                right,
                left_step + (left_score >= right_score),
                right_step + (left_score < right_score),
            )
            pending, left, right, left_step, right_step = (
                column[is_active] for column in state
            )
        return is_valid


class Segmenter:
    """Encodes normalised words into the same token ids as the SentencePiece library."""

    def __init__(self, model: PieceModel):
        if (
            model.algorithm not in (UNIGRAM, BPE)
            or np.isin(model.kinds, (USER_DEFINED, UNUSED)).any()
        ):
            raise ValueError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )
        self._model = model
        ids = {
            model.pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(model.kinds == NORMAL).tolist()
        }
        if model.algorithm == BPE:
            merge_order = _MergeOrder(model, ids)
            ids, self._gains = merge_order.reachable, merge_order.gains
        else:
            scores = np.append(model.scores, -np.inf)
            scores[model.unknown_id] = (
                model.scores[model.kinds == NORMAL].min() - _UNKNOWN_PENALTY
            )
            self._gains = lambda _, pieces: scores[pieces]

        self._longest = max(map(len, ids))
        self._lengths = np.where(
            model.kinds == NORMAL, [len(piece) for piece in model.pieces], 1
        )
        piece_ids = np.array(list(ids.values()))
        code_points = _code_points(
            "".join(piece.ljust(self._longest) for piece in ids)
        ).reshape(len(ids), -1)
        keys = np.zeros(len(ids), np.uint64)
        for pos in range(self._longest):
            keys = np.where(
                pos < self._lengths[piece_ids],
                _extend_hashes(keys, code_points[:, pos]),
                keys,
            )
        key_order = np.argsort(keys)
        self._keys = keys[key_order]
        self._ids = piece_ids[key_order]
        self._spellings = code_points[key_order]
        within_piece = np.arange(1, self._longest) < self._lengths[piece_ids, None]
        self._inner_pairs = np.unique(_character_pairs(code_points)[within_piece])

    def encode(self, words: pa.Array) -> pa.Array:
        """Return a list of token ids for each word. Words must be non-empty."""
        data, offsets = flatten_bytes(words)
        code_points = _code_points(data.tobytes().decode())
        is_lead_byte = (data & 0xC0) != 0x80
        char_index = np.cumsum(is_lead_byte) - 1
        is_word_start = np.zeros(len(code_points), bool)
        is_word_start[char_index[offsets[:-1]]] = True

        pieces_by_end = self._pieces_by_end(code_points, is_word_start)
        is_unknown = pieces_by_end == self._model.unknown_id
        # Without byte fallback, consecutive unknown characters collapse into a single unknown piece.
        pieces_by_end[is_unknown & ~mark_run_starts(is_unknown) & ~is_word_start] = (
            _NO_PIECE
        )
        ids = np.where(is_lead_byte, pieces_by_end[char_index], _NO_PIECE)
        if len(self._model.byte_ids):
            ids = np.where(is_unknown[char_index], self._model.byte_ids[data], ids)
        return to_list_array(
            ids[ids != _NO_PIECE].astype(np.int32),
            sizes_to_offsets(ids != _NO_PIECE)[offsets],
        )

    def _pieces_by_end(
        self, code_points: np.ndarray, is_word_start: np.ndarray
    ) -> np.ndarray:
        """Return the id of the best-path piece ending at each character, or ``_NO_PIECE`` if there is none."""
        # Keep spans short by also splitting between characters that are not adjacent in any piece.
        is_span_start = is_word_start.copy()
        is_span_start[1:] |= (
            lookup_sorted(self._inner_pairs, _character_pairs(code_points)) < 0
        )
        starts = np.flatnonzero(is_span_start)
        lengths = np.diff(starts, append=len(code_points))
        pieces_by_end = np.full(len(code_points), _NO_PIECE)
        for length in np.unique(lengths).tolist():
            group_starts = starts[lengths == length]
            batch_size = max(1, _BATCH_CHARACTERS // length)
            for offset in range(0, len(group_starts), batch_size):
                batch_starts = group_starts[offset : offset + batch_size]
                backpointers = self._backpointers(
                    sliding_window_view(code_points, length)[batch_starts]
                )
                word = np.arange(len(batch_starts))
                end = np.full(len(batch_starts), length)
                while len(word):
                    pieces_by_end[batch_starts[word] + end - 1] = piece = backpointers[
                        end, word
                    ]
                    end = end - self._lengths[piece]
                    word, end = word[end > 0], end[end > 0]
        return pieces_by_end

    def _backpointers(self, words: np.ndarray) -> np.ndarray:
        """Return the last piece of each best path, indexed by prefix length and word. Words must have equal length."""
        n_words, length = words.shape
        lattice = self._lattice(words)
        word_indices = np.arange(n_words)
        best_scores = np.zeros((length + 1, n_words))
        backpointers = np.full((length + 1, n_words), self._model.unknown_id)
        for end in range(1, length + 1):
            pieces = lattice[end - 1, -end:]
            starts = slice(end - len(pieces), end)
            path_scores = best_scores[starts] + self._gains(
                backpointers[starts], pieces
            )
            best = path_scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                path_scores[best, word_indices],
                pieces[best, word_indices],
            )
        return backpointers

    def _lattice(self, words: np.ndarray) -> np.ndarray:
        """Build the lattice of matching piece ids, indexed by end position, piece length (descending) and word."""
        n_words, length = words.shape
        max_piece_length = min(length, self._longest)
        lattice = np.full((length, max_piece_length, n_words), _NO_PIECE, np.int32)
        lattice[:, -1] = self._model.unknown_id
        hashes = np.zeros((n_words, length + 1), np.uint64)
        for size in range(1, max_piece_length + 1):
            hashes = _extend_hashes(hashes[:, :-1], words[:, size - 1 :])
            entries = lookup_sorted(self._keys, hashes)
            word, start = np.nonzero(entries >= 0)
            entry = entries[word, start]
            is_match = (
                sliding_window_view(words, size, axis=1)[word, start]
                == self._spellings[entry, :size]
            ).all(axis=1)
            lattice[start[is_match] + size - 1, -size, word[is_match]] = self._ids[
                entry[is_match]
            ]
        return lattice


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Extend each string hash by one code point."""
    return (hashes + code_points + np.uint64(1)) * _HASH_MULTIPLIER


def _character_pairs(code_points: np.ndarray) -> np.ndarray:
    return code_points[..., :-1].astype(np.int64) << 32 | code_points[..., 1:]
