"""Merge adjacent symbols in score order, as defined by a BPE vocabulary.

Each symbol sequence has a priority queue of the adjacent pairs that form a vocabulary piece. The
highest-scoring pair is merged, the leftmost on a tie, and the two new adjacent pairs are enqueued.
This repeats until the queue is empty.
"""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np

from vitalframe.llm.perfect_hash import PerfectHash
from vitalframe.llm.words import sizes_to_offsets, ragged_range

# Sequences shorter than one of these widths are padded to it and merged in a vectorized batch.
# Longer ones use a heap.
_WIDTHS = (8, 12, 16, 32, 64, 256)


class MergeQueue:
    """Applies the BPE merges of ``pieces``, a text-to-id mapping, ordered by per-id ``scores``."""

    def __init__(self, pieces: Mapping[str, int], scores: Sequence[float]) -> None:
        self._nothing = len(scores)
        merges = {
            self._key(pieces[text[:split]], pieces[text[split:]]): piece_id
            for text, piece_id in pieces.items()
            for split in range(1, len(text))
            if text[:split] in pieces and text[split:] in pieces
        }
        self._pairs = PerfectHash.of(list(merges))
        self._merged = np.array(
            [*map(merges.get, self._pairs.keys.tolist()), self._nothing]
        )
        _, ranks = np.unique(-np.array([*scores, -np.inf]), return_inverse=True)
        self._ranks = ranks.astype(np.int32)
        self._merges = None

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each sequence of ``symbols`` between ``offsets``; return the ids and new offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        length_buckets = np.searchsorted(_WIDTHS, lengths, side="right")
        for bucket, width in enumerate(_WIDTHS):
            sequence_ids = np.flatnonzero(length_buckets == bucket)
            rows, columns = ragged_range(lengths[sequence_ids])
            positions = offsets[sequence_ids][rows] + columns
            padded = np.full((len(sequence_ids), width), self._nothing)
            padded[rows, columns] = symbols[positions]
            symbols[positions] = self._side_by_side(padded)[rows, columns]
        for sequence_id in np.flatnonzero(length_buckets == len(_WIDTHS)):
            positions = slice(offsets[sequence_id], offsets[sequence_id + 1])
            symbols[positions] = self._by_heap(symbols[positions].tolist())
        keep_mask = symbols != self._nothing
        return symbols[keep_mask].astype(np.int32), sizes_to_offsets(keep_mask)[offsets]

    def _key(self, left, right):
        return left * (self._nothing + 1) + right

    def _side_by_side(self, padded: np.ndarray) -> np.ndarray:
        """Merge all rows in a vectorized batch, applying one merge per row in each iteration."""
        symbols = padded.ravel()
        rows = np.arange(len(padded))
        prev_pos, next_pos = (
            np.roll(np.arange(padded.size), shift) for shift in (1, -1)
        )

        def lookup_merges(left: np.ndarray) -> np.ndarray:
            return self._merged[
                self._pairs.slots(self._key(symbols[left], symbols[next_pos[left]]))
            ]

        candidates = np.full(padded.size, self._nothing)
        pair_starts = np.flatnonzero(symbols[1:] != self._nothing)
        candidates[pair_starts] = lookup_merges(pair_starts)
        ranks = self._ranks[candidates]
        while len(rows):
            best = rows * padded.shape[1] + ranks.reshape(padded.shape)[rows].argmin(
                axis=1
            )
            has_merge = candidates[best] != self._nothing
            rows, best = rows[has_merge], best[has_merge]
            right = next_pos[best]
            symbols[best] = candidates[best]
            symbols[right] = candidates[right] = self._nothing
            next_pos[best] = next_pos[right]
            prev_pos[next_pos[best]] = best
            affected = np.concatenate([prev_pos[best], best])
            candidates[affected] = lookup_merges(affected)
            ranks[affected], ranks[right] = (
                self._ranks[candidates[affected]],
                self._ranks[-1],
            )
        return padded

    def _by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one long sequence in O(n log n) time. Stale heap entries are skipped when popped."""
        if self._merges is None:
            ranked_merges = zip(
                self._ranks[self._merged].tolist(), self._merged.tolist()
            )
            self._merges = dict(zip(self._pairs.keys.tolist(), ranked_merges))
        symbols = [self._nothing, *symbols, self._nothing]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap = []

        def get_pair_key(left: int) -> int:
            return self._key(symbols[left], symbols[next_pos[left]])

        def push_candidate(left: int) -> None:
            if (pair_key := get_pair_key(left)) in self._merges:
                heapq.heappush(heap, (self._merges[pair_key][0], left, pair_key))

        for left in range(len(symbols) - 1):
            push_candidate(left)
        while heap:
            _, left, pair_key = heapq.heappop(heap)
            if get_pair_key(left) == pair_key:
                right = next_pos[left]
                symbols[left], symbols[right] = self._merges[pair_key][1], self._nothing
                next_pos[left] = next_pos[right]
                prev_pos[next_pos[left]] = left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols[1:-1]
