"""Vectorized word splitting and hashing for Arrow batches, without a Python object per word.

Words are delimited by ASCII whitespace: the space and the controls from tab to carriage return.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finalizer constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_ROW_OVERHEAD_BYTES = 64


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into row slices of about ``max_bytes`` each to bound memory usage."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_range(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within it, given the segment sizes."""
    segment_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_idx,
        np.arange(len(segment_idx)) - sizes_to_offsets(sizes)[segment_idx],
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def spell(vocab: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Look up ``ids`` in ``vocab`` and concatenate the entries between consecutive ``offsets``."""
    data, byte_offsets = flatten_bytes(vocab.take(ids))
    return split_bytes(data, byte_offsets[offsets])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(SPLITMIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(SPLITMIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as byte ranges from ``starts`` to ``ends`` in a shared buffer.

    Text ``i`` begins at byte ``bounds[i]`` and has the words from ``first[i]`` to ``first[i + 1]``.
    """

    data: bytes
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def text(self, index: int) -> bytes:
        """Return the text at ``index`` as UTF-8 bytes."""
        return self.data[self.bounds[index] : self.bounds[index + 1] - 1]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, vectorized across words in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        hashes = sizes.astype(np.uint64) * np.uint64(GOLDEN_GAMMA)
        hashes = mix64(
            hashes ^ (blocks[self.starts] & _BYTE_MASKS[np.minimum(sizes, 8)])
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            block = (
                blocks[self.starts[pending] + offset]
                & _BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def split_words(texts: pa.Array, lower_ascii: bool = False) -> Words:
    """Split ``texts`` into words, optionally lowercasing A-Z. Null texts have no words."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8])
    if lower_ascii:
        data = data.lower()
    byte_values = np.frombuffer(data, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    transitions = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = transitions[::2] + 1
    ends = transitions[1::2] + 1
    bounds = sizes_to_offsets([len(text) + 1 for text in encoded]) + 1
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


class RollingHasher:
    """Polynomial rolling hash that hashes any span of consecutive words in constant time."""

    def __init__(self, word_hashes: np.ndarray, base: int = GOLDEN_GAMMA) -> None:
        count = len(word_hashes)
        self._unshift = np.cumprod(np.full(count, pow(base, -1, 1 << 64), np.uint64))
        self._sums = np.zeros(count + 1, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(count, base, np.uint64)),
            out=self._sums[1:],
        )

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a position-independent hash of the ``lengths`` words from each of ``starts``."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[starts]
        )
