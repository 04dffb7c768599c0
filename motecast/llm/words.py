"""Vectorized tokenization of text batches into 64-bit word hashes."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# SplitMix64 generator constants.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Ragged(NamedTuple):
    """Variable-length rows stored in a flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: Sequence[int]) -> "Ragged":
        """Split ``values`` into rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        bounds = self.bounds.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values with a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``sizes[i]`` values from ``starts[i]`` in increments of ``step``."""
    return np.repeat(starts - step * (np.cumsum(sizes) - sizes), sizes) + np.arange(
        0, step * sizes.sum(), step
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIXERS[0]
    values = (values ^ (values >> 27)) * _MIXERS[1]
    return values ^ (values >> 31)


def odd_constants(count: int) -> np.ndarray:
    """Return deterministic pseudorandom odd integers for use as seeds and multipliers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GAMMA) | 1


def hash_words(texts: Sequence[bytes], separators: bytes = WHITE_SPACE) -> Ragged:
    """Split each text on the bytes in ``separators`` and return the hashes of its non-empty words, in order."""
    delimiter = separators[:1]
    data = delimiter.join([b"", *texts, delimiter * 8])
    is_word_byte = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), np.bool_
    )
    word_bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, ends = word_bounds[::2], word_bounds[1::2]

    # Hash words in 8-byte chunks, mixing in the remaining byte count so each chunk's hash depends on its position.
    chunk_counts = (ends - starts + 7) >> 3
    offsets = concat_ranges(starts, chunk_counts, step=8)
    remaining_bytes = np.repeat(ends, chunk_counts) - offsets
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    chunks = uint64_view[offsets] & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    prefix_sums = np.cumsum(mix64(chunks + remaining_bytes.view(np.uint64) * _GAMMA))[
        np.cumsum(chunk_counts) - 1
    ]

    text_bounds = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return Ragged(
        np.diff(prefix_sums, prepend=np.uint64(0)), np.searchsorted(starts, text_bounds)
    )
