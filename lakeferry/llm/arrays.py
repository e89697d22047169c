"""Utilities for ragged arrays in NumPy and Arrow."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset in the concatenated array, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, along with its offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets. Inverse of `to_byte_buffers`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


@dataclass(frozen=True)
class Words:
    """Texts split into dictionary-encoded words, so that each distinct word is processed only once."""

    distinct: pa.Array
    # Index into `distinct` for each word occurrence, in text order.
    occurrences: np.ndarray
    # Start offset of each text in `occurrences`, followed by the total number of occurrences.
    text_offsets: np.ndarray

    @classmethod
    def cut(
        cls, texts: pa.Array, boundary_fn: Callable[[np.ndarray], np.ndarray]
    ) -> "Words":
        """Split texts losslessly into words. `boundary_fn` flags each adjacent byte pair that spans a word boundary."""
        data, offsets = to_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = boundary_fn(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_buffers(data, boundaries).dictionary_encode()
        return cls(
            words.dictionary.cast(pa.large_string()),
            words.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def running_totals(self, word_values: np.ndarray) -> np.ndarray:
        """Return the prefix sum of per-word values at the start of each text, followed by the grand total."""
        return sizes_to_offsets(word_values[self.occurrences])[self.text_offsets]
