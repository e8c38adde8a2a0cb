"""Vectorized NumPy helpers for batches of variable-length rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with SplitMix64. The mapping is bijective and all output bits are well mixed."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_RATIO
    hashes ^= hashes >> 30
    hashes *= _FIRST_MULTIPLIER
    hashes ^= hashes >> 27
    hashes *= _SECOND_MULTIPLIER
    hashes ^= hashes >> 31
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row in the flattened array, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flattened array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def varies_in_run(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return a mask of the elements whose run contains more than one distinct value."""
    return np.repeat(
        np.minimum.reduceat(values, starts) != np.maximum.reduceat(values, starts),
        sizes,
    )


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` symbols to 64 bits. For small symbols, only the high bits are well mixed."""
    hashes = symbols * GOLDEN_RATIO
    for step, multiplier in zip(_doubling_steps(width), mix_hash64(np.arange(64)) | 1):
        scaled_hashes = hashes[:-step] * multiplier
        hashes = np.add(scaled_hashes, hashes[step:], out=scaled_hashes)
    return hashes


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> Iterator[int]:
    current_width = 1
    while current_width < width:
        yield min(current_width, width - current_width)
        current_width *= 2


def sliding_uint64_view(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return an array whose element `i` is `data[i : i + 8]` read as a uint64, zero-padded past the end of `data`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))
