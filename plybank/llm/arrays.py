"""Ragged arrays stored as flat numpy arrays, where group i is `values[bounds[i]:bounds[i + 1]]`."""

import numpy as np
import pyarrow as pa

# An odd 64-bit multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_bounds(sizes) -> np.ndarray:
    """Return the bounds of consecutive groups with the given sizes."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the indices `start, ..., start + size - 1` of each range."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each group along the first axis. Empty groups sum to zero."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `width` symbols (themselves 64-bit hashes)."""
    hashes = np.ones(max(len(symbols) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += symbols[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
    return hashes


def to_lists(values, bounds: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a numeric Arrow list array."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy Arrow binary array with one value per group."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary(strings: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of an Arrow string or binary array, viewed as `dtype`."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
