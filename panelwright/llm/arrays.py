"""NumPy views of Arrow columns, and arithmetic on ragged arrays, for use inside tasks.

A ragged array is a flat array of values with *bounds*: row ``i`` owns ``values[bounds[i]:bounds[i + 1]]``.
"""

import ctypes
import platform
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit words under which every output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes) -> np.ndarray:
    """The bounds of rows with these sizes."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each pair, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row's values, which is 0 for an empty row."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled])
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True wherever a row differs from the one before it."""
    first = np.ones(len(columns[0]), bool)
    first[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return first


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting is many times faster than the hashing of ``np.unique``."""
    ordered = np.sort(values, axis=None)
    return ordered[run_start_mask(ordered)]


def find_sorted(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value among the sorted known ones, or -1."""
    if not len(known):
        return np.full(wanted.shape, -1)
    places = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[places] == wanted, places, -1)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a string or binary column, in which null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column that holds the raw bytes of each row's values."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """A list column of each row's values."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def iter_chunks(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Consecutive slices of about ``max_bytes``. Texts are never cut, so a slice may be longer by one text."""
    starts = to_byte_buffer(texts)[1][:-1]
    for first, after in pairwise(
        [*np.flatnonzero(run_start_mask(starts // max_bytes)), len(texts)]
    ):
        yield texts.slice(first, after - first)
    _release_memory()


def _release_memory() -> None:
    """Workers outlive their tasks, and both allocators would otherwise keep the most that any task ever needed."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
