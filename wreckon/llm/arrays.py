"""NumPy helpers for hashing, runs of equal values and flattened lists with offsets."""

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64. Distinct inputs never collide."""
    hashes = values.astype(np.uint64) + GOLDEN_GAMMA
    hashes = (hashes ^ (hashes >> 30)) * _MIX_MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> 27)) * _MIX_MULTIPLIERS[1]
    return hashes ^ (hashes >> 31)


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_parent_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[mark_run_starts(values)]


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `values` into indices and distinct values in order of first appearance."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = np.ones(len(starts), dtype=bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


def group_by_parent(
    values: pa.Array, parent_indices: np.ndarray, n_parents: int
) -> pa.ListArray:
    """Group values into one list per parent. `parent_indices` must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_parents + 1)), values
    )
