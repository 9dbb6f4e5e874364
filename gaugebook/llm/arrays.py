"""NumPy helpers for ragged arrays, stored as flat values plus row `offsets`."""

import numpy as np

_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate `arange(start, start + size * step, step)` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes) * step
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(0, offsets[-1], step)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's values. Empty rows sum to zero, and booleans count as 0 or 1."""
    dtype = np.int64 if values.dtype.kind in "biu" else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct_per_row(
    row_ids: np.ndarray, values: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values and the row offsets. Values must be below 2**32."""
    pairs = np.sort(row_ids.astype(np.int64) << 32 | values)
    pairs = pairs[run_starts(pairs)]
    return pairs & 0xFFFFFFFF, np.searchsorted(pairs, np.arange(num_rows + 1) << 32)


def lookup_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted `keys`, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def extend_hashes(prefix_hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Extend each 64-bit sequence hash by one word, using the SplitMix64 mixing function."""
    mixed = (prefix_hashes ^ (prefix_hashes >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return (mixed ^ (mixed >> np.uint64(31))) + words
