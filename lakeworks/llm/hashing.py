"""NumPy kernels for sliding-window hashing. Hashes are unsigned 64-bit integers."""

from collections.abc import Callable

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

LANE_BYTES = 8
LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(LANE_BYTES + 1)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * FIRST_MULTIPLIER
    values ^= values >> 27
    values *= SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    mixed = first * GOLDEN_GAMMA
    mixed ^= mixed >> 29
    mixed *= FIRST_MULTIPLIER
    mixed += second
    return mixed


def byte_lanes(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(LANE_BYTES), strides=(1,))


def reduce_windows(
    values: np.ndarray, width: int, merge: Callable = combine, covered: int = 1
) -> np.ndarray:
    """Reduce each sliding window of ``width`` items to one value, in log2(width) passes over overlapping halves.

    ``covered`` is the number of items already aggregated into each input value.
    """
    while covered < width:
        step = min(covered, width - covered)
        values = merge(values[:-step], values[step:])
        covered += step
    return values


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that start a run, i.e. differ from the previous position in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, stop)`` into one array."""
    sizes = stops - starts
    return np.arange(sizes.sum()) + np.repeat(stops - np.cumsum(sizes), sizes)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
