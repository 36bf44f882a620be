"""NumPy helpers for 64-bit hashing and for runs of values stored contiguously in a flat array."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_run(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its run."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_lengths(is_start: np.ndarray) -> np.ndarray:
    """Compute run lengths from a mask of run starts."""
    return np.diff(np.flatnonzero(is_start), append=len(is_start))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def find_in_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the targets found in a sorted array, and their indices in that array."""
    if not len(sorted_values):
        return np.zeros(len(targets), bool), np.zeros(0, np.int64)
    indices = np.searchsorted(sorted_values[:-1], targets)
    found = sorted_values[indices] == targets
    return found, indices[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def hash_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each run. Runs must be non-empty."""
    element_hashes = mix64(
        values + (positions_in_run(lengths) + 1).view(np.uint64) * GOLDEN_RATIO_64
    )
    return np.add.reduceat(element_hashes, run_offsets(lengths)[:-1])


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash of each sliding window of `width` values."""
    num_windows = max(len(values) - width + 1, 0)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), GOLDEN_RATIO_64)), out=prefix_sums[1:]
    )
    return mix64(
        (prefix_sums[width:] - prefix_sums[:num_windows])
        * np.cumprod(np.full(num_windows, _GOLDEN_INVERSE))
    )


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
