"""NumPy utilities for vectorized processing within a task.

Variable-length lists are stored as one flat array of ``values`` and an array of
``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``, as in Arrow.
"""

from collections.abc import Iterator

import numpy as np

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix with full avalanche, to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_FACTORS[0]
    values = (values ^ (values >> 27)) * _MIX_FACTORS[1]
    return values ^ (values >> 31)


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each uint64 hash to one of ``num_buckets`` equal-width hash ranges."""
    return (((hashes >> 32) * np.uint64(num_buckets)) >> 32).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_list(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def iter_batch_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ranges of lists, each with at most ``size`` values or a single list."""
    start, num_lists = 0, len(offsets) - 1
    while start < num_lists:
        end = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield start, end
        start = end


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative 64-bit keys.

    NumPy's sort is several times faster than its argsort, so this uses a radix sort. Each pass
    sorts integers that pack a digit of the key in the high bits and the row index in the low bits.
    """
    index_bits = max(1, (len(keys) - 1).bit_length())
    keys, indices = keys.view(np.uint64), np.arange(len(keys), dtype=np.uint64)
    order = None
    for shift in range(
        0, max(1, int(keys.max(initial=0)).bit_length()), 64 - index_bits
    ):
        packed = (keys if order is None else keys[order] >> shift) << index_bits
        packed |= indices
        packed.sort()
        packed &= (1 << index_bits) - 1
        order = packed.view(np.int64) if order is None else order[packed.view(np.int64)]
    return order


def find_sorted(
    sorted_keys: np.ndarray, probe_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the matching probe keys and their positions in ``sorted_keys``."""
    positions = np.searchsorted(sorted_keys, probe_keys)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    matched = in_bounds[sorted_keys[positions[in_bounds]] == probe_keys[in_bounds]]
    return matched, positions[matched]
