"""Word shingle sets and their SuperMinHash signatures.

See Ertl, "SuperMinHash - a new minwise hashing algorithm for Jaccard similarity estimation".
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from bricktape.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    hash_to_bucket,
    list_parent_indices,
    mix64,
    lengths_to_offsets,
    positions_in_list,
)
from bricktape.llm.words import hash_ngrams, hash_words

_EMPTY_SLOT = np.iinfo(np.uint64).max


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets.

    A text with fewer than ``shingle_words`` words yields a single shingle of all its words.
    """
    words, offsets = hash_words(texts)
    is_shingle_end = positions_in_list(offsets) >= shingle_words - 1
    is_shingle_end[offsets[offsets > 0] - 1] = True
    shingles = hash_ngrams(words, offsets, shingle_words)[is_shingle_end]
    offsets = lengths_to_offsets(is_shingle_end)[offsets]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = run_start_mask(shingles, list_parent_indices(offsets))
    return shingles[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute one signature row of ``size`` slots per set.

    The probability that two sets match in a slot equals their Jaccard similarity.

    Each element seeds its own permutation of the slots and gives the slot at rank j the candidate
    value j plus a random fraction; each slot keeps its minimum. An element uses each rank only
    once, so slots are spread evenly over elements, which lowers the variance. All permutations
    advance one step at a time, and a set stops early once all its slots are filled, since later
    ranks cannot produce smaller values. A large set finishes after the first step.
    """
    signatures = np.full((len(offsets) - 1, size), _EMPTY_SLOT)
    set_ids = list_parent_indices(offsets)
    rng_states = elements
    permutations = None
    for rank in range(size):
        rng_states = rng_states + GOLDEN_GAMMA
        random_bits = mix64(rng_states)
        swap_indices = rank + hash_to_bucket(random_bits, size - rank)
        slots = (
            swap_indices
            if permutations is None
            else permutations.swap(rank, swap_indices)
        )
        values = np.uint64(rank << 32) | random_bits.astype(np.uint32)
        np.minimum.at(signatures.reshape(-1), set_ids * size + slots, values)

        active_sets = set_ids[run_start_mask(set_ids)]
        has_empty_slot = np.zeros(len(signatures), bool)
        has_empty_slot[active_sets] = signatures[active_sets].max(axis=1) == _EMPTY_SLOT
        remaining = np.flatnonzero(has_empty_slot[set_ids])
        if not len(remaining):
            break
        set_ids = set_ids[remaining]
        rng_states = rng_states[remaining]
        if permutations is None:
            permutations = _PermutationState(size, first_picks=swap_indices[remaining])
        else:
            permutations.keep(remaining)
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per set and band, equal when two sets match in all the band's slots."""
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys ^ row)
    return keys


class _PermutationState:
    """In-progress Fisher-Yates shuffles, allocated only for elements that need a second step."""

    def __init__(self, size: int, first_picks: np.ndarray):
        self._cells = np.tile(
            np.arange(size, dtype=np.min_scalar_type(size)), len(first_picks)
        )
        self._rows = np.arange(len(first_picks)) * size
        self.swap(0, first_picks)

    def swap(self, rank: int, swap_indices: np.ndarray) -> np.ndarray:
        """Advance each element's permutation by one step and return its slot at ``rank``."""
        flat_indices = self._rows + swap_indices
        slots = self._cells[flat_indices]
        self._cells[flat_indices] = self._cells[self._rows + rank]
        return slots

    def keep(self, element_indices: np.ndarray) -> None:
        self._rows = self._rows[element_indices]
