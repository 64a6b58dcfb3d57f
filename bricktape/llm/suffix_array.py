"""Vectorized suffix array construction using the DC3 (difference cover modulo 3) algorithm.

See Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction".
"""

import numpy as np

from bricktape.llm.arrays import run_start_mask, stable_argsort

_WORD_BYTES = 8


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offset of every suffix of ``data``, in lexicographic suffix order."""
    return _sort_suffixes(data.astype(np.int64) + 1)


def shares_prefix_with_previous(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return whether each suffix in ``starts`` has the same first ``length`` bytes as the previous
    one. Every suffix must be at least ``length`` bytes long.
    """
    words = byte_words(data, length)
    is_match = ~run_start_mask(words[starts])
    for offset in word_offsets(length)[:0:-1]:
        candidates = np.flatnonzero(is_match)
        is_match[candidates] = (
            words[starts[candidates] + offset] == words[starts[candidates - 1] + offset]
        )
    return is_match


def byte_words(data: np.ndarray, length: int) -> np.ndarray:
    """Pack the ``min(length, 8)`` bytes starting at each position into a 64-bit word."""
    padded = np.concatenate([data, np.zeros(_WORD_BYTES, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return words & np.uint64((1 << 8 * min(length, _WORD_BYTES)) - 1)


def word_offsets(length: int) -> list[int]:
    """Return the offsets of the 64-bit words that together cover ``length`` bytes."""
    return [*range(0, length - _WORD_BYTES, _WORD_BYTES), max(0, length - _WORD_BYTES)]


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of ``symbols``, which must be positive; 0 is the end sentinel."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    sample = _sort_sample(text, size)
    return _merge_nonsample_suffixes(text, size, sample)


def _sort_sample(text: np.ndarray, size: int) -> np.ndarray:
    """Sort the sample suffixes, which start at positions 1 and 2 modulo 3."""
    # The first half may include position `size`, so that it always ends in a unique triple.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = _triple_keys(text, sample)
    order = stable_argsort(triples)
    ranks = _dense_ranks(triples, order)
    if ranks.max() < len(sample):
        order = _sort_suffixes(ranks)
    sorted_sample = sample[order]
    return sorted_sample[sorted_sample < size]


def _triple_keys(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Encode the three symbols at each start as an order-preserving integer sort key."""
    bits = int(text.max()).bit_length()
    pairs = text[starts] << bits | text[starts + 1]
    if 3 * bits > 63:
        pairs = _dense_ranks(pairs, stable_argsort(pairs))
    return pairs << bits | text[starts + 2]


def _dense_ranks(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the 1-based dense rank of each key."""
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(run_start_mask(keys[order]))
    return ranks


def _merge_nonsample_suffixes(
    text: np.ndarray, size: int, sample: np.ndarray
) -> np.ndarray:
    """Sort the suffixes at multiples of 3 and merge them into the sorted sample.

    Suffixes are compared by first symbol, then by the rank of the following suffix. The sample
    ranks order residue 0 against residue 1; the combined ranks of those two residues then order
    residue 0 against residue 2.
    """
    rank_bits = size.bit_length()
    ranks = np.zeros(size + 1, np.int64)

    def sort_keys(starts: np.ndarray) -> np.ndarray:
        return text[starts] << rank_bits | ranks[starts + 1]

    ranks[sample] = np.arange(1, len(sample) + 1)
    mod0 = 3 * stable_argsort(sort_keys(np.arange(0, size, 3)))
    is_mod1 = sample.astype(np.uint32) % 3 == 1
    mod1, mod2 = sample[is_mod1], sample[~is_mod1]

    positions = np.arange(len(mod0)) + np.searchsorted(sort_keys(mod1), sort_keys(mod0))
    ranks[_interleave(mod0, positions, mod1)] = np.arange(1, len(mod0) + len(mod1) + 1)
    positions += np.searchsorted(sort_keys(mod2), sort_keys(mod0))
    return _interleave(mod0, positions, sample)


def _interleave(
    values: np.ndarray, positions: np.ndarray, fill_values: np.ndarray
) -> np.ndarray:
    merged = np.empty(len(values) + len(fill_values), np.int64)
    is_free = np.ones(len(merged), bool)
    is_free[positions] = False
    merged[positions], merged[np.flatnonzero(is_free)] = values, fill_values
    return merged
