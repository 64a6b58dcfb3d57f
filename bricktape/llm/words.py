"""64-bit hashing of words and word n-grams.

Text is tokenized on ASCII whitespace, and only A to Z are lowercased.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from bricktape.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets
from bricktape.llm.batches import value_lengths


def hash_values(values: pa.BinaryArray) -> np.ndarray:
    hashes = map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(values))


def count_words(texts: pa.Array) -> int:
    return int(
        np.count_nonzero(value_lengths(pc.ascii_split_whitespace(texts).flatten()))
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes, and the offsets of each text's words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten().cast(pa.binary())
    encoded = tokens.dictionary_encode()
    hashes = hash_values(encoded.dictionary)
    # Leading or trailing whitespace produces an empty token.
    is_word = value_lengths(tokens) > 0
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(value_lengths(token_lists))
    ]
    return hashes[encoded.indices.to_numpy()[is_word]], offsets


def hash_ngrams(word_hashes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each word, truncated at the start of a text."""
    starts = offsets[offsets < len(word_hashes)]
    ngram_hashes = word_hashes
    for _ in range(n - 1):
        context = np.roll(ngram_hashes, 1)
        context[starts] = 0
        context *= GOLDEN_GAMMA
        ngram_hashes = np.add(context, word_hashes, out=context)
    return ngram_hashes
