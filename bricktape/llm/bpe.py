"""Exact BPE encoding in one pass over a word, by dynamic programming on its prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is. So among the tokens
that end at a position, exactly one is compatible with the last token of the preceding prefix, and
it becomes the last token of the longer prefix. An automaton lists the tokens that end at each
position; once every prefix has its last token, the ids are recovered by backtracking.

Unlike applying the merges one by one, this takes time linear in the length of the word.
"""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from bricktape.functions.columns import ColumnOrName
from bricktape.llm.arrays import lengths_to_offsets
from bricktape.llm.batches import (
    binary_array,
    flatten_bytes,
    slice_batches,
    value_lengths,
    list_array,
    replace_column,
    ship_package,
)
from bricktape.llm.tokenizing import (
    CACHE_BYTES,
    PieceEncoder,
    TokenIds,
    broadcast_tokenizer,
    build_text_encoder,
    token_bytes,
    tokenize,
)

PAIR_CACHE_SIZE = 1 << 18

_NO_MERGE_RANK = float("inf")


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Replace each row's ``text`` with token ``ids`` identical to the ``tokenizers`` library's.

    ``tokenizer`` is the path of a byte-level BPE file. No tokens are added, and there is no
    truncation or padding. A special token that appears in the text is encoded as its own id, and
    null or empty text yields no ids.
    """
    return tokenize(docs, tokenizer, kind=PrefixEncoder)


def decoded(
    spark: SparkSession, ids: ColumnOrName, tokenizer: str | None = None
) -> Column:
    """Decode a column of token id lists to text, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8
    is replaced with U+FFFD.
    """
    ship_package(spark)
    definition = broadcast_tokenizer(spark, tokenizer)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        vocabulary = token_bytes(definition.value)
        slices = slice_batches([pa.record_batch({"ids": id_lists})], "ids")
        texts = [text for batch in slices for text in _decode(batch["ids"], vocabulary)]
        return pa.array(texts, pa.string())

    return decode(ids)


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Replace ``text`` with ``packed_ids`` (little-endian 32-bit integers) and ``decoded``.

    Equivalent to ``encode`` followed by ``decoded``, but uses one Python worker per task, not two.
    """
    encode_texts = build_text_encoder(docs.sparkSession, tokenizer, kind=PrefixEncoder)
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = encode_texts(texts)
        decoded_texts = _decode(list_array(ids, offsets), token_bytes(definition.value))
        packed = binary_array(ids.astype("<u4").view(np.uint8), 4 * offsets)
        return [packed, pa.array(decoded_texts, pa.string())]

    return replace_column(docs, "text", round_trip, "packed_ids binary, decoded string")


def _decode(id_lists: pa.Array, vocabulary: pa.Array) -> list[str]:
    ids = np.asarray(pc.list_flatten(id_lists).fill_null(-1))
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary)))
    data, token_offsets = flatten_bytes(vocabulary.take(valid_ids))
    texts = binary_array(
        data, token_offsets[lengths_to_offsets(value_lengths(id_lists))]
    )
    return [text.decode(errors="replace") for text in texts.to_pylist()]


class SuffixMatcher:
    """An Aho-Corasick automaton that finds the tokens ending at each input position.

    A state is the longest suffix of the input that is a prefix of some token. ``endings`` lists
    each state's suffixes that are tokens, longest first, as (id, length) pairs.
    """

    def __init__(self, tokens: dict[str, int]):
        prefixes = {token[:end] for token in tokens for end in range(1, len(token) + 1)}
        self.endings: dict[str, tuple[tuple[int, int], ...]] = {"": ()}
        self.fallback: dict[str, str] = {}
        for state in sorted(prefixes, key=len):
            suffix = state[1:]
            while suffix not in self.endings:
                suffix = suffix[1:]
            exact_match = ((tokens[state], len(state)),) if state in tokens else ()
            self.fallback[state] = suffix
            self.endings[state] = exact_match + self.endings[suffix]


class MergeTable:
    """A vocabulary's merge rules, used to check whether BPE leaves two adjacent tokens unmerged.

    ``producible`` holds the tokens whose text encodes to that same token. No others can be emitted.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self._ranks = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)
        }
        self.producible = {text: i for text, i in vocabulary.items() if len(text) == 1}
        # Maps each token to the (rank, left, right) of the merge that produces it.
        self._origin = dict.fromkeys(self.producible.values(), (-1, -1, -1))
        merge_inputs = set()
        for rank, (a, b) in enumerate(merges):
            if a + b in merge_inputs and a + b not in self.producible:
                raise ValueError(
                    f"{a + b!r} is merged further before the merge that makes it"
                )
            merge_inputs.update((a, b))
            left, right = vocabulary[a], vocabulary[b]
            if {left, right} <= self._origin.keys() and self.stay_apart(
                left, right, until=rank
            ):
                self.producible[a + b] = vocabulary[a + b]
                self._origin[vocabulary[a + b]] = rank, left, right

    def stay_apart(self, left: int, right: int, until: float = _NO_MERGE_RANK) -> bool:
        """Return True if no merge ranked before ``until`` crosses the boundary between two tokens.

        Undoes the merges that produced them, latest first. Each pair exposed at the boundary
        must rank after the merge that consumed one of its tokens. If the same merge applies at
        two positions, the leftmost takes precedence.
        """
        ranks, origin = self._ranks, self._origin
        while ranks.get((left, right), _NO_MERGE_RANK) >= until:
            left_rank, _, left_end = origin[left]
            right_rank, right_start, _ = origin[right]
            if left_rank > right_rank:
                left, until = left_end, left_rank
            elif right_rank >= 0:
                right, until = right_start, right_rank + 1
            else:
                return True
        return False


class PrefixEncoder(PieceEncoder):
    """A BPE encoder that uses the ``tokenizers`` library only for byte-level pre-tokenization."""

    def __init__(self, definition: str, memo_bytes: int = CACHE_BYTES):
        super().__init__(memo_bytes)
        spec = json.loads(definition)
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        merge_table = MergeTable(spec["model"]["vocab"], merges)
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(merge_table.stay_apart)
        self._matcher = SuffixMatcher(merge_table.producible)
        self._words_of = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_patterns = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._around_special = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split

    def encode_pieces(self, pieces: pa.Array) -> TokenIds:
        ids, offsets = [], [0]
        for piece in pieces.to_numpy(zero_copy_only=False):
            for part in self._around_special(piece.decode(errors="replace")):
                if part in self._special:
                    ids.append(self._special[part])
                    continue
                for word, _ in self._words_of(part):
                    ids += self.encode_word(word)
            offsets.append(len(ids))
        return np.array(ids, np.int32), np.array(offsets)

    def encode_word(self, word: str) -> list[int]:
        """Return the token ids of a word already mapped to the vocabulary's alphabet."""
        endings = self._matcher.endings
        fallback = self._matcher.fallback
        is_compatible = self._compatible
        last_tokens, starts, state = [-1], [0], ""
        for end, character in enumerate(word, 1):
            while (matches := endings.get(next_state := state + character)) is None:
                state = fallback[state]
            state = next_state
            for token, length in matches:
                start = end - length
                if (
                    start == 0
                    or length == 1
                    or is_compatible(last_tokens[start], token)
                ):
                    break
            last_tokens.append(token)
            starts.append(start)
        ids, end = [], len(word)
        while end:
            ids.append(last_tokens[end])
            end = starts[end]
        return ids[::-1]
