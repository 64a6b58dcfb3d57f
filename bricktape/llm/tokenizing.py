"""Byte-level BPE tokenization of DataFrames, with caching to avoid re-encoding repeated words.

A byte-level tokenizer never merges a visible character with the whitespace that follows it. A text
can therefore be split at every such boundary, and its ids are the concatenated ids of its pieces.
Most pieces are words already in the worker's cache, whose ids are fetched with vectorized lookups.
"""

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from bricktape.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    replace_column,
)
from bricktape.llm.words import hash_values
from bricktape.storage import files

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 64 << 20
# Per-worker memory budget for cached pieces and their ids; the index takes another 50%.
CACHE_BYTES = 64 << 20
_PIECES_PER_CALL = 128
_ID_BYTES = 4

TokenIds = tuple[np.ndarray, np.ndarray]


def _build_byte_characters() -> str:
    """Build the byte-level alphabet: printable bytes map to themselves, the rest to U+0100 up."""
    substitutes = map(chr, range(256, 512))
    characters = (chr(byte) for byte in range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    )


BYTE_CHARACTERS = _build_byte_characters()


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Validate a tokenizer file and broadcast its contents.

    ``path`` defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``. A plain path is a local file
    on the submitting machine; one with a URI scheme is read through Hadoop.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = (
        files.read_text(spark, path) if "://" in path else Path(path).read_text("utf-8")
    )
    if len(definition) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    if not _is_plain_byte_level(json.loads(definition)):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer that leaves its text unchanged"
        )
    return spark.sparkContext.broadcast(definition)


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and all(character in model["vocab"] for character in BYTE_CHARACTERS)
        and not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            [token["content"]] == token["content"].split()
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in spec["added_tokens"]
        )
    )


@lru_cache(maxsize=1)
def token_bytes(definition: str) -> pa.Array:
    """Return the bytes of each token, indexed by id. Unused ids map to empty bytes."""
    spec = json.loads(definition)
    char_to_byte = {
        ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
    }
    id_to_bytes = {
        i: t.translate(char_to_byte).encode("latin-1")
        for t, i in spec["model"]["vocab"].items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    return pa.array(
        [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
        pa.large_binary(),
    )


def find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that follow a visible character in UTF-8 data."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    spaces = np.flatnonzero((data == 0x20) | (data == 0x0A))
    # Non-ASCII whitespace starts with 0xC2 if it has two bytes, or 0xE1 to 0xE3 if three.
    prev1 = padded[spaces + 2]
    prev2 = padded[spaces + 1]
    prev3 = padded[spaces]
    follows_visible = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[spaces[follows_visible]] = True
    return split_mask


class _PieceCache:
    """A cache from pieces to packed token ids that uses a third of the memory of a dict.

    Entries are stored contiguously, each piece followed by its ids. A piece hashes to a single
    slot, and on collision the existing entry is kept, since frequent words tend to appear early.
    The cache is cleared when full.
    """

    def __init__(self, size: int):
        self._data = np.empty(size, np.uint8)
        self._slots = np.zeros(size // 16, np.int32)
        # Free slots point at the first two entries, which are empty sentinels that match no piece.
        self._offsets = np.zeros(2 * len(self._slots) + 3, np.int32)
        self._count = 2

    def recall(
        self, pieces: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the ids for each of the distinct pieces, calling ``encode_fn`` on cache misses."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        entries = pa.Array.from_buffers(pa.binary(), self._count, buffers)
        slots = (hash_values(pieces) % len(self._slots)).view(np.int64)
        entry_indices = self._slots[slots]
        is_miss = pc.not_equal(entries.take(entry_indices), pieces)
        new_pieces = pieces.filter(is_miss)
        cached_ids = entries.take(entry_indices + 1)
        new_ids = encode_fn(new_pieces)
        self._add(slots[np.asarray(is_miss)], new_pieces, new_ids)
        return pc.replace_with_mask(cached_ids, is_miss, new_ids)

    def _add(self, slots: np.ndarray, pieces: pa.Array, ids: pa.Array) -> None:
        insertable = np.flatnonzero(self._slots[slots] == 0)
        interleaved = np.stack([insertable, insertable + len(pieces)], axis=1).ravel()
        data, offsets = flatten_bytes(pa.concat_arrays([pieces, ids]).take(interleaved))
        used_bytes = int(self._offsets[self._count])
        new_count = self._count + len(interleaved)
        if used_bytes + len(data) > len(self._data) or new_count >= len(self._offsets):
            self._slots[:], self._count = 0, 2
            return
        self._data[used_bytes : used_bytes + len(data)] = data
        self._offsets[self._count : new_count + 1] = used_bytes + offsets
        self._slots[slots[insertable]] = np.arange(self._count, new_count, 2)
        self._count = new_count


class PieceEncoder(ABC):
    """Encodes texts piece by piece, caching as many pieces as fit in ``memo_bytes``."""

    def __init__(self, memo_bytes: int):
        self._memo = _PieceCache(memo_bytes)

    @abstractmethod
    def encode_pieces(self, pieces: pa.Array) -> TokenIds:
        """Encode each of the non-empty UTF-8 pieces as an independent text."""

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the concatenated token ids of all texts, with per-text offsets."""
        data, text_offsets = flatten_bytes(texts)
        split_mask = find_split_points(data)
        split_mask[text_offsets] = True
        piece_offsets = np.flatnonzero(split_mask)
        pieces = binary_array(data, piece_offsets).dictionary_encode()
        packed = self._memo.recall(pieces.dictionary, self._packed_ids).cast(
            pa.large_binary()
        )
        ids, id_offsets = flatten_bytes(packed.take(pieces.indices))
        first_pieces = np.searchsorted(piece_offsets, text_offsets)
        return ids.view(np.int32), id_offsets[first_pieces] // _ID_BYTES

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        ids, offsets = self.encode_pieces(pieces)
        return binary_array(ids.view(np.uint8), offsets * _ID_BYTES)


class LibraryEncoder(PieceEncoder):
    """Encodes uncached pieces with the ``tokenizers`` library."""

    def __init__(self, definition: str, memo_bytes: int = CACHE_BYTES):
        super().__init__(memo_bytes)
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_lengths = np.diff(flatten_bytes(token_bytes(definition))[1])

    def encode_pieces(self, pieces: pa.Array) -> TokenIds:
        data, offsets = flatten_bytes(pieces)
        # Call overhead exceeds the cost of a word, so batch adjacent pieces that no token can span.
        joins_previous = find_split_points(data)[offsets]
        joins_previous[::_PIECES_PER_CALL] = joins_previous[-1] = False
        raw = data.tobytes()
        bounds = offsets[~joins_previous].tolist()
        texts = [
            raw[start:end].decode(errors="replace") for start, end in pairwise(bounds)
        ]
        encode = self._tokenizer.encode_batch_fast
        encoded = (encode([text], add_special_tokens=False)[0].ids for text in texts)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return ids, np.searchsorted(
            np.cumsum(self._token_lengths[ids]), offsets, "right"
        )


def build_text_encoder(
    spark: SparkSession,
    tokenizer: str | None = None,
    *,
    end_id: int | None = None,
    kind: type[PieceEncoder] = LibraryEncoder,
) -> Callable[[pa.Array], TokenIds]:
    """Return a function that encodes texts on executors, appending ``end_id`` to each if given."""
    definition = broadcast_tokenizer(spark, tokenizer)

    def encode(texts: pa.Array) -> TokenIds:
        ids, offsets = _get_worker_encoder(kind, definition.value).encode(texts)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    return encode


def tokenize(
    docs: DataFrame,
    tokenizer: str | None = None,
    *,
    end_id: int | None = None,
    kind: type[PieceEncoder] = LibraryEncoder,
) -> DataFrame:
    """Replace each row's ``text`` with its token ``ids``, without a shuffle.

    No special tokens are added except ``end_id``; a special token that appears literally in a text
    is encoded as its own id. A null or empty text yields only ``end_id``, if given.
    """
    encode = build_text_encoder(docs.sparkSession, tokenizer, end_id=end_id, kind=kind)
    return replace_column(
        docs, "text", lambda text: [list_array(*encode(text))], "ids array<int>"
    )


@lru_cache(maxsize=1)
def _get_worker_encoder(kind: type[PieceEncoder], definition: str) -> PieceEncoder:
    return kind(definition)
