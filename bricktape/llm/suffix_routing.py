"""Partition the suffixes of a corpus so that those with the same prefix are co-located.

A *window* is the first ``length`` bytes of a suffix, and its *anchor* is its minimizer: the minimum
hash of its shorter substrings. Equal windows have equal anchors, as do most adjacent windows. An
anchor's *owner* is the first chunk containing it in the earliest document, and every window is
routed to the owner of its anchor. A copied passage is therefore shuffled as one contiguous excerpt
to its source text. A window whose anchor occurs in no other document cannot be a duplicate and is
not routed at all.

Hashes only determine partitioning. A collision adds work but never changes the result.
"""

from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bricktape.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    list_parent_indices,
    mix64,
    run_offsets,
)
from bricktape.llm.batches import flatten_bytes, ship_package
from bricktape.llm.corpus import hash_partition_id, partition_count
from bricktape.llm.shared_keys import SharedKeyAggregator, Values
from bricktape.llm.suffix_array import byte_words, word_offsets

BLOCK_BYTES = 4 << 20
ANCHORS_PER_PARTITION = 1 << 19

# Number of windows hashed at once; small enough to fit in the CPU cache.
_TILE_SIZE = 1 << 14
_CLAIM_FIELDS = {"doc_id": "long", "chunk": "int", "shared": "boolean"}
_EXCERPTS_SCHEMA = (
    "doc_id long, chunk int, start long, bytes binary, owner_id long, owner_chunk int"
)


def split_into_chunks(
    texts: DataFrame, length: int, windows_per_chunk: int
) -> DataFrame:
    """Return overlapping passages ``doc_id, chunk, start, bytes``; each window is in exactly one."""
    binary_docs = texts.select("doc_id", F.col("text").cast("binary").alias("bytes"))
    last_chunk = F.floor((F.length("bytes") - length) / windows_per_chunk).cast("int")
    chunks = binary_docs.filter(F.length("bytes") >= length).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), last_chunk))
    )
    start = F.col("chunk") * windows_per_chunk
    passage = F.substring("bytes", start + 1, windows_per_chunk + length - 1)
    return chunks.select(
        "doc_id", "chunk", start.cast("long").alias("start"), passage.alias("bytes")
    )


def route_passages(
    passages: DataFrame,
    total_bytes: int,
    *,
    length: int,
    anchor_length: int,
    seed: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the excerpts that may contain duplicates, with ``owner_id`` and ``owner_chunk``.

    Passages are hash-partitioned into evenly sized blocks. Each block emits a candidate owner for
    each of its distinct anchors, and receives the global owner and whether the anchor is shared.
    """
    ship_package(passages.sparkSession)
    estimated_anchors = 2 * total_bytes / (length - anchor_length + 2)
    aggregator = SharedKeyAggregator(
        senders=partition_count(total_bytes, block_bytes),
        partitions=partition_count(estimated_anchors, ANCHORS_PER_PARTITION),
        values=_CLAIM_FIELDS,
        aggregate=_select_anchor_owners,
        matters=itemgetter("shared"),
    )
    router = _PassageRouter(length, anchor_length, seed, aggregator)
    block_id = hash_partition_id(aggregator.senders, "doc_id", "start")
    blocks = passages.withColumn("block", block_id).groupBy("block")
    claims = blocks.applyInArrow(
        lambda rows: router.claim(rows), aggregator.parcel_schema
    )
    cogrouped = blocks.cogroup(aggregator.answers(claims).groupBy("sender"))
    return cogrouped.applyInArrow(
        lambda rows, responses: router.excerpt(rows, responses), _EXCERPTS_SCHEMA
    )


@dataclass(frozen=True)
class _AnchorRuns:
    """Runs of consecutive windows with the same anchor, as byte offsets within a block."""

    key: np.ndarray
    passage: np.ndarray
    first: np.ndarray
    end: np.ndarray


@dataclass(frozen=True)
class _PassageRouter:
    length: int
    anchor_length: int
    seed: int
    owners: SharedKeyAggregator

    def claim(self, block: pa.Table) -> pa.Table:
        """Emit each distinct anchor's block-local owner and whether other documents share it."""
        runs = self._runs(*flatten_bytes(block["bytes"]))
        order = np.argsort(runs.key)
        bounds = run_offsets(runs.key[order])
        passage_indices = runs.passage[order]
        claims = {
            name: np.asarray(block[name])[passage_indices]
            for name in ("doc_id", "chunk")
        }
        local_owners = _select_anchor_owners(
            claims | {"shared": np.zeros(len(order), bool)}, bounds
        )
        return self.owners.send(
            block["block"][0].as_py(), runs.key[order[bounds[:-1]]], local_owners
        )

    def excerpt(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Extract each contiguous range of windows with shared anchors and the same owner."""
        data, offsets = flatten_bytes(block["bytes"])
        runs = self._runs(data, offsets)
        owners = self.owners.receive(responses)
        _, run_to_anchor = np.unique(runs.key, return_inverse=True)
        shared_runs = np.flatnonzero(owners["shared"][run_to_anchor])
        owner_ids, owner_chunks = (
            owners[name][run_to_anchor[shared_runs]] for name in ("doc_id", "chunk")
        )
        contiguous_group_ids = shared_runs - np.arange(len(shared_runs))
        bounds = run_offsets(
            contiguous_group_ids, runs.passage[shared_runs], owner_ids, owner_chunks
        )
        first_runs = shared_runs[bounds[:-1]]
        last_runs = shared_runs[bounds[1:] - 1]
        rows = runs.passage[first_runs]
        starts = runs.first[first_runs]
        ends = runs.end[last_runs]
        raw = data.tobytes()
        spans = zip(starts.tolist(), (ends + self.length - 1).tolist())
        return pa.table(
            {
                "doc_id": np.asarray(block["doc_id"])[rows],
                "chunk": np.asarray(block["chunk"])[rows],
                "start": np.asarray(block["start"])[rows] + starts - offsets[rows],
                "bytes": pa.array(
                    [raw[start:end] for start, end in spans], pa.binary()
                ),
                "owner_id": owner_ids[bounds[:-1]],
                "owner_chunk": owner_chunks[bounds[:-1]],
            }
        )

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> _AnchorRuns:
        anchors = np.zeros(len(data) + 1, np.uint64)
        for start in range(0, len(data) - self.length + 1, _TILE_SIZE):
            tile_anchors = self._anchors(
                data[start : start + _TILE_SIZE + self.length - 1]
            )
            anchors[start : start + len(tile_anchors)] = tile_anchors
        window_ends = offsets[1:] - self.length + 1
        is_run_start = run_start_mask(anchors)
        is_run_start[offsets] = is_run_start[window_ends] = True
        bounds = np.flatnonzero(is_run_start)
        passage_indices = list_parent_indices(np.searchsorted(bounds, offsets))
        valid_runs = np.flatnonzero(bounds[:-1] < window_ends[passage_indices])
        # Minimum hashes skew towards small values, so rehash to spread them evenly over partitions.
        keys = mix64(anchors[bounds[valid_runs]])
        return _AnchorRuns(
            keys,
            passage_indices[valid_runs],
            bounds[valid_runs],
            bounds[valid_runs + 1],
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor of every window fully contained in ``data``."""
        words = byte_words(data, self.anchor_length)
        words += np.uint64(self.seed)
        words *= GOLDEN_GAMMA
        words ^= words >> 29
        min_hashes = np.zeros(len(data) - self.anchor_length + 1, np.uint64)
        for offset in word_offsets(self.anchor_length):
            min_hashes += words[offset : offset + len(min_hashes)]
            min_hashes *= GOLDEN_GAMMA
        width = 1
        target_width = self.length - self.anchor_length + 1
        while width < target_width:
            step = min(width, target_width - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width += step
        return min_hashes


def _select_anchor_owners(claims: Values, bounds: np.ndarray) -> Values:
    """Return each anchor's earliest candidate owner and whether multiple documents contain it."""
    group_starts = bounds[:-1]
    owner_ids = np.minimum.reduceat(claims["doc_id"], group_starts)
    is_later_doc = claims["doc_id"] != np.repeat(owner_ids, np.diff(bounds))
    owner_chunks = np.where(is_later_doc, np.iinfo(np.int32).max, claims["chunk"])
    return {
        "doc_id": owner_ids,
        "chunk": np.minimum.reduceat(owner_chunks, group_starts),
        "shared": np.logical_or.reduceat(is_later_doc | claims["shared"], group_starts),
    }
