"""Exact substring deduplication across documents, using a sharded suffix array.

``suffix_routing`` partitions the suffixes so that those with the same first ``length`` bytes (the
same window) are co-located. Each shard sorts its suffixes with the difference-cover algorithm and
compares adjacent prefixes. In a group of equal windows, all but those from the earliest document
are duplicates.

A passage shared by many documents would skew its shard, so that shard is split by salting and the
owner's text is replicated to every part. Windows that match the owner's text are resolved there.
Any other window that is the first occurrence in its part may still have an earlier occurrence in
another part; these unresolved windows go through another pass, partitioned by all their bytes.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bricktape.functions.columns import total
from bricktape.llm import suffix_routing
from bricktape.llm.arrays import list_parent_indices, run_offsets
from bricktape.llm.batches import flatten_bytes
from bricktape.llm.corpus import (
    Corpus,
    quoted_columns,
    hash_partition_id,
    partition_count,
    text_or_empty,
)
from bricktape.llm.suffix_array import shares_prefix_with_previous, build_suffix_array
from bricktape.operators.joins import Lookup
from bricktape.storage.scratch import Workspace

MIN_BYTES = 50
# Small enough for a shard's suffix array to fit in the CPU cache while it is built.
SHARD_BYTES = 128 << 10

_OWNER_COLUMNS = ["owner_id", "owner_chunk"]
_MATCHES_SCHEMA = "doc_id long, chunk int, start long, end long, unsettled binary"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeated_bytes(
    docs: DataFrame, *, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per document.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that also
    occurs in a document with a smaller id. Spans are the maximal removed ranges, sorted, as
    ``start`` and exclusive ``end``. Repeats within a single document are kept, as is any text
    shorter than ``min_bytes``. See ``Corpus`` for how ids are handled. Other columns are ignored.
    """
    corpus = Corpus.of(docs)
    joined = corpus.texts.join(
        find_repeated_spans(corpus, min_bytes, shard_bytes), "doc_id", "left"
    )
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans")
    return joined.select(
        "doc_id", F.col("text").cast("binary").alias("bytes"), spans
    ).select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(F.col("bytes"), F.col("spans")).cast("binary").alias("kept"),
    )


def remove_repeated_passages(
    docs: DataFrame, *, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``docs`` with the spans found by ``remove_repeated_bytes`` removed from ``text``.

    A character partially covered by a span is removed entirely, and a document that becomes empty
    is dropped. All other values, including null texts, are unchanged.
    """
    corpus = Corpus.of(docs)
    joined, annotations = corpus.with_facts(
        find_repeated_spans(corpus, min_bytes, shard_bytes)
    )
    # A one-element array binds the bytes to a lambda variable, so they are not recomputed per span.
    deduplicated_text = F.transform(
        F.array(text_or_empty("text").cast("binary")),
        lambda data: _remove_spans(
            data, _expand_to_char_boundaries(data, annotations.spans)
        ),
    )[0]
    text = F.when(annotations.isNull(), F.col("text")).otherwise(deduplicated_text)
    result = joined.withColumn("text", text).filter(
        annotations.isNull() | (F.col("text") != "")
    )
    return result.select(*quoted_columns(docs))


def find_repeated_spans(
    corpus: Corpus, min_bytes: int, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` to remove for each document that has any."""
    passages = suffix_routing.split_into_chunks(
        corpus.texts, min_bytes, max(1, shard_bytes // 4)
    )
    passage_bytes = corpus.count_bytes()
    anchor_length = max(1, min_bytes // 2 - 1)
    duplicates = None
    with Workspace(passages.sparkSession) as workspace:
        for seed in count():
            excerpts = suffix_routing.route_passages(
                passages,
                passage_bytes,
                length=min_bytes,
                anchor_length=anchor_length,
                seed=seed,
            )
            shards = _assign_shards(workspace, excerpts, shard_bytes).groupBy("shard")
            matches, unresolved_metrics = workspace.store_measured(
                shards.applyInArrow(
                    lambda shard: _compare_suffixes(shard, min_bytes), _MATCHES_SCHEMA
                ),
                total(F.length("unsettled")).alias("bytes"),
            )
            confirmed = matches.filter(F.col("unsettled").isNull())
            duplicates = (
                confirmed if duplicates is None else duplicates.unionByName(confirmed)
            )
            if not unresolved_metrics.bytes:
                return workspace.result(_merge_overlaps(duplicates))
            passages = matches.filter(F.col("unsettled").isNotNull()).select(
                "doc_id", "chunk", "start", F.col("unsettled").alias("bytes")
            )
            passage_bytes, anchor_length = unresolved_metrics.bytes, min_bytes


def _assign_shards(
    workspace: Workspace, excerpts: DataFrame, shard_bytes: int
) -> DataFrame:
    """Assign each excerpt a ``shard``, salting skewed owner keys across several shards."""
    excerpts, metrics = workspace.store_measured(
        excerpts, total(F.length("bytes")).alias("bytes")
    )
    required_parts = F.ceil(F.sum(F.length("bytes")) / shard_bytes).alias("parts")
    skewed_owners = Lookup(
        excerpts.groupBy(*_OWNER_COLUMNS)
        .agg(required_parts)
        .filter(F.col("parts") > 1),
        _OWNER_COLUMNS,
    )

    num_parts = F.coalesce("parts", F.lit(1))
    is_owner = (F.col("doc_id") == F.col("owner_id")) & (
        F.col("chunk") == F.col("owner_chunk")
    )
    salt = hash_partition_id(num_parts, "doc_id", "start")
    target_parts = F.when(is_owner, F.sequence(F.lit(0), num_parts - 1)).otherwise(
        F.array(salt)
    )
    return (
        skewed_owners.attach_to(excerpts, "left")
        .withColumn("part", F.explode(target_parts))
        .select(
            "doc_id",
            "chunk",
            "start",
            "bytes",
            (is_owner | (num_parts == 1)).alias("settles"),
            hash_partition_id(
                partition_count(metrics.bytes, shard_bytes), *_OWNER_COLUMNS, "part"
            ).alias("shard"),
        )
    )


def _compare_suffixes(shard: pa.Table, length: int) -> pa.Table:
    """Return the shard's runs of duplicate windows, and its unresolved runs with their bytes."""
    data, offsets = flatten_bytes(shard["bytes"])
    byte_to_row = list_parent_indices(offsets)
    suffixes = build_suffix_array(data)
    windows = suffixes[suffixes + length <= offsets[1:][byte_to_row[suffixes]]]

    is_group_start = ~shares_prefix_with_previous(data, windows, length)
    group_starts = np.flatnonzero(is_group_start)
    group_ids = is_group_start.cumsum() - 1
    rows = byte_to_row[windows]
    doc_ids = np.asarray(shard["doc_id"])[rows]
    is_duplicate = doc_ids > np.minimum.reduceat(doc_ids, group_starts)[group_ids]
    is_resolved = np.logical_or.reduceat(
        np.asarray(shard["settles"])[rows], group_starts
    )[group_ids]
    duplicate_mask, unresolved_mask = np.zeros((2, len(data)), bool)
    duplicate_mask[windows], unresolved_mask[windows] = is_duplicate, ~(
        is_duplicate | is_resolved
    )

    bounds = run_offsets(byte_to_row, duplicate_mask, unresolved_mask)
    runs = np.flatnonzero((duplicate_mask | unresolved_mask)[bounds[:-1]])
    starts = bounds[runs]
    ends = bounds[runs + 1] + length - 1
    matches = shard.select(["doc_id", "chunk", "start"]).take(byte_to_row[starts])
    shift = np.asarray(matches["start"]) - offsets[byte_to_row[starts]]
    unresolved_bytes = [
        data[start:end].tobytes() if unresolved_mask[start] else None
        for start, end in zip(starts, ends)
    ]
    return pa.table(
        {
            "doc_id": matches["doc_id"],
            "chunk": matches["chunk"],
            "start": starts + shift,
            "end": ends + shift,
            "unsettled": pa.array(unresolved_bytes, pa.binary()),
        }
    )


def _merge_overlaps(duplicates: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    runs = (
        duplicates.withColumn("opens_run", is_run_start)
        .withColumn("run", F.count_if("opens_run").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    return runs.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the sorted spans into a string, without validating UTF-8."""
    starts = F.concat(F.array(F.lit(0)), spans["end"].cast("array<int>"))
    ends = F.concat(spans["start"].cast("array<int>"), F.array(F.length(data)))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "")


def _expand_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Expand each span so that both ends fall on UTF-8 character boundaries."""

    def is_continuation_byte(position: Column) -> Column:
        return F.substring(data, position.cast("int") + 1, 1).between(b"\x80", b"\xbf")

    def find_boundary(position: Column, step: int) -> Column:
        candidates = [position + step * distance for distance in range(4)]
        return F.coalesce(
            *(F.when(~is_continuation_byte(pos), pos) for pos in candidates), position
        )

    return F.transform(
        spans,
        lambda span: F.struct(
            find_boundary(span["start"], -1).alias("start"),
            find_boundary(span["end"], 1).alias("end"),
        ),
    )
