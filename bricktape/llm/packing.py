"""Pack documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the sum-of-squares algorithm for bin packing") considers only the
number of partially filled sequences at each fill level. It places each chunk so as to minimize the
sum of the squared counts. This keeps a range of remaining capacities available, so later chunks
are likely to find an exact fit.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bricktape.llm.arrays import (
    list_parent_indices,
    lengths_to_offsets,
    positions_in_list,
)
from bricktape.llm.batches import slice_batches, list_array, ship_package
from bricktape.llm.corpus import Corpus, hash_partition_id, partition_count
from bricktape.llm.digests import crc32_of_lists
from bricktape.llm.tokenizing import build_text_encoder

SEQUENCE_LENGTH = 2048
# Each stream ends with a few partially filled sequences, so longer streams reduce padding overhead.
DOCUMENTS_PER_STREAM = 25_000

_PIECES_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    *,
    end_id: int,
    window: int = SEQUENCE_LENGTH,
    with_ids: bool = True,
    documents_per_stream: int = DOCUMENTS_PER_STREAM,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences.

    Only documents longer than ``window`` are split, into full-length chunks and a remainder. Each
    output row is a chunk with its ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, the checksum ``ids_crc32``, the token ``ids`` if ``with_ids`` is set, and
    its ``sequence_id`` and ``offset``. Chunks are contiguous from offset 0; sequence IDs may have
    gaps.

    Documents are hash-partitioned into streams that are packed independently. Chunks are sorted by
    descending length and then by ID, which needs about a third of the padding of a random order and
    makes the result independent of input partitioning and retries. Null or empty text produces a
    single-token chunk. See ``Corpus`` for ID handling. Other columns are ignored.
    """
    corpus = Corpus.of(docs)
    chunks = _tokenize_and_split(corpus.texts, tokenizer, end_id, window, with_ids)
    return _assign_to_sequences(
        chunks, window, partition_count(corpus.size, documents_per_stream)
    )


def build_padded_sequences(
    chunks: DataFrame, *, pad_id: int, window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the chunks from ``pack_documents`` into padded training sequences.

    Each ``sequence_id`` has its token ``ids``, padded to ``window`` with ``pad_id``, and the
    ordered ``doc_ids`` and ``lengths`` of its chunks for masking cross-document attention.
    Each group has at most ``window`` chunks, and empty input produces no rows.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = F.flatten("pieces.ids")
    padding = F.array_repeat(F.lit(pad_id), window - F.size(token_ids))
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.concat(token_ids, padding).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


class SumOfSquaresPacker:
    """Bin packer for a single stream that tracks partially filled sequences by fill level."""

    def __init__(self, window: int):
        self._window = window
        self._counts = np.zeros(window, np.int32)
        self._windows_at: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return the sequence index and the chunk's offset."""
        fill_level = self._best_level(length)
        if fill_level:
            sequence_index = self._windows_at[fill_level].pop()
            self._counts[fill_level] -= 1
        else:
            sequence_index = self._opened
            self._opened += 1
        if fill_level + length < self._window:
            self._windows_at[fill_level + length].append(sequence_index)
            self._counts[fill_level + length] += 1
        return sequence_index, fill_level

    def _best_level(self, length: int) -> int:
        """Return the fill level that minimizes the sum of squares, or 0 to start a new sequence.

        Removing a sequence from a level with count n lowers the sum by 2n - 1, and adding one
        raises it by 2n + 1. Empty and full sequences aren't counted. Ties go to the highest level.
        """
        max_level = self._window - length
        source_counts = self._counts[: max_level + 1]
        cost_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        cost_delta[0] = 0
        cost_delta[:max_level] += 2 * self._counts[length:] + 1
        return max_level - int(cost_delta[::-1].argmin())


def _tokenize_and_split(
    texts: DataFrame, tokenizer: str | None, end_id: int, window: int, with_ids: bool
) -> DataFrame:
    ship_package(texts.sparkSession)
    encode = build_text_encoder(texts.sparkSession, tokenizer, end_id=end_id)

    def split_into_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            token_ids, offsets = encode(batch["text"])
            token_counts = np.diff(offsets)
            chunk_offsets = lengths_to_offsets(-(-token_counts // window))
            doc_indices = list_parent_indices(chunk_offsets)
            starts = window * positions_in_list(chunk_offsets)
            bounds = np.append(offsets[doc_indices] + starts, len(token_ids))
            chunk_tokens = list_array(token_ids, bounds)
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": np.diff(bounds),
                "ids_crc32": crc32_of_lists(chunk_tokens),
                "doc_tokens": token_counts[doc_indices],
            }
            yield pa.record_batch(
                columns | {"ids": chunk_tokens} if with_ids else columns
            )

    return texts.mapInArrow(
        split_into_chunks,
        f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA,
    )


def _assign_to_sequences(chunks: DataFrame, window: int, num_streams: int) -> DataFrame:
    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream, packer = None, None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            rows = zip(batch["stream"].to_pylist(), batch["length"].to_pylist())
            for row_index, (stream, length) in enumerate(rows):
                if stream != current_stream:
                    current_stream = stream
                    packer = SumOfSquaresPacker(window)
                sequence_index, offset = packer.place(length)
                assignments[:, row_index] = (
                    sequence_index * num_streams + stream,
                    offset,
                )
            output_batch = batch.drop_columns("stream").append_column(
                "sequence_id", pa.array(assignments[0])
            )
            yield output_batch.append_column("offset", pa.array(assignments[1]))

    chunks_with_stream = chunks.withColumn(
        "stream", hash_partition_id(num_streams, "doc_id").cast("int")
    )
    sorted_chunks = chunks_with_stream.repartitionById(
        num_streams, "stream"
    ).sortWithinPartitions("stream", F.desc("length"), "doc_id", "start")
    assignment_schema = StructType.fromDDL("sequence_id long, offset long")
    return sorted_chunks.mapInArrow(
        pack_partition, StructType([*chunks.schema, *assignment_schema])
    )
