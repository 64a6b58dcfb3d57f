"""Read and write token ids as ORC files, with one row per document, sorted by ``doc_id``.

ORC stores the ids of a stripe as one run-length encoded integer stream. Stripes are read in
parallel, and their statistics, row indexes and Bloom filters on ``doc_id`` let a reader skip to
the few row groups that may contain a requested document.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bricktape.llm.batches import slice_batches, list_array, ship_package
from bricktape.llm.corpus import Corpus, partition_count
from bricktape.llm.tokenizing import build_text_encoder
from bricktape.storage import files

DOCUMENTS_PER_SHARD = 50_000
# Limits the size of the shard offset table, which is computed in a single task and broadcast.
MAX_SHARDS = 1_000_000

_ROWS_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings that control the granularity of file splits and data skipping."""

    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1000
    bloom_filter_error: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        return {
            "compression": self.compression,
            # This format version uses run-length encoding v2 for integers.
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(self.rows_per_index_entry),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_index_entry),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_filter_error),
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    *,
    end_id: int,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each document, append ``end_id``, and write it under the new directory ``path``.

    Each file in ``path/documents`` holds one ``doc_id`` range, and file names sort in range order.
    ``path/shards`` stores each file's starting token offset. It is written last, so a readable
    directory is complete. A null or empty text is stored as just ``end_id``. See ``Corpus`` for how
    document ids are handled. Other columns are ignored.
    """
    spark, corpus = docs.sparkSession, Corpus.of(docs)
    ship_package(spark)
    encode = build_text_encoder(spark, tokenizer, end_id=end_id)

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in slice_batches(batches, "text"):
            ids, offsets = encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "start_in_shard": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)

    num_shards = max(
        partition_count(corpus.size, documents_per_shard),
        spark.sparkContext.defaultParallelism,
    )
    partitioned = corpus.texts.repartitionByRange(min(num_shards, MAX_SHARDS), "doc_id")
    rows = partitioned.sortWithinPartitions("doc_id").mapInArrow(
        encode_shard, _ROWS_SCHEMA
    )
    rows.write.options(**layout.options()).orc(files.join(path, "documents"))

    shard_sizes = (
        _read_stored_rows(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    shard_start = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        files.join(path, "shards")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.

    A filter on ``doc_id`` is pushed down to the ORC indexes.
    """
    shards = spark.read.schema(_SHARDS_SCHEMA).orc(files.join(path, "shards"))
    start = (F.col("shard_start") + F.col("start_in_shard")).alias("start")
    rows = _read_stored_rows(spark, path).join(F.broadcast(shards), "shard")
    return rows.select("doc_id", start, "n_tokens", "ids")


def _read_stored_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_ROWS_SCHEMA).orc(files.join(path, "documents"))
