"""Stupid-backoff language-model scores from n-gram counts over a whole corpus.

See Brants et al., "Large language models in machine translation". A word's score is the count of
the longest known n-gram that ends with it divided by the count of that n-gram's context, times
``alpha`` for each backoff to a shorter context.

For each order, the documents' n-grams are exploded, summed into a hash-partitioned count table,
and joined back to that table; the scores are then summed per document. The exploded n-grams
are pre-aggregated within blocks of documents and shuffled as lists; see ``shared_keys``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bricktape.functions.columns import total
from bricktape.llm.arrays import (
    list_parent_indices,
    positions_in_list,
    run_offsets,
    stable_argsort,
)
from bricktape.llm.batches import list_array, ship_package
from bricktape.llm.corpus import Corpus, hash_partition_id, partition_count
from bricktape.llm.shared_keys import SharedKeyAggregator, Values
from bricktape.llm.words import count_words, hash_ngrams, hash_words
from bricktape.storage.scratch import Workspace

BLOCK_BYTES = 2 << 20
# Bytes of input text per partition of the count table, for a single n-gram order.
PARTITION_BYTES = 6 << 20

_BLOCKS_SCHEMA = "block long, n_words long, doc_ids array<long>, texts array<string>"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backoffs long, n_unknown long, log10_score double"
)
# Each block is one large row, so the Parquet writer must check the row group size after every row.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def compute_backoff_scores(
    docs: DataFrame,
    training: DataFrame | None = None,
    *,
    order: int = 3,
    alpha: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Score each document using n-gram counts from ``training``, or else from all other documents.

    Without ``training``, counts are leave-one-out so that a document does not predict itself.
    The result has ``doc_id``, ``n_words``, ``n_backoffs`` (context words dropped),
    ``n_unknown`` (out-of-vocabulary words, which score 1 / (training words + 1)), the summed
    ``log10_score`` and the per-word ``perplexity``, which is higher for less typical text.

    The first words of a text are scored with the available context. Text that is null or has no
    words scores 0 and has a null perplexity. N-grams are identified by 64-bit hashes. Null and
    duplicate ids are handled as in ``Corpus``, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    with Workspace(docs.sparkSession) as workspace:
        train_blocks = eval_blocks = _store_blocks(docs, 0, block_bytes, workspace)
        if training is not None:
            train_blocks = _store_blocks(
                training, eval_blocks.end, block_bytes, workspace
            )
        # With leave-one-out counts, an n-gram that occurs only once can never match.
        min_count = 2 if training is None else 1
        aggregator = SharedKeyAggregator(
            senders=train_blocks.end,
            partitions=partition_count(train_blocks.end * block_bytes, partition_bytes),
            values={"count": "long"},
            aggregate=_sum_counts,
            matters=lambda entries: entries["count"] >= min_count,
        )
        count_dfs = []
        for n in range(order, 0, -1):
            ngrams = _count_block_ngrams(train_blocks.rows, n, aggregator, weight=1)
            if training is not None:
                ngrams = ngrams.union(
                    _count_block_ngrams(eval_blocks.rows, n, aggregator, weight=0)
                )
            joined = aggregator.answers(ngrams).filter(
                F.col("sender") < eval_blocks.end
            )
            count_dfs.append(workspace.store(joined).withColumn("n", F.lit(n)))

        scorer = _BackoffScorer(
            aggregator, order, alpha, train_blocks.words, leave_own_out=training is None
        )
        counts = reduce(DataFrame.union, count_dfs).groupBy("sender")
        scores = eval_blocks.rows.groupBy("block").cogroup(counts)
        scores = workspace.result(
            scores.applyInArrow(lambda a, b: scorer.score(a, b), _SCORES_SCHEMA)
        )
    mean_log_score = F.try_divide("log10_score", "n_words")
    return scores.withColumn("perplexity", F.pow(10.0, -mean_log_score))


@dataclass(frozen=True)
class _CorpusBlocks:
    """A corpus stored as one row per block; ``end`` is the exclusive upper bound on block ids."""

    rows: DataFrame
    end: int
    words: int


def _store_blocks(
    docs: DataFrame, first_block: int, block_bytes: int, workspace: Workspace
) -> _CorpusBlocks:
    corpus = Corpus.of(docs)
    # Add a fixed overhead per document so that blocks of empty texts are also bounded in size.
    num_blocks = partition_count(corpus.count_bytes() + 64 * corpus.size, block_bytes)

    def pack_block(rows: pa.Table) -> pa.Table:
        offsets = np.array([0, len(rows)])
        doc_ids, texts = (
            list_array(rows[c].combine_chunks(), offsets) for c in ("doc_id", "text")
        )
        metadata = {"block": rows["block"][:1], "n_words": [count_words(texts.values)]}
        return pa.table(metadata | {"doc_ids": doc_ids, "texts": texts})

    assigned = corpus.texts.withColumn(
        "block", first_block + hash_partition_id(num_blocks, "doc_id")
    )
    rows = workspace.store(
        assigned.groupBy("block").applyInArrow(pack_block, _BLOCKS_SCHEMA),
        _LARGE_ROW_PARQUET_OPTIONS,
    )
    return _CorpusBlocks(
        rows, first_block + num_blocks, words=rows.agg(total("n_words")).first()[0]
    )


def _count_block_ngrams(
    blocks: DataFrame, n: int, aggregator: SharedKeyAggregator, weight: int
) -> DataFrame:
    """Return each block's distinct n-grams, with their counts multiplied by ``weight``."""

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, texts in zip(batch["block"].to_pylist(), batch["texts"]):
                words, offsets = hash_words(texts.values)
                ngrams = np.sort(
                    hash_ngrams(words, offsets, n)[positions_in_list(offsets) >= n - 1]
                )
                runs = run_offsets(ngrams)
                counts = {"count": np.diff(runs) * weight}
                yield from aggregator.send(
                    block_id, ngrams[runs[:-1]], counts
                ).to_batches()

    return blocks.select("block", "texts").mapInArrow(
        count_ngrams, aggregator.parcel_schema
    )


def _sum_counts(entries: Values, runs: np.ndarray) -> Values:
    return {"count": np.add.reduceat(entries["count"], runs[:-1])}


@dataclass(frozen=True)
class _BackoffScorer:
    table: SharedKeyAggregator
    order: int
    alpha: float
    counted_words: int
    leave_own_out: bool

    def score(self, block: pa.Table, ngram_counts: pa.Table) -> pa.Table:
        words, offsets = hash_words(block["texts"][0].values)
        doc_indices = list_parent_indices(offsets)
        positions = positions_in_list(offsets)
        doc_lengths = np.diff(offsets)
        context_counts = (
            self.counted_words - doc_lengths[doc_indices] * self.leave_own_out
        )
        ratios = 1 / (context_counts + 1)
        matched_order = np.zeros(len(words), np.int64)
        for n in range(1, self.order + 1):
            ends = np.flatnonzero(positions >= n - 1)
            corpus_counts = self.table.receive(
                ngram_counts.filter(np.asarray(ngram_counts["n"]) == n)
            )["count"]
            ngrams = hash_ngrams(words, offsets, n)
            counts = np.zeros(len(words), np.int64)
            counts[ends] = self._counts_at(
                ngrams[ends], doc_indices[ends], corpus_counts
            )
            known = np.flatnonzero(counts)
            ratios[known], matched_order[known] = (
                counts[known] / np.maximum(context_counts[known], 1),
                n,
            )
            context_counts = np.roll(counts, 1)

        backoffs = np.minimum(positions + 1, self.order) - np.maximum(matched_order, 1)
        log_scores = np.log10(ratios) + backoffs * np.log10(self.alpha)

        def sum_by_document(values: np.ndarray, dtype: type) -> np.ndarray:
            return np.bincount(doc_indices, values, len(doc_lengths)).astype(dtype)

        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "n_words": doc_lengths,
                "n_backoffs": sum_by_document(backoffs, np.int64),
                "n_unknown": sum_by_document(matched_order == 0, np.int64),
                "log10_score": sum_by_document(log_scores, np.float64),
            }
        )

    def _counts_at(
        self, ngrams: np.ndarray, doc_indices: np.ndarray, corpus_counts: np.ndarray
    ) -> np.ndarray:
        """Map the counts of a block's distinct n-grams, given in hash order, to each occurrence."""
        order = stable_argsort(ngrams)
        sorted_ngrams = ngrams[order]
        counts = np.repeat(corpus_counts, np.diff(run_offsets(sorted_ngrams)))
        if self.leave_own_out:
            in_doc_counts = np.diff(run_offsets(sorted_ngrams, doc_indices[order]))
            counts = np.maximum(counts - np.repeat(in_doc_counts, in_doc_counts), 0)
        counts_in_text_order = np.empty_like(counts)
        counts_in_text_order[order] = counts
        return counts_in_text_order
