"""Exact top-k inner-product search using the three-phase uniform threshold (TPUT) algorithm.

See Cao and Wang, "Efficient top-k query calculation in distributed networks". The dimensions are
split into m slices, so a score is the sum of m partial scores, and every shard of the vectors holds
m local score lists for each query.

1. Each shard scores the top entries of its lists and reports the best, along with an upper bound
   for its remaining vectors. The k-th best reported score is a safe cutoff: k vectors reach it.
2. The cutoff is sent to the shards whose upper bound reaches it; the more shards there are, the
   larger the fraction pruned. A vector can only reach the cutoff if some partial score is at least
   cutoff / m, so only the entries that meet this uniform threshold become candidates.
3. The candidates' full scores are computed, and those that reach the cutoff are ranked.

Query blocks are cogrouped with shards in a shuffle; neither side is fully collected or broadcast.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bricktape.llm.arrays import (
    list_parent_indices,
    lengths_to_offsets,
    positions_in_list,
    run_offsets,
)
from bricktape.llm.batches import flatten_values, value_lengths, ship_package
from bricktape.llm.corpus import deduplicate_by_id, hash_partition_id, partition_count
from bricktape.storage.scratch import Workspace

SHARD_ROWS = 1 << 15
QUERY_BLOCK_ROWS = 1 << 15

_MAX_SCORES_PER_BATCH = 1 << 19
_HIT_COLUMNS = ["query_id", "vec_id", "score"]
_SHARD_RESULT_COLUMNS = [*_HIT_COLUMNS, "shard", "best_unseen"]
_INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each ``embedding`` as floor(scale * x), returning ``vec_id`` and ``vector``.

    Embeddings that are null, or contain a null or non-finite component, are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_valid = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    quantized = F.transform(components, lambda x: F.floor(x * scale))
    return embeddings.filter(is_valid).select("vec_id", quantized.alias("vector"))


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    *,
    exclude_self: bool = True,
    slices: int = 2,
    shard_rows: int = SHARD_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and an integer ``vector`` without null components. Ties go to the
    smaller id, and with ``exclude_self`` a query never matches its own id. Shorter vectors are
    zero-padded, and scores are clamped to the int64 range. Rows with a null id or vector are
    dropped, rows are deduplicated by id keeping the greatest vector, and other columns are
    ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    (queries, n_queries), (vectors, n_vectors) = _deduplicate_vectors(
        queries
    ), _deduplicate_vectors(vectors)
    n_blocks = partition_count(n_queries, query_block_rows)
    min_shards = partition_count(spark.sparkContext.defaultParallelism, n_blocks)
    index = _ShardedIndex(
        n_blocks, shards=max(partition_count(n_vectors, shard_rows), min_shards)
    )
    search = _ShardSearch(k, slices, exclude_self)

    queries = queries.toDF("query_id", "query")
    with Workspace(spark) as workspace:
        all_shard_queries = queries.withColumn("shard", _explode_range(index.shards))
        shard_results = workspace.store(
            index.apply(search.heads_of_lists, all_shard_queries, vectors)
        )
        initial_top_k = workspace.store(_rank_top_k(shard_results, k))
        open_shard_queries = queries.join(
            _open_shards(shard_results, initial_top_k, k), "query_id"
        )
        candidates = index.apply(search.above_cutoff, open_shard_queries, vectors)
        return workspace.result(
            _rank_top_k(
                initial_top_k.select(_HIT_COLUMNS)
                .union(candidates.select(_HIT_COLUMNS))
                .distinct(),
                k,
            )
        )


def _open_shards(reports: DataFrame, leaders: DataFrame, k: int) -> DataFrame:
    """Return ``query_id, shard, cutoff`` for shards whose unseen vectors may reach the cutoff.

    A query with fewer than ``k`` rows in ``leaders`` has already been scored against every vector.
    """
    cutoffs = leaders.filter(F.col("rank") == k).select(
        "query_id", F.col("score").alias("cutoff")
    )
    bounds = (
        reports.select("query_id", "shard", "best_unseen")
        .distinct()
        .join(cutoffs, "query_id")
    )
    return bounds.filter(F.col("best_unseen") >= F.col("cutoff")).drop("best_unseen")


def _explode_range(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1)))


def _deduplicate_vectors(df: DataFrame) -> tuple[DataFrame, int]:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return deduplicate_by_id(
        typed.dropna(subset="vector"), "vec_id", prefer=F.desc("vector")
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class _ShardedIndex:
    """Cogroups query blocks with vector shards, routing each query row by its ``shard`` column."""

    blocks: int
    shards: int

    def apply(
        self,
        search: Callable[[pa.Table, pa.Table], pa.Table],
        queries: DataFrame,
        vectors: DataFrame,
    ) -> DataFrame:
        block = hash_partition_id(self.blocks, "query_id")
        shard = hash_partition_id(self.shards, "vec_id")
        left = queries.withColumn("block", block)
        right = vectors.select(
            "*", _explode_range(self.blocks).alias("block"), shard.alias("shard")
        )
        cogrouped = left.groupBy("block", "shard").cogroup(
            right.groupBy("block", "shard")
        )
        schema = ", ".join(f"{name} long" for name in _SHARD_RESULT_COLUMNS)
        return cogrouped.applyInArrow(
            lambda query_block, shard_vectors: search(query_block, shard_vectors),
            schema,
        )


@dataclass(frozen=True)
class _ShardSearch:
    """Searches one shard for one block of queries."""

    k: int
    slices: int
    exclude_self: bool

    def heads_of_lists(self, queries: pa.Table, shard: pa.Table) -> pa.Table:
        """Phase 1: return the best hits among the top entries of each query's score lists."""

        def top_entries_mask(partial_scores: np.ndarray, _: np.ndarray) -> np.ndarray:
            depth = min(self.k + self.exclude_self, partial_scores.shape[2])
            mask = np.zeros(partial_scores.shape[1:], bool)
            for slice_scores in partial_scores:
                top_indices = np.argpartition(slice_scores, -depth, axis=1)[:, -depth:]
                np.put_along_axis(mask, top_indices, True, axis=1)
            return mask

        return self._search(
            queries, shard, np.full(len(queries), _INT64_INFO.min), top_entries_mask
        )

    def above_cutoff(self, queries: pa.Table, shard: pa.Table) -> pa.Table:
        """Phases 2 and 3: return the best hits that reach the uniform threshold in any list."""

        def threshold_mask(
            partial_scores: np.ndarray, cutoffs: np.ndarray
        ) -> np.ndarray:
            thresholds = (cutoffs // self.slices)[:, None]
            return (partial_scores >= thresholds).any(axis=0) | (
                cutoffs == _INT64_INFO.min
            )[:, None]

        return self._search(
            queries, shard, np.asarray(queries["cutoff"]), threshold_mask
        )

    def _search(
        self,
        queries: pa.Table,
        shard: pa.Table,
        cutoffs: np.ndarray,
        select_candidates: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> pa.Table:
        """Score the entries that ``select_candidates`` marks, and keep each query's top ``k``."""
        query_ids = np.asarray(queries["query_id"])
        vec_ids = np.asarray(shard["vec_id"])
        shard_ids = np.asarray(shard["shard"])
        hit_batches = [np.empty((len(_SHARD_RESULT_COLUMNS), 0), np.int64)]
        for batch, partial_scores in self._score_lists(
            queries["query"], shard["vector"]
        ):
            rows, columns = np.nonzero(
                select_candidates(partial_scores, cutoffs[batch])
            )
            scores = _sum_partial_scores(partial_scores[:, rows, columns])
            partial_scores[:, rows, columns] = -np.inf
            bounds = (
                shard_ids[columns],
                _sum_partial_scores(partial_scores.max(axis=2))[rows],
            )
            hits = np.stack([query_ids[batch][rows], vec_ids[columns], scores, *bounds])
            is_self_match = (hits[0] == hits[1]) & self.exclude_self
            hits = hits[:, (scores >= cutoffs[batch][rows]) & ~is_self_match]
            hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
            hit_batches.append(
                hits[:, positions_in_list(run_offsets(hits[0])) < self.k]
            )
        return pa.table(list(np.hstack(hit_batches)), names=_SHARD_RESULT_COLUMNS)

    def _score_lists(
        self, queries: pa.ChunkedArray, vectors: pa.ChunkedArray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each query batch's range and its partial scores, shaped (slice, query, vector)."""
        if not len(queries) or not len(vectors):
            return
        n_dims = int(
            max(value_lengths(queries).max(), value_lengths(vectors).max(), self.slices)
        )
        left = _to_matrix(queries, n_dims)
        right = _to_matrix(vectors, n_dims)
        # Doubles are exact below 2 ** 53. Beyond that, fall back to arbitrary-precision integers.
        score_bound = (
            n_dims * np.abs(left, dtype=float).max() * np.abs(right, dtype=float).max()
        )
        dtype = float if score_bound < 2.0**52 else object
        query_slices = np.array_split(left.astype(dtype), self.slices, axis=1)
        vector_slices = np.array_split(right.astype(dtype).T, self.slices)
        batch_size = max(1, _MAX_SCORES_PER_BATCH // len(vectors))
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            yield batch, np.stack(
                [q[batch] @ v for q, v in zip(query_slices, vector_slices)]
            )


def _sum_partial_scores(partial_scores: np.ndarray) -> np.ndarray:
    return (
        partial_scores.sum(axis=0)
        .clip(_INT64_INFO.min, _INT64_INFO.max)
        .astype(np.int64)
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    offsets = lengths_to_offsets(value_lengths(vectors))
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[list_parent_indices(offsets), positions_in_list(offsets)] = flatten_values(
        vectors
    )
    return matrix
