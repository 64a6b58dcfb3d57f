import random
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from bricktape.llm import queries, top_k
from bricktape.llm.top_k import quantize, top_k_inner_products


def brute_force_top_k(
    vectors: dict, query_ids, k: int, exclude_self: bool = True
) -> list:
    rows = []
    for query_id in sorted(query_ids):
        scores = {
            i: max(
                -(2**63),
                min(2**63 - 1, sum(a * b for a, b in zip(vectors[query_id], vector))),
            )
            for i, vector in vectors.items()
            if i != query_id or not exclude_self
        }
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        rows += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)]
    return rows


def search(spark, vectors: dict, query_ids, k: int, **options) -> list:
    vectors_df = spark.createDataFrame(
        list(vectors.items()), "vec_id long, vector array<long>"
    )
    queries_df = vectors_df.filter(F.col("vec_id").isin(list(query_ids)))
    return sorted(top_k_inner_products(queries_df, vectors_df, k, **options).collect())


def test_sample_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(sample_dir, "embeddings.parquet"))).to_view(
            "embeddings"
        )
        expected = connection.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    assert sorted(queries.nearest_vectors(spark, sample_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(("slices", "exclude_self"), [(1, True), (2, False), (5, True)])
def test_handles_ties_and_duplicate_vectors_across_shards(spark, slices, exclude_self):
    rng = random.Random(slices)
    vectors = {n: [rng.randint(-3, 3) for _ in range(6)] for n in range(400)}
    vectors |= dict.fromkeys(range(0, 400, 3), [2, 2, -1, 0, 3, 1]) | {20: [0] * 6}
    options = {"slices": slices, "shard_rows": 50, "query_block_rows": 15}
    actual = search(
        spark, vectors, range(0, 400, 10), 7, exclude_self=exclude_self, **options
    )
    assert actual == brute_force_top_k(vectors, range(0, 400, 10), 7, exclude_self)


def test_finds_best_match_with_no_maximal_coordinate_and_negative_cutoffs(spark):
    vectors = {n: [100 + n, -150] if n % 2 else [-150, 100 + n] for n in range(2, 40)}
    vectors |= {0: [1, 1], 1: [-2, -2]}
    actual = search(spark, vectors, [0], 3)
    assert actual == brute_force_top_k(vectors, [0], 3) and actual[0] == (0, 1, 1, -4)


def test_prunes_shards_that_cannot_reach_cutoff(spark, monkeypatch):
    rng = random.Random(0)
    original_open_shards = top_k._open_shards
    open_shard_counts = []

    def spy_open_shards(*args):
        open_shard_counts.append(original_open_shards(*args).count())
        return original_open_shards(*args)

    monkeypatch.setattr(top_k, "_open_shards", spy_open_shards)
    vectors = {n: [round(rng.gauss(0, 100)) for _ in range(8)] for n in range(4000)}
    query_ids, num_shards = range(0, 4000, 400), 40
    actual = search(spark, vectors, query_ids, 5, shard_rows=len(vectors) // num_shards)
    assert actual == brute_force_top_k(vectors, query_ids, 5)
    assert open_shard_counts[0] < 0.1 * num_shards * len(query_ids)


@pytest.mark.parametrize("k", [2, 10])
def test_scores_are_exact_for_large_values_and_short_or_empty_vectors(spark, k):
    vectors = {
        0: [2**31 + 1, 1],
        1: [2**31 + 1, 2],
        2: [2**62, 0, 5],
        3: [],
        4: [7],
        5: [-(2**62)],
    }
    assert search(spark, vectors, vectors, k) == brute_force_top_k(vectors, vectors, k)


def test_ignores_invalid_and_duplicate_rows(spark):
    nan, infinity = float("nan"), float("inf")
    rows = [(0, [0.5, -0.0001]), (1, None), (2, [nan, 1.0]), (3, [1.0, -infinity])]
    rows += [(4, [None, 1.0]), (5, [1.0, 1.0]), (5, [1.0, 1.0]), (None, [9.0, 9.0])]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = quantize(embeddings, 1024).withColumns(
        {"shard": F.lit("x"), "score": F.lit("x")}
    )
    actual = sorted(top_k_inner_products(vectors, vectors).collect())
    assert actual == [(0, 1, 5, 511 * 1024), (5, 1, 0, 511 * 1024)]


def test_empty_queries_or_vectors_return_no_rows(spark):
    assert search(spark, {1: [1]}, [], 3) == search(spark, {}, [1], 3) == []
