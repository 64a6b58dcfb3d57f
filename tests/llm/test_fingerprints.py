from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from bricktape.llm import fingerprints as module
from bricktape.llm.fingerprints import (
    NUM_SAMPLES,
    compute_fingerprints,
    fingerprint_similarity,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def generalised_jaccard(first: str, second: str) -> float:
    a = Counter(first.split())
    b = Counter(second.split())
    return (a & b).total() / (a | b).total()


PAIRS = {
    "half replaced": lambda s: (
        generate_text(s, 300),
        f"{generate_text(s, 150)} {generate_text(s + 999, 150)}",
    ),
    "same words, three times the weight": lambda s: (
        generate_text(s, 50),
        f"{generate_text(s, 50)} " * 3,
    ),
    "few words, uneven weights": lambda s: (
        f"a{s} " * 40 + f"b{s} " * 5,
        f"a{s} b{s} " * 25,
    ),
    "unrelated": lambda s: (
        generate_text(s, 200, 10**9),
        generate_text(s + 999, 200, 10**9),
    ),
}


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    rows = [
        (kind, seed, side, text)
        for kind, make_pair in PAIRS.items()
        for seed in range(100)
        for side, text in enumerate(make_pair(seed))
    ]
    docs = spark.createDataFrame(rows, "kind string, seed int, side int, text string")
    grouped = compute_fingerprints(docs, ["kind", "seed", "side"]).groupBy(
        "kind", "seed"
    )
    pairs = grouped.agg(
        F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")
    )
    rates = dict(
        pairs.groupBy("kind").agg(F.avg(fingerprint_similarity("a", "b"))).collect()
    )
    for kind, make_pair in PAIRS.items():
        expected = mean(generalised_jaccard(*make_pair(seed)) for seed in range(100))
        assert rates[kind] == pytest.approx(expected, abs=0.02), kind


def test_term_pruning_does_not_change_fingerprints(spark, monkeypatch):
    docs = make_documents(
        spark, {n: generate_text(n, 3 * n * n, 50 * n) for n in range(1, 40)}
    )
    with_pruning = sorted(compute_fingerprints(docs, samples=8).collect())
    monkeypatch.setattr(module, "_TAIL", 1e30)
    assert sorted(compute_fingerprints(docs, samples=8).collect()) == with_pruning


def test_edge_case_documents_have_valid_fingerprints(spark):
    rows = compute_fingerprints(make_edge_case_documents(spark)).collect()
    fingerprints = dict(row for row in rows if row.doc_id != 3)
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    assert fingerprints[0] == fingerprints[1] == fingerprints[2] != fingerprints[4]
    assert fingerprints[-5] == fingerprints[8] and (3, fingerprints[4]) in rows
    assert {len(row.fingerprint) for row in rows} == {8 * NUM_SAMPLES}


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    fingerprints = compute_fingerprints(
        spark.range(0).selectExpr("id AS doc_id", "'' AS text"), samples=2
    )
    assert fingerprints.collect() == []
    plan = fingerprints._jdf.queryExecution().analyzed().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
