import random
import re
from itertools import combinations

import numpy as np
import pytest

from bricktape.llm import near_duplicates, queries
from bricktape.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets
from bricktape.llm.components import connected_components, union_find
from bricktape.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from bricktape.llm.superminhash import compute_signatures
from bricktape.storage.scratch import Workspace
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(texts: dict, n: int) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingles[doc_id] = {
            b" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))
        }
        shingles[doc_id].discard(b"")
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if x and 4 * len(x) <= 5 * len(y) and 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    roots = reference_connected_components(shingles, edges)
    return {i: (i, len(shingles[i]), root, root == i) for i, root in roots.items()}


def reference_signature(elements: np.ndarray, size: int) -> list[int]:
    """Compute a SuperMinHash signature from each element's full permutation (no early stopping)."""
    signature = [2**64 - 1] * size
    for element in elements:
        permutation = list(range(size))
        draws = mix64(element + GOLDEN_GAMMA * np.arange(1, size + 1, dtype=np.uint64))
        for rank, draw in enumerate(draws.tolist()):
            swap_index = rank + ((draw >> 32) * (size - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | draw % 2**32
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    offsets = lengths_to_offsets(np.array([1, 0, 2, 7, 40, 300]))
    elements = mix64(np.arange(offsets[-1], dtype=np.uint64))
    expected = [
        reference_signature(element_set, 16)
        for element_set in np.split(elements, offsets[1:-1])
    ]
    assert compute_signatures(elements, offsets, 16).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = mix64(np.arange(2000 * 40, dtype=np.uint64)).reshape(2000, 40)
    offsets = np.arange(2001) * 30
    left, right = (
        compute_signatures(x.ravel(), offsets, 128)
        for x in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


def test_union_find_matches_reference():
    edges = np.random.default_rng(0).integers(0, 300, (2, 220))
    assert dict(enumerate(union_find(300, *edges))) == reference_connected_components(
        range(300), edges.T
    )


def test_connected_components_merges_chains_and_stars_across_tasks(spark):
    shuffled = random.Random(0).sample(range(1000, 1200), 200)
    edges = [(n, n + 1) for n in range(200)] + list(zip(shuffled, shuffled[1:]))
    edges += [(n, 5000) for n in range(4800, 4990)] + [(7000, 7000)]
    with Workspace(spark) as workspace:
        edges_df = spark.createDataFrame(edges, "a long, b long")
        actual = dict(
            connected_components(edges_df, workspace, links_per_task=100).collect()
        )
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_sample_groups_match_brute_force(spark, sample_dir, sample_texts):
    actual = collect_by_id(queries.near_duplicate_components(spark, sample_dir))
    assert actual == brute_force_duplicate_groups(sample_texts, 4)


def test_skewed_buckets_chains_and_threshold_boundary_match_brute_force(spark):
    base_text = generate_text(1, 200)
    boilerplate = generate_text(2, 80)
    texts = {n: apply_random_edits(base_text, n, n % 8) for n in range(300)}
    texts |= {
        300 + n: f"{boilerplate} {generate_text(n // 2 + 10, 8 + n % 40)}"
        for n in range(300)
    }
    texts[699] = generate_text(3, 200)
    for n in range(698, 660, -1):
        texts[n] = apply_random_edits(texts[n + 1], n, 4)
    # One pair is exactly at the 0.8 Jaccard threshold; the other is one shingle below it.
    texts |= {
        700: generate_text(4, 103),
        701: generate_text(4, 83),
        702: generate_text(5, 103),
        703: generate_text(5, 82),
    }
    actual = collect_by_id(
        find_near_duplicate_groups(
            make_documents(spark, texts), SimilarityConfig(shingle_words=4)
        )
    )
    assert actual == brute_force_duplicate_groups(texts, 4)
    assert [actual[n].component_id for n in (699, 701, 703)] == [661, 700, 703]


def test_finds_pairs_of_non_hub_documents_with_single_band(spark):
    shared_prefix = generate_text(1, 300)
    texts = {
        n: f"{shared_prefix} {generate_text(n // 2 + 10, 50 + n % 2)}"
        for n in range(60)
    }
    single_band = SimilarityConfig(bands=1, rows_per_band=1)
    assert collect_by_id(
        find_near_duplicate_groups(make_documents(spark, texts), single_band)
    ) == brute_force_duplicate_groups(texts, 5)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(bands=1, rows_per_band=1)]
)
def test_splitting_hubs_and_frequent_shingles_preserves_groups(
    spark, monkeypatch, similarity
):
    base_text = generate_text(1, 300)
    texts = {n: apply_random_edits(base_text, n, n % 9) for n in range(90)}
    texts |= {
        100 + n: f"{base_text} {generate_text(n // 2 + 10, 80 + n % 2)}"
        for n in range(30)
    }
    expected = collect_by_id(
        find_near_duplicate_groups(make_documents(spark, texts), similarity)
    )
    monkeypatch.setattr(near_duplicates, "DOCUMENTS_PER_PART", 1)
    assert (
        collect_by_id(
            find_near_duplicate_groups(make_documents(spark, texts), similarity)
        )
        == expected
    )


def test_deduplication_preserves_columns_and_empty_texts(spark):
    docs = make_edge_case_documents(spark)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert {i: row.text for i, row in collect_by_id(deduplicated).items()} == {
        i: text for i, text in EDGE_CASE_TEXTS.items() if i not in (4, 8)
    }


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, {})).collect() == []
