"""Train a toxicity lexicon from labelled texts.

Spark computes the document frequency of each word and word stem in toxic and clean texts. The terms
most strongly associated with toxic texts become candidates. Many of those merely co-occur with real
insults, so a greedy set cover keeps only terms that cover toxic texts which better terms don't.
Rarer words are accepted with less support if they share a prefix with selected terms. The density
limit is then calibrated to minimize classification errors.
"""

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bricktape.llm.batches import slice_batches, replace_column, ship_package
from bricktape.llm.corpus import Corpus, hash_partition_id
from bricktape.llm.toxicity import (
    ALLOWLIST_PHRASES,
    I_OR_L_WILDCARD,
    Lexicon,
    Matcher,
    normalize_words,
)
from bricktape.operators.dedupe import keep_first
from bricktape.storage.scratch import Workspace


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``max_examples`` and ``max_candidates`` bound what the driver collects."""

    max_examples: int = 20_000
    max_candidates: int = 5_000
    stem_lengths: Sequence[int] = (4, 5, 6)
    # Minimum number of toxic texts a term must cover (raised if that many could occur by chance),
    # and minimum fraction of the texts containing it that must be toxic.
    min_texts: int = 3
    min_precision: float = 0.85
    # A toxic text is covered once it contains this many selected terms.
    terms_per_text: int = 5
    # If two selected terms share a prefix at least this long, other words with it are eligible.
    family_letters: int = 5
    exceptions: Sequence[str] = ALLOWLIST_PHRASES


def fit_lexicon(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Lexicon:
    """Fit a lexicon on ``docs``, using ``labels`` with columns ``doc_id`` and ``toxic`` (1 or 0).

    Trains on at most ``max_examples`` labelled documents, sampled by a hash of the id. Null labels
    are ignored, and an id with both labels is toxic. Without toxic examples the lexicon is empty
    and flags nothing.
    """
    ship_package(docs.sparkSession)
    with Workspace(docs.sparkSession) as workspace:
        examples, metrics = workspace.store_measured(
            _sample_examples(Corpus.of(docs).texts, labels, config.max_examples),
            F.count_if("toxic").alias("toxic"),
        )
        # Among n texts with toxic rate p, the longest toxic run by chance is about log(n) / -log(p).
        toxic_rate = min(0.5, (metrics.toxic + 1) / (metrics.rows + 2))
        chance_support = math.log(metrics.rows + 1) / -math.log(toxic_rate)
        config = replace(
            config, min_texts=max(config.min_texts, math.ceil(chance_support))
        )
        term_stats = workspace.store(_find_candidate_terms(examples, config))

        def build_lexicon(condition: Column) -> Lexicon:
            terms = term_stats.filter(condition).orderBy(
                F.desc("toxic"), F.desc("weight"), "term"
            )
            weights = (
                terms.limit(config.max_candidates).select("term", "weight").collect()
            )
            return Lexicon(dict(weights), config.exceptions)

        candidates = build_lexicon(F.col("toxic") >= config.min_texts)
        term = F.col("term")
        selected = _greedy_set_cover(
            _collect_toxic_doc_ids_by_term(examples, candidates), candidates, config
        )
        has_shared_prefix = term.rlike(
            _build_shared_prefix_pattern(selected, config.family_letters)
        )
        return _calibrate_lexicon(
            build_lexicon(term.isin(selected) | has_shared_prefix), examples
        )


def _sample_examples(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.max("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
    )
    matched_labels = doc_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    # Prefiltering by hash bucket leaves about twice the limit, regardless of the partition count.
    bucket = hash_partition_id(max(matched_labels.count(), 1), "doc_id")
    sample = (
        matched_labels.filter(bucket < 2 * limit).orderBy(bucket, "doc_id").limit(limit)
    )
    # Deduplicate on a bottom-k sketch of word hashes, which also catches most near-duplicates.
    hashes = F.transform(F.split("text", r"\s+"), lambda word: F.xxhash64(word))
    sketch = F.slice(F.sort_array(F.array_distinct(hashes)), 1, 4)
    labelled = texts.join(F.broadcast(sample), "doc_id").withColumn("sketch", sketch)
    return keep_first(labelled, ["sketch", "toxic"], "doc_id").drop("sketch")


def _find_candidate_terms(examples: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return each high-precision ``term``, its ``toxic`` count and smoothed precision ``weight``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            doc_counts, toxic_counts = Counter(), Counter()
            for text, is_toxic in zip(
                batch["text"].to_pylist(), batch["toxic"].to_pylist()
            ):
                terms = _extract_terms(text, config.stem_lengths)
                doc_counts.update(terms)
                toxic_counts.update(terms if is_toxic else ())
            yield pa.record_batch(
                {
                    "term": pa.array(list(doc_counts), pa.string()),
                    "texts": pa.array(list(doc_counts.values()), pa.int64()),
                    "toxic": pa.array(
                        [toxic_counts.get(term, 0) for term in doc_counts], pa.int64()
                    ),
                }
            )

    partial_counts = examples.mapInArrow(
        count_terms, "term string, texts long, toxic long"
    )
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(c).alias(c) for c in ("texts", "toxic"))
    )
    toxic_count = F.col("toxic")
    doc_count = F.col("texts")
    candidates = counts.filter(toxic_count >= config.min_precision * doc_count)
    return candidates.select(
        "term", "toxic", ((toxic_count + 1) / (doc_count + 2)).alias("weight")
    )


def _extract_terms(text: str, stem_lengths: Sequence[int]) -> set[str]:
    words = {word.replace(I_OR_L_WILDCARD, "i") for word in set(normalize_words(text))}
    stems = {word[:n] + "*" for n in stem_lengths for word in words if len(word) >= n}
    return words | stems


def _collect_toxic_doc_ids_by_term(
    examples: DataFrame, candidates: Lexicon
) -> dict[str, list[int]]:
    def match_terms(texts: pa.Array) -> list[pa.Array]:
        matcher = Matcher(candidates)
        hits_per_text = [
            matcher.matches(normalize_words(text)) for text in texts.to_pylist()
        ]
        terms = [list({term for _, term in hits}) for hits in hits_per_text]
        return [pa.array(terms, pa.list_(pa.string()))]

    matched = replace_column(
        examples.filter("toxic"), "text", match_terms, "terms array<string>"
    )
    pairs = matched.select("doc_id", F.explode("terms").alias("term"))
    return dict(pairs.groupBy("term").agg(F.collect_list("doc_id")).collect())


def _greedy_set_cover(
    doc_ids_by_term: dict[str, list[int]], candidates: Lexicon, config: TrainingConfig
) -> list[str]:
    """Choose, again and again, the term that adds most weight to toxic texts that lack evidence.

    Ties go to whole words and then to longer stems, which are less likely to match by chance.
    """
    coverage, selected = Counter(), []

    def count_uncovered(term: str) -> int:
        return sum(
            coverage[doc_id] < config.terms_per_text for doc_id in doc_ids_by_term[term]
        )

    def make_heap_entry(term: str) -> tuple:
        return (
            -count_uncovered(term) * candidates.weights[term],
            term.endswith("*"),
            -len(term),
            term,
        )

    heap = sorted(map(make_heap_entry, doc_ids_by_term))
    while heap:
        term = heap[0][-1]
        if (current := make_heap_entry(term)) != heap[0]:
            heapq.heapreplace(heap, current)
            continue
        heapq.heappop(heap)
        is_new = not any(
            _stem_matches(term, other) or _stem_matches(other, term)
            for other in selected
        )
        if is_new and count_uncovered(term) >= config.min_texts:
            selected.append(term)
            coverage.update(doc_ids_by_term[term])
    return selected


def _stem_matches(stem: str, term: str) -> bool:
    return stem.endswith("*") and term.startswith(stem[:-1])


def _build_shared_prefix_pattern(terms: list[str], min_length: int) -> str:
    """Build a regex for whole words with a prefix of ``min_length`` or more shared by two terms."""
    prefixes = {commonprefix(pair) for pair in pairwise(sorted(terms))}
    alternation = "|".join(
        sorted(re.escape(prefix) for prefix in prefixes if len(prefix) >= min_length)
    )
    return f"^({alternation or '(?!)'})[^*]*$"


def _calibrate_lexicon(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Set the limit to the midpoint between densities that best separates the examples."""

    def compute_densities(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(map(Matcher(lexicon).density, texts.to_pylist()), pa.float64())
        ]

    scored = replace_column(examples, "text", compute_densities, "density double")
    label_balance = F.sum(F.when(F.col("toxic"), 1).otherwise(-1))
    balance_by_density = sorted(
        scored.filter(F.col("density") > 0)
        .groupBy("density")
        .agg(label_balance)
        .collect()
    )
    if not balance_by_density:
        return lexicon
    densities, toxic_minus_clean = np.array(balance_by_density).T
    split_index = int(np.argmin(np.cumsum(toxic_minus_clean) - toxic_minus_clean))
    lower_density = densities[split_index - 1] if split_index else 0.0
    return replace(lexicon, limit=float(lower_density + densities[split_index]) / 2)
