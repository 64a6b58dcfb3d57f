from collections import Counter
from math import log10

import pytest

from bricktape.llm import queries
from bricktape.llm.backoff import compute_backoff_scores
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple((text or "").encode().lower().split())


def count_ngrams(texts, order: int) -> Counter:
    """Count n-grams up to ``order``. The empty n-gram holds the total word count."""
    return Counter(
        words[end - n : end]
        for words in map(words_of, texts)
        for n in range(order + 1)
        for end in range(max(n, 1), len(words) + 1)
    )


def reference_backoff_score(
    text: str | None, counts: Counter, held_out: Counter, order: int
) -> tuple:
    words = words_of(text)
    n_backoffs = 0
    n_unknown = 0
    score = 0.0
    for end in range(1, len(words) + 1):
        ngram = words[max(0, end - order) : end]
        while len(ngram) > 1 and counts[ngram] == held_out[ngram]:
            ngram, n_backoffs = ngram[1:], n_backoffs + 1
        count = counts[ngram] - held_out[ngram]
        context_count = counts[ngram[:-1]] - held_out[ngram[:-1]]
        n_unknown += not count
        score += log10(count / context_count if count else 1 / (context_count + 1))
    return len(words), n_backoffs, n_unknown, score + n_backoffs * log10(0.4)


def assert_leave_one_out_scores(actual: dict, texts: dict, order: int) -> None:
    counts = count_ngrams(texts.values(), order)
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        expected = reference_backoff_score(
            text, counts, count_ngrams([text], order), order
        )
        assert actual[doc_id][1:5] == pytest.approx(expected), doc_id


def test_score_matches_hand_computed_example(spark):
    train_docs = make_documents(spark, {1: "a b c", 2: "a b d b c"})
    row = compute_backoff_scores(
        make_documents(spark, {7: "A b c d x"}), train_docs
    ).first()
    score = 2 / 8 * 2 / 2 * 1 / 2 * (0.4**2 * 1 / 8) * (0.4**2 * 1 / 9)
    assert tuple(row) == pytest.approx((7, 5, 4, 1, log10(score), score ** (-1 / 5)))


def test_sample_scores_match_in_memory_reference(spark, sample_dir, sample_texts):
    actual = collect_by_id(queries.language_model_scores(spark, sample_dir))
    assert_leave_one_out_scores(actual, sample_texts, 3)


@pytest.mark.parametrize("order", [1, 4])
def test_scores_skewed_ngrams_across_many_blocks_and_partitions(spark, order):
    texts = {
        n: generate_text(n, n % 40, 12) + " again and again" * (n % 9)
        for n in range(150)
    }
    docs = make_documents(spark, texts)
    actual = compute_backoff_scores(
        docs, order=order, block_bytes=900, partition_bytes=700
    )
    assert_leave_one_out_scores(collect_by_id(actual), texts, order)


def test_scores_edge_case_documents(spark):
    actual = collect_by_id(
        compute_backoff_scores(make_edge_case_documents(spark), block_bytes=10_000)
    )
    assert_leave_one_out_scores(actual, EDGE_CASE_TEXTS, 3)
    assert actual[0].perplexity is None


def test_handles_empty_input_or_training_set(spark):
    empty_docs = make_documents(spark, {})
    single_doc = make_documents(spark, {1: "a b"})
    assert compute_backoff_scores(empty_docs).collect() == []
    assert (
        compute_backoff_scores(single_doc, empty_docs, order=2).first().n_unknown == 2
    )
