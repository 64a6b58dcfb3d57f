"""Toxicity scoring and lexicon training tests. All insults here are synthetic test data."""

import random

import pytest
from pyspark.sql import functions as F

from bricktape.llm import queries
from bricktape.llm.toxicity import (
    LENGTH_PRIOR,
    Lexicon,
    Matcher,
    drop_toxic,
    normalize_words,
    with_toxicity,
)
from bricktape.llm.toxicity_training import TrainingConfig, fit_lexicon
from tests.llm.made_up import make_documents, make_edge_case_documents, generate_text

LEXICON = Lexicon(
    {"idiot": 1.0, "trash": 0.5, "shut up": 2.0, "stupid*": 1.0, "stupidest": 3.0}
)


def matched_weight(text: str, num_words: int) -> float:
    return Matcher(LEXICON).density(text) * (num_words + LENGTH_PRIOR)


@pytest.mark.parametrize(
    "disguised",
    ["IDIOT!", "1d10t", "іdіоt", "ｉｄｉｏｔ", "ιdιοτ", "id\u200biot", "𝐈𝐃𝐈𝐎𝐓"],
)
def test_obfuscated_terms_are_normalized(disguised):
    assert matched_weight(f"you {disguised}", 2) == pytest.approx(1.0)


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("idiotype antitrash", 0),
        ("idiot idiot trash", 2.5),
        ("shut \n UP", 2),
        ("stupidity stupidest", 4),
        ("the trash can is full", 0),
        ("trash trash can trash cannot", 1),
    ],
)
def test_matcher_handles_words_phrases_stems_and_exceptions(text, weight):
    assert matched_weight(text, len(text.split())) == pytest.approx(weight)


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("f1ib fl1b f11b", ["flib", "flib", "flib", "filb"]),
        ("filb", ["filb"]),
        ("fiib fllb f1ab", []),
        ("f1ib va1ve", []),
    ],
)
def test_digit_one_matches_i_or_l_but_letters_remain_distinct(text, terms):
    matcher = Matcher(Lexicon({"flib": 1.0, "filb": 2.0}, exceptions=["flib valve"]))
    assert [term for _, term in matcher.matches(normalize_words(text))] == terms


def test_numbers_and_prices_match_only_literal_terms():
    matcher = Matcher(Lexicon({"sot": 1.0, "ill": 1.0, "4321": 1.0}))
    assert matcher.density("507 rooms at $07.111, and 4322 more") == 0
    assert (
        matcher.density("5o7") == matcher.density("$0t") == matcher.density("4321") > 0
    )


def test_matching_is_accent_sensitive_across_unicode_forms():
    matcher = Matcher(Lexicon({"gráck": 1.0}))
    assert matcher.density("gra\u0301ck") == matcher.density("GRÁCK") > 0
    assert matcher.density("grack") == 0


def test_score_decreases_with_text_length():
    scores = [
        Matcher(LEXICON).score(f"idiot {generate_text(0, num_words)}")
        for num_words in (5, 179, 2000)
    ]
    assert scores[0] > 0.99 and scores[1] == pytest.approx(0.7) and scores[2] < 0.15


def test_edge_case_documents_are_scored_and_filtered_per_row(spark):
    docs = make_edge_case_documents(spark)
    lexicon = Lexicon({"one": 1.0})
    scored = with_toxicity(docs, lexicon).collect()
    assert len(scored) == docs.count()
    assert {row.text for row in scored if row.predicted} == {"one", "ONE"}
    assert {row.score for row in scored if not row.predicted} == {0.0}
    expected = [row for row in docs.collect() if row.text not in ("one", "ONE")]
    assert drop_toxic(docs, lexicon).collect() == expected


def test_lexicon_excludes_words_that_only_cooccur_with_toxic_terms(spark):
    rng = random.Random(0)
    toxic_terms = ["grack", "fnord", "quux"]
    texts = {n: generate_text(n, 60, 10**6) for n in range(200)}
    texts |= {n: " ".join([texts[n], *rng.sample(toxic_terms, 2)]) for n in range(40)}
    texts |= {n: texts[0] for n in range(40, 46)}
    label_rows = [(n, int(n < 46)) for n in texts] + [
        (7, 0),
        (50, None),
        (None, 1),
        (999, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    lexicon = fit_lexicon(
        make_documents(spark, texts), labels, TrainingConfig(max_examples=180)
    )
    assert set(lexicon.weights) == set(toxic_terms)


def test_empty_training_set_flags_nothing(spark):
    empty_docs = make_documents(spark, {})
    lexicon = fit_lexicon(
        empty_docs, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert Matcher(lexicon).score("any text") == 0
    assert with_toxicity(empty_docs, lexicon).collect() == []


def test_held_out_sample_meets_recall_and_false_positive_targets(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    held_out = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.8 and positive_rate_by_label[0] <= 0.01


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = queries.read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    lexicons = [
        queries.train_toxicity_lexicon(spark, data_dir)
        for data_dir in (sample_dir, str(tmp_path))
    ]
    assert lexicons[0] == lexicons[1]
