"""Corpus pipeline tests. The toxic terms in these documents are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.test_packing import assert_valid_packing

CLEAN_DOCS = {n: generate_text(n, 100, 10**6) for n in range(100, 160)}
TOXIC_DOCS = {n: f"grack {generate_text(n, 50, 10**6)} fnord" for n in range(200, 220)}
NEAR_DUPLICATE_TEXT = apply_random_edits(CLEAN_DOCS[100], 0, 1)
REPEATED_PASSAGE_TEXT = f"before|{CLEAN_DOCS[101][:300]}|after"


def write_documents(spark, data_dir, docs) -> str:
    docs.withColumn("n_chars", F.length("text")).write.parquet(
        str(data_dir / "documents.parquet")
    )
    label_rows = [(n, int(n in TOXIC_DOCS)) for n in [*CLEAN_DOCS, *TOXIC_DOCS][:-5]]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    labels.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    synthetic_docs = make_documents(
        spark,
        CLEAN_DOCS
        | TOXIC_DOCS
        | {300: NEAR_DUPLICATE_TEXT, 301: REPEATED_PASSAGE_TEXT},
    )
    docs = make_edge_case_documents(spark).unionByName(
        synthetic_docs, allowMissingColumns=True
    )
    return write_documents(spark, tmp_path_factory.mktemp("corpus"), docs)


def test_each_stage_processes_previous_stage_output(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, removed_ids = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row.doc_id for row in docs.collect()}
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        removed_ids.append(input_ids - {row.doc_id for row in docs.collect()})
        assert docs.columns == columns
    assert removed_ids == [set(TOXIC_DOCS), {None, 4, 8, 300}, set()]
    assert docs.filter("doc_id = 301").select("text", "n_chars").first() == (
        "before||after",
        13,
    )


def test_pipeline_packs_only_cleaned_texts(spark, folder, library_ids):
    retained_texts = {
        i: text for i, text in EDGE_CASE_TEXTS.items() if i not in (4, 8)
    } | CLEAN_DOCS
    tokens_by_doc = {
        i: [*library_ids(text), 1]
        for i, text in (retained_texts | {301: "before||after"}).items()
    }
    assert_valid_packing(
        corpus_pipeline.run(spark, folder).collect(), tokens_by_doc, 2048
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    data_dir = write_documents(spark, tmp_path, make_documents(spark, {}))
    assert corpus_pipeline.run(spark, data_dir).collect() == []
