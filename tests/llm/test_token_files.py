import struct
import zlib

import pyarrow.orc as orc
import pytest
from pyspark.errors import AnalysisException

from bricktape.llm import queries
from bricktape.llm.token_files import OrcLayout, read_token_files, write_token_files
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def reference_token_rows(texts: dict, tokenize, end_id: int) -> dict:
    rows, start = {}, 0
    for doc_id in sorted(texts):
        token_ids = [*tokenize(texts[doc_id]), end_id]
        rows[doc_id] = (doc_id, start, len(token_ids), token_ids)
        start += len(token_ids)
    return rows


def rows_scanned(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_stored_sample_tokens_match_reference_tokenizer(
    spark, sample_dir, sample_texts, library_ids
):
    expected = {
        i: (
            i,
            start,
            num_tokens,
            zlib.crc32(struct.pack(f"<{num_tokens}I", *token_ids)),
        )
        for i, start, num_tokens, token_ids in reference_token_rows(
            sample_texts, library_ids, 0
        ).values()
    }
    assert collect_by_id(queries.stored_token_ids(spark, sample_dir)) == expected


def test_edge_case_documents_round_trip_and_overwrite_is_rejected(
    spark, tmp_path, library_ids
):
    write_token_files(
        make_edge_case_documents(spark),
        str(tmp_path),
        end_id=70_000,
        documents_per_shard=2,
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_documents(spark, {1: "other"}), str(tmp_path), end_id=0)
    actual = collect_by_id(read_token_files(spark, str(tmp_path)))
    assert actual == reference_token_rows(EDGE_CASE_TEXTS, library_ids, 70_000)


def test_orc_files_are_sorted_striped_and_indexed(spark, tmp_path):
    texts = {2 * n: generate_text(n, 30) for n in range(6000, 0, -1)}
    layout = OrcLayout(stripe_bytes=64 << 10, rows_per_index_entry=1000)
    write_token_files(
        make_documents(spark, texts), str(tmp_path), end_id=0, layout=layout
    )

    orc_files = [
        orc.ORCFile(path) for path in sorted((tmp_path / "documents").glob("*.orc"))
    ]
    assert [
        i for file in orc_files for i in file.read()["doc_id"].to_pylist()
    ] == sorted(texts)
    assert all(file.nstripes > 1 and file.file_version == "0.12" for file in orc_files)

    df = spark.read.orc(str(tmp_path / "documents"))
    assert 0 < rows_scanned(df.filter("doc_id = 500")) <= 1000
    # This ID is within a row group's min/max range, so only the Bloom filter can prune the group.
    assert rows_scanned(df.filter("doc_id = 501")) == 0


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(make_documents(spark, {}), str(tmp_path), end_id=0)
    assert read_token_files(spark, str(tmp_path)).collect() == []
