import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bricktape.llm import queries
from bricktape.llm.repeated_passages import (
    remove_repeated_bytes,
    remove_repeated_passages,
)
from bricktape.llm.suffix_array import shares_prefix_with_previous, build_suffix_array
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)


def reference_repeated_passages(texts: dict, min_bytes: int) -> dict:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        ngrams = [
            data[offset : offset + min_bytes]
            for offset in range(len(data) - min_bytes + 1)
        ]
        repeated_mask = bytearray(len(data))
        for offset, ngram in enumerate(ngrams):
            if ngram in seen:
                repeated_mask[offset : offset + min_bytes] = b"x" * min_bytes
        seen.update(ngrams)
        spans = [match.span() for match in re.finditer(b"x+", repeated_mask)]
        deduplicated = bytes(
            byte for byte, is_repeated in zip(data, repeated_mask) if not is_repeated
        )
        results[doc_id] = (doc_id, len(data), spans, deduplicated)
    return results


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=80).map(bytes) | st.binary())
def test_suffix_array_is_in_lexicographic_order(data):
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == expected


def test_suffix_array_handles_symbols_too_large_for_packed_triples():
    symbols = np.random.default_rng(0).choice([3, 2**25, 2**30], 200)
    expected = sorted(range(200), key=lambda start: symbols[start:].tolist())
    assert build_suffix_array(symbols).tolist() == expected


@pytest.mark.parametrize("length", [1, 7, 8, 9, 50])
def test_prefix_comparison_detects_mismatch_at_any_byte(length):
    for mismatch_index in range(length + 1):
        data = np.zeros(2 * length + 2, np.uint8)
        data[length + 1 + mismatch_index] = 1
        shares_prefix = shares_prefix_with_previous(
            data, np.array([0, length + 1]), length
        )
        assert shares_prefix.tolist() == [False, mismatch_index == length]


def test_sample_matches_reference(spark, sample_dir, sample_texts):
    expected = {
        i: (
            i,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for i, size, spans, deduplicated in reference_repeated_passages(
            sample_texts, 50
        ).values()
    }
    assert collect_by_id(queries.repeated_bytes(spark, sample_dir)) == expected


def test_respects_document_boundaries_and_minimum_length(spark):
    passage = "".join(map(chr, range(40, 120)))
    texts = {
        1: passage[:40],
        2: passage[40:],
        3: f"{passage} {passage}",
        4: f"#{passage[:49]}#",
        5: f"!{passage[:50]}!",
        6: passage[:50] + passage[20:],
    }
    actual = collect_by_id(remove_repeated_bytes(make_documents(spark, texts)))
    assert [actual[i].spans for i in texts] == [[], [], [], [], [(1, 51)], [(0, 110)]]


def test_split_shards_and_chunked_documents_match_reference(spark):
    frequent_passage = generate_text(1, 30)
    long_text = generate_text(2, 600)
    texts = {
        n: f"{generate_text(n % 37, 3)} {frequent_passage} {generate_text(n % 23, 4, 3)}"
        for n in range(10, 200)
    }
    texts |= {200 + n: apply_random_edits(long_text, n % 4, 10) for n in range(8)}
    texts |= {
        1: "a" * 50,
        2: "a" * 9000,
        3: "ab" * 3000,
        4: "ba" * 3000,
        5: frequent_passage,
    }
    actual = collect_by_id(
        remove_repeated_bytes(make_documents(spark, texts), shard_bytes=2048)
    )
    assert actual == reference_repeated_passages(texts, 50)


def test_short_strings_over_small_alphabet_match_reference(spark):
    rng = random.Random(0)
    texts = {n: "".join(rng.choices("abé", k=rng.randrange(60))) for n in range(80)}
    actual = collect_by_id(
        remove_repeated_bytes(
            make_documents(spark, texts), min_bytes=7, shard_bytes=400
        )
    )
    assert actual == reference_repeated_passages(texts, 7)


def test_edge_case_documents_match_reference(spark):
    actual = collect_by_id(remove_repeated_bytes(make_edge_case_documents(spark)))
    assert actual == reference_repeated_passages(EDGE_CASE_TEXTS, 50)


def test_removal_respects_utf8_boundaries_and_preserves_columns(spark):
    passage = generate_text(3, 12)
    # The surrounding characters differ but share the UTF-8 bytes adjacent to the passage.
    multibyte_docs = make_documents(
        spark, {20: f"1é{passage}😀2", 21: f"3ĩ{passage}😁4"}
    )
    docs = make_edge_case_documents(spark).unionByName(
        multibyte_docs, allowMissingColumns=True
    )
    deduplicated = remove_repeated_passages(docs)
    assert deduplicated.columns == docs.columns
    expected = {i: text for i, text in EDGE_CASE_TEXTS.items() if i != 8}
    assert {
        i: row.text for i, row in collect_by_id(deduplicated).items()
    } == expected | {
        20: f"1é{passage}😀2",
        21: "34",
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents(spark, {})).collect() == []
