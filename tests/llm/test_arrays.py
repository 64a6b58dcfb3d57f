import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from bricktape.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    iter_batch_ranges,
    stable_argsort,
)
from bricktape.llm.batches import flatten_bytes, pack_by_destination
from bricktape.llm.corpus import Corpus
from bricktape.llm.words import hash_ngrams, hash_words
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_id, make_edge_case_documents


@given(st.lists(st.sampled_from([0, 1, 2**63, 2**64 - 1]) | st.integers(0, 2**64 - 1)))
def test_radix_sort_matches_numpy_stable_argsort(values):
    keys = np.array(values, np.uint64)
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()


def test_oversized_list_gets_separate_batch():
    offsets = lengths_to_offsets(np.array([2, 2, 9, 0, 1, 3]))
    assert list(iter_batch_ranges(offsets, 4)) == [(0, 2), (2, 3), (3, 6)]


def test_find_sorted_returns_only_matching_keys():
    query_indices, key_indices = find_sorted(
        np.array([2, 5, 7]), np.array([9, 5, 1, 2])
    )
    assert (query_indices.tolist(), key_indices.tolist()) == ([1, 3], [1, 0])
    assert len(find_sorted(np.array([], int), np.array([1]))[0]) == 0


def test_flatten_bytes_respects_slices_and_treats_nulls_as_empty():
    data, offsets = flatten_bytes(pa.array(["skip", "é", None, "ab"])[1:])
    assert (data.tobytes(), offsets.tolist()) == ("éab".encode(), [0, 2, 2, 4])


def test_packs_records_into_one_row_per_destination():
    packed = pack_by_destination(
        "to", np.array([1, 1, 4]), sender=7, value=np.array([10, 11, 12])
    )
    assert packed.to_pydict() == {
        "to": [1, 4],
        "sender": [7, 7],
        "value": [[10, 11], [12]],
    }


def test_hash_words_splits_on_ascii_whitespace_and_lowercases_only_ascii():
    hashes, offsets = hash_words(
        pa.array([" A\x0bb\x0c", "a\u00a0b\x1fc", "", "É é a", None])
    )
    assert np.diff(offsets).tolist() == [2, 1, 0, 3, 0]
    assert hashes[0] == hashes[5] and hashes[3] != hashes[4]


def test_ngram_hashes_are_order_sensitive_and_respect_document_boundaries():
    bigrams = hash_ngrams(*hash_words(pa.array(["a b a b", "", "a"])), 2)
    assert bigrams[1] == bigrams[3] != bigrams[2] and bigrams[0] == bigrams[4]


def test_corpus_deduplicates_by_id_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    corpus = Corpus.of(docs)
    assert {
        i: row.text for i, row in collect_by_id(corpus.rows).items()
    } == EDGE_CASE_TEXTS
    assert (corpus.size, corpus.rows.columns) == (len(EDGE_CASE_TEXTS), docs.columns)
