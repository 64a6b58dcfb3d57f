import hashlib
import json
import random
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bricktape.llm import bpe, queries, tokenizing
from bricktape.llm.tokenizing import BYTE_CHARACTERS, LibraryEncoder, tokenize
from tests.llm.made_up import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u1680\u180e\u2003\u2028\u3000aeé日7.'",
    *("  ", "'s", "'ll", "the", "<|endoftext|>", "<|", "🙂", "ing", "000"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)


def encode_all(encoder: tokenizing.PieceEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module", params=[LibraryEncoder, bpe.PrefixEncoder])
def encoder(request, tokenizer_path) -> tokenizing.PieceEncoder:
    return request.param(tokenizer_path.read_text())


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS | st.none(), max_size=6))
def test_piecewise_encoding_matches_whole_text_encoding(encoder, library_ids, texts):
    assert encode_all(encoder, texts) == [library_ids(text) for text in texts]


def test_full_cache_and_slot_collisions_do_not_change_ids(
    encoder, tokenizer_path, library_ids
):
    small_cache_encoder = type(encoder)(tokenizer_path.read_text(), memo_bytes=1000)
    for text in (generate_text(seed, 5 * seed, 100) for seed in range(30)):
        assert encode_all(small_cache_encoder, [text]) == [library_ids(text)]


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_follows_merge_order_over_longest_match(tokenizer_path, seed):
    # Build a vocabulary from random merges, some of which produce unreachable tokens.
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append([left, right])
    spec = json.loads(tokenizer_path.read_text()) | {"added_tokens": []}
    vocabulary = {token: i for i, token in enumerate([*BYTE_CHARACTERS, *tokens[2:]])}
    spec["model"] |= {"vocab": vocabulary, "merges": merges}
    words = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(300)]
    expected = [
        encoded.ids
        for encoded in Tokenizer.from_str(json.dumps(spec)).encode_batch(words)
    ]
    assert encode_all(bpe.PrefixEncoder(json.dumps(spec)), words) == expected


def test_sample_matches_library_ids_and_round_trips(
    spark, sample_dir, sample_texts, library_ids
):
    actual = collect_by_id(queries.bpe_round_trip(spark, sample_dir))
    assert actual.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        ids = library_ids(text)
        digests = (
            hashlib.sha256(x)
            for x in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        assert actual[doc_id] == (
            doc_id,
            len(ids),
            *(digest.hexdigest() for digest in digests),
        )


def test_edge_case_documents_round_trip_and_preserve_other_columns(spark, library_ids):
    docs = make_edge_case_documents(spark)
    encoded = bpe.encode(docs.withColumn("original", docs.text))
    rows = encoded.withColumn("again", bpe.decoded(spark, "ids")).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert (row.ids, row.again) == (library_ids(row.original), row.original or "")
        assert row["a.b"] == "a.b"
    packed = [(struct.pack(f"<{len(row.ids)}I", *row.ids), row.again) for row in rows]
    assert (
        bpe.encode_and_decode(docs).select("packed_ids", "decoded").collect() == packed
    )


def test_decoding_arbitrary_ids_matches_library(spark, library):
    rng = random.Random(0)
    id_lists = [rng.choices([*range(90, 260), 50256, 60_000], k=12) for _ in range(200)]
    rows = [(ids,) for ids in [*id_lists, [], None, [None, -1, 64]]]
    df = spark.createDataFrame(rows, "ids array<int>")
    actual = [row[0] for row in df.select(bpe.decoded(spark, "ids")).collect()]
    assert actual == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "",
        "a",
    ]


def test_invalid_utf8_becomes_replacement_character(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    assert bpe.encode_and_decode(docs).first().decoded == "a\ufffdb"


def test_encode_handles_empty_input(spark):
    assert bpe.encode(make_documents(spark, {})).collect() == []


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_path):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize(
            make_documents(spark, {}),
            str(tokenizer_path.with_name("word_bpe_49k.json")),
        )
