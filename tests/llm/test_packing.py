import random
import struct
import zlib
from collections import Counter, defaultdict

from bricktape.llm import queries
from bricktape.llm.packing import (
    SumOfSquaresPacker,
    pack_documents,
    build_padded_sequences,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def assert_valid_packing(
    pieces: list, tokens_by_doc: dict, window: int
) -> dict[int, int]:
    """Assert that each token is packed exactly once, without gaps, and return the sequence lengths."""
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        token_ids = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *token_ids)
        )
        assert piece.asDict().get("ids", token_ids) == token_ids
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda p: p.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= window
    return sequence_lengths


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(fill_levels: dict) -> int:
        return sum(
            n * n for level, n in Counter(fill_levels.values()).items() if level < 20
        )

    rng = random.Random(0)
    packer = SumOfSquaresPacker(20)
    fill_levels = {}
    for _ in range(300):
        length = rng.randint(1, 20)
        candidates = {**fill_levels, len(fill_levels): 0}.items()
        min_cost = min(
            sum_of_squares(fill_levels | {n: level + length})
            for n, level in candidates
            if level + length <= 20
        )
        bin_id, offset = packer.place(length)
        assert offset == fill_levels.get(bin_id, 0)
        fill_levels[bin_id] = offset + length
        assert sum_of_squares(fill_levels) == min_cost


def test_sample_is_fully_packed_with_low_padding(
    spark, sample_dir, sample_texts, library_ids
):
    tokens_by_doc = {
        doc_id: [*library_ids(text), 1] for doc_id, text in sample_texts.items()
    }
    sequence_lengths = assert_valid_packing(
        queries.packed_pieces(spark, sample_dir).collect(), tokens_by_doc, 2048
    )
    assert sum(sequence_lengths.values()) > 0.98 * 2048 * len(sequence_lengths)


def test_packs_edge_case_documents(spark, library_ids):
    tokens_by_doc = {
        doc_id: [*library_ids(text), 9] for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    pieces = pack_documents(
        make_edge_case_documents(spark), end_id=9, window=64
    ).collect()
    assert_valid_packing(pieces, tokens_by_doc, 64)


def test_packing_is_independent_of_input_partitioning(spark, library_ids):
    texts = {n: generate_text(n, n % 17) for n in range(200)}
    pieces, repartitioned_pieces = (
        pack_documents(docs, end_id=1, window=32, documents_per_stream=30).collect()
        for docs in (
            make_documents(spark, texts),
            make_documents(spark, texts).repartition(7),
        )
    )
    assert sorted(pieces) == sorted(repartitioned_pieces)
    assert_valid_packing(
        pieces, {i: [*library_ids(text), 1] for i, text in texts.items()}, 32
    )


def test_pieces_are_concatenated_in_order_and_padded(spark):
    rows = [(0, 3, 7, 1, [1]), (0, 0, 9, 3, [5, 6, 1]), (4, 0, 8, 2, [3, 1])]
    schema = "sequence_id long, offset long, doc_id long, length long, ids array<int>"
    sequences = build_padded_sequences(
        spark.createDataFrame(rows, schema), pad_id=0, window=4
    )
    assert sorted(sequences.collect()) == [
        (0, [5, 6, 1, 1], [9, 7], [3, 1]),
        (4, [3, 1, 0, 0], [8], [2]),
    ]


def test_empty_input_returns_no_pieces_or_sequences(spark):
    pieces = pack_documents(make_documents(spark, {}), end_id=1)
    assert pieces.collect() == build_padded_sequences(pieces, pad_id=0).collect() == []
