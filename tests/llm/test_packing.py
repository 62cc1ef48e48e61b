"""Tests for harmonic bin packing: each token is packed once, size classes have fixed item counts, and padding is low."""

import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallywatch.llm import queries
from tallywatch.llm.bpe import BytePairCodec
from tallywatch.llm.packing import Piece, pack_harmonic_bins, pack_documents
from tests.comparing import collect_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS


def make_pieces(lengths):
    return [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def encode_texts(tokenizer_dir, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.PACKING_VOCABULARY))
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 200)),
    st.integers(1, 64),
    st.integers(1, 70),
    st.integers(0, 64),
)
def test_each_token_is_packed_once_within_bin_capacity(
    lengths, capacity, classes, max_slack
):
    bins = list(pack_harmonic_bins(make_pieces(lengths), capacity, classes, max_slack))
    assert all(
        0 < sum(len(piece.ids) for piece in pieces) <= capacity for pieces in bins
    )
    assert all(piece.ids[0] == piece.start for pieces in bins for piece in pieces)
    packed_tokens = sorted(
        (piece.doc_id, position)
        for pieces in bins
        for piece in pieces
        for position in piece.ids
    )
    assert packed_tokens == [
        (doc_id, position)
        for doc_id, length in enumerate(lengths)
        for position in range(length)
    ]


def test_class_k_bin_holds_k_documents():
    bins = pack_harmonic_bins(
        make_pieces([30, 50, 60, 26, 34, 33, 21, 22, 23, 25]),
        100,
        classes=12,
        max_slack=100,
    )
    lengths = [[len(piece.ids) for piece in pieces] for pieces in bins]
    assert lengths == [[60], [50, 34], [30, 26, 33], [21, 22, 23, 25]]


def test_query_packs_all_tokens_contiguously_with_low_padding(
    spark, sample, tokenizer_dir
):
    doc_ids, texts = zip(
        *collect_tuples(
            queries.read_table(spark, sample, "documents"), "doc_id", "text"
        )
    )
    ids_by_doc = dict(zip(doc_ids, encode_texts(tokenizer_dir, texts), strict=True))
    pieces = collect_rows(queries.packed_pieces(spark, sample))
    packed_counts = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = ids_by_doc[piece["doc_id"]]
        piece_token_ids = token_ids[piece["start"] :][: piece["length"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            struct.pack(f"<{piece['length']}I", *piece_token_ids)
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 1024 and sum(
        sequence_lengths.values()
    ) > 0.985 * 1024 * len(sequence_lengths)


def test_edge_case_rows_are_packed_without_losing_tokens(
    spark, cluttered, tokenizer_dir
):
    codec = BytePairCodec(spark, tokenizer_dir / queries.PACKING_VOCABULARY)
    sequences = collect_rows(
        pack_documents(cluttered(EDGE_CASE_ROWS).repartition(3), codec)
    )
    packed_tokens = Counter(
        (
            piece["doc_id"],
            piece["start"] + i,
            memoryview(sequence["token_ids"]).cast("I")[piece["offset"] + i],
        )
        for sequence in sequences
        for piece in sequence["pieces"]
        for i in range(piece["length"])
    )
    encoded_rows = zip(
        EDGE_CASE_ROWS,
        encode_texts(tokenizer_dir, [text for _, text in EDGE_CASE_ROWS]),
        strict=True,
    )
    assert packed_tokens == Counter(
        (doc_id, *entry)
        for (doc_id, _), ids in encoded_rows
        for entry in enumerate(ids)
    )
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)


def test_result_is_independent_of_row_order_within_partition(table):
    rows = EDGE_CASE_ROWS[:6] + EDGE_CASE_ROWS[8:]
    forward, backward = (
        collect_rows(queries.pack_into_pieces(table(ordered_rows).coalesce(1)))
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward == backward


def test_empty_input_returns_no_pieces(table):
    assert queries.pack_into_pieces(table([])).collect() == []
