"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import json
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallywatch.llm import queries
from tallywatch.llm.bpe import BytePairCodec, Vocabulary
from tests.comparing import collect_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS

EDGE_CASE_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "|>",
        "</w>",
        "'s",
        "'LL",
        "n't",
        "aaaaa",
        "12",
    ),
    *" \n\t\r\x1c\x85\xa0\u2003\u3000\u0301\u0338'.,<=Aaé",
    *("  ", "ΟΔΟΣ", "İ", "ẞ", "Å", "한", "Слово", "😀", "Word", "the", "..."),
]


@pytest.fixture(
    scope="module", params=[queries.ROUND_TRIP_VOCABULARY, queries.PACKING_VOCABULARY]
)
def file(request, tokenizer_dir):
    return tokenizer_dir / request.param


@pytest.fixture(scope="module")
def library(file):
    return Tokenizer.from_file(str(file))


@pytest.fixture(scope="module")
def assert_alike(file, library):
    vocabulary = Vocabulary.read(file)

    def assert_matches_reference(texts):
        expected = [
            encoding.ids
            for encoding in library.encode_batch_fast(texts, add_special_tokens=False)
        ]
        ids = vocabulary.encode(pa.array(texts))
        assert ids.to_pylist() == expected
        assert vocabulary.decode(ids).to_pylist() == library.decode_batch(
            expected, skip_special_tokens=False
        )

    return assert_matches_reference


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
        ).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_for_arbitrary_text(assert_alike, texts):
    assert_alike(texts)


def test_encode_and_decode_match_reference_for_each_character(assert_alike):
    assert_alike(
        [f"{char} a{char}b  {char}. {char * 3} " for char in map(chr, range(0x3100))]
    )


def test_edge_case_rows_are_encoded_without_truncation(spark, cluttered, file, library):
    codec = BytePairCodec(spark, file)
    encoded_df = cluttered(EDGE_CASE_ROWS).withColumn("ids", codec.encode("text"))
    rows = collect_rows(encoded_df.withColumn("decoded", codec.decode("ids")))
    assert len(rows) == len(EDGE_CASE_ROWS) and encoded_df.limit(0).count() == 0
    for row in rows:
        assert (
            row["ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == library.decode(row["ids"], skip_special_tokens=False)


def test_decode_matches_reference_for_unknown_ids_and_partial_characters(file, library):
    ids = pa.array([[600, 99_999, None, -1, 127, 700], None, []], pa.list_(pa.int32()))
    decoded = Vocabulary.read(file).decode(ids)
    assert decoded.to_pylist() == [library.decode([600, 99_999, 127, 700]), "", ""]


def test_words_split_exactly_at_byte_pairs_absent_from_all_tokens(tokenizer_dir):
    vocabulary = Vocabulary.read(tokenizer_dir / queries.PACKING_VOCABULARY)
    tokens = [
        token
        for token in vocabulary.spellings.to_pylist()
        if token and token != b"<|endoftext|>"
    ]
    token_byte_pairs = {
        token[i : i + 2] for token in tokens for i in range(len(token) - 1)
    }
    word = "theqzjxing日本語é".encode()
    starts = vocabulary.fragment_starts(
        np.frombuffer(word, np.uint8), np.array([0, len(word)])
    )
    assert starts[1:].tolist() == [
        word[i : i + 2] not in token_byte_pairs for i in range(len(word) - 1)
    ]
    assert 1 < starts.sum() < len(word)


def test_rejects_unsupported_pre_tokenizer(file, tmp_path):
    modified_path = tmp_path / "changed.json"
    modified_path.write_text(
        json.dumps(
            json.loads(file.read_text()) | {"pre_tokenizer": {"type": "Whitespace"}}
        )
    )
    with pytest.raises(ValueError, match="pre_tokenizer"):
        Vocabulary.read(modified_path)


def test_round_trip_query_matches_reference(spark, sample, tokenizer_dir):
    library = Tokenizer.from_file(str(tokenizer_dir / queries.ROUND_TRIP_VOCABULARY))
    expected = []
    for doc_id, text in collect_tuples(
        queries.read_table(spark, sample, "documents"), "doc_id", "text"
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_tuples(queries.token_round_trip(spark, sample)) == expected
