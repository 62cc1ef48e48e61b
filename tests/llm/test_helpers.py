"""Tests for the word splitting, batch slicing, block partitioning and shuffle message helpers."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tallywatch.llm.batches import sample_by_hash, partition_into_blocks, iter_slices
from tallywatch.llm.parcels import (
    MESSAGE_DDL,
    ShuffleRouter,
    factorize_entries,
    pack,
    unpack,
)
from tallywatch.llm.words import Words
from tests.comparing import collect_tuples
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.none() | st.text("ab \n\t\x00é\u00a0😀", max_size=90), min_size=1, max_size=6
)
SHAPES = st.tuples(st.integers(1, 4), st.integers(0, 30))


@settings(deadline=None)
@given(TEXTS)
def test_words_split_on_whitespace_and_hash_without_collisions(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        list(words.phrases(np.arange(len(words)), np.arange(len(words)) + 1))
        == expected
    )
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 300))
def test_slices_cover_all_rows_once(texts, size):
    chunks = [
        texts[row_slice]
        for row_slice in iter_slices(pa.array(texts, pa.string()), size)
    ]
    assert all(chunks) and sum(chunks, []) == texts


@settings(deadline=None)
@given(arrays(st.sampled_from([np.uint8, np.uint32, np.uint64, np.float32]), SHAPES))
def test_pack_unpack_round_trip(matrix):
    np.testing.assert_array_equal(unpack(pack(matrix)), matrix, strict=True)


@settings(deadline=None)
@given(
    arrays(np.uint64, SHAPES, elements=st.sampled_from([0, 1, 2**31, 2**40, 2**64 - 1]))
)
def test_entries_are_grouped_in_lexicographic_order(matrix):
    entries = [tuple(entry) for entry in matrix.T]
    unique_indices, group_ids = factorize_entries(matrix)
    assert [entries[i] for i in unique_indices] == sorted(set(entries))
    assert [entries[i] for i in unique_indices[group_ids]] == entries


def test_relays_deliver_each_entry_once_with_bounded_message_count(spark, relays):
    def send_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield from router.send(ids[np.newaxis], ids % 30).to_batches()

    router = ShuffleRouter(30)
    messages = router.delivered(
        spark.range(0, 9000, 1, 30).mapInArrow(send_batches, MESSAGE_DDL)
    ).collect()
    entries = sorted(
        (int(value), destination)
        for destination, payload in messages
        for value in unpack(payload)[0]
    )
    assert (
        entries == [(value, value % 30) for value in range(9000)]
        and len(messages) <= 30 * 6
    )


def test_duplicate_rows_do_not_skew_blocks(table):
    blocks = partition_into_blocks(table([(1, "same")] * 3000), block_bytes=10_000)
    block_sizes = Counter(dict(collect_tuples(blocks.grouped.count())))
    assert (
        block_sizes.total() == 3000
        and max(block_sizes.values()) < 2 * 3000 / blocks.count
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sampled_rows = collect_tuples(sample_by_hash(spark.range(0, 1000, 1, 2), 100))
    assert len(sampled_rows) == 100 and sampled_rows == collect_tuples(
        sample_by_hash(spark.range(0, 1000, 1, 7), 100)
    )
