"""Test SimHash grouping against bitwise reference fingerprints and brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash

from tallywatch.llm import queries
from tallywatch.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    with_connected_components,
)
from tests.comparing import collect_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, lower_ascii, generate_prose, words_of

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    words = words_of(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(bit_strings)] for bits in zip(*bit_strings)
        ),
        2,
    )


def group_near_duplicates(fingerprints, max_distance):
    unvisited, groups = set(fingerprints), set()
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) & ALL_BITS).bit_count() <= max_distance
            }
            group += neighbours
            unvisited -= neighbours
        groups.add(frozenset(group))
    return groups


def expected_rows(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    for group in group_near_duplicates([value for _, value in fingerprints], 3):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((doc_id, value, min_doc_id) for doc_id, value in members)


def test_query_matches_pairwise_reference(spark, sample):
    rows = collect_tuples(
        queries.read_table(spark, sample, "documents"), "doc_id", "text"
    )
    expected = sorted(
        (doc_id, f"{value:016x}", min_doc_id)
        for doc_id, value, min_doc_id in expected_rows(rows)
    )
    assert collect_tuples(queries.near_duplicates(spark, sample)) == expected


def test_edge_case_rows_match_pairwise_reference(cluttered):
    actual = collect_tuples(near_duplicate_groups(cluttered(EDGE_CASE_ROWS)))
    unsigned_rows = (
        (doc_id, value & ALL_BITS, min_doc_id) for doc_id, value, min_doc_id in actual
    )
    assert Counter(unsigned_rows) == Counter(expected_rows(EDGE_CASE_ROWS))


@pytest.mark.parametrize("free_bits", [ALL_BITS, 0x8000_0F0F_0000_0333])
def test_any_three_bits_are_excluded_by_at_least_one_mask(free_bits):
    masks = [mask & ALL_BITS for mask in covering_masks(free_bits, 3)]
    assert len(masks) == 15 and all(mask and mask & free_bits == mask for mask in masks)
    for differing_bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(mask & sum(differing_bits) == 0 for mask in masks)


@pytest.mark.parametrize(
    "distance, limits",
    [(0, {}), (5, {}), (3, {"bucket_limit": 16, "links_per_task": 30})],
)
def test_connected_components_match_reference_for_chains_and_dense_clusters(
    table, distance, limits
):
    rng = random.Random(1)
    chain = [rng.getrandbits(63)]
    for _ in range(150):
        chain.append(
            chain[-1]
            ^ sum(
                1 << bit for bit in rng.sample(range(63), rng.choice([2, 3, 3, 3, 4]))
            )
        )
    cluster = [
        -1 ^ sum(1 << 4 * nibble for nibble in rng.sample(range(15), 7))
        for _ in range(250)
    ]
    nodes_df = table([(value,) for value in chain + cluster], "node long")
    nodes_by_component = defaultdict(set)
    for node, component in collect_tuples(
        with_connected_components(nodes_df, distance, **limits)
    ):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == group_near_duplicates(
        chain + cluster, distance
    )


def test_deduplication_keeps_one_full_row_per_group(cluttered):
    long_text = generate_prose(1, 3000)
    docs_df = cluttered(
        [
            (7, long_text),
            (3, f"{long_text} Added."),
            (None, long_text),
            (5, long_text.upper()),
            *EDGE_CASE_ROWS[8:12],
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, f"{long_text} Added."), *EDGE_CASE_ROWS[9:12]]
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_rows(deduplicated_df)
    ) == Counter(expected)


def test_texts_are_shuffled_once(spark, sample, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    drop_near_duplicates(queries.read_table(session, sample, "documents")).explain()
    # One exchange shuffles the documents; the other shuffles the identity keys of the rows to retain.
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\([^\n]*identity#", capsys.readouterr().out
            )
        )
        == 2
    )


def test_empty_input_returns_no_rows(table):
    assert (
        near_duplicate_groups(table([])).count()
        == drop_near_duplicates(table([])).count()
        == 0
    )
