"""Tests for forest-based approximate nearest neighbour search, using brute force as the reference."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tallywatch.llm import queries
from tallywatch.llm.neighbours import build_index, search_index
from tests.comparing import collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def measure_recall(result_df, vectors, query_ids):
    """Return recall@20 against brute force. Also assert that ranks, ordering and scores are correct."""
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in collect_tuples(result_df):
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id]) and score == pytest.approx(
            vectors[query_id] @ vectors[vec_id], rel=1e-12
        )
    assert sorted(neighbours_by_query) == list(query_ids) and all(
        len(neighbours) == 20 and neighbours == sorted(neighbours)
        for neighbours in neighbours_by_query.values()
    )
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        nearest = np.argsort(-(vectors * vectors[query_id]).sum(axis=1), kind="stable")
        hits += len(
            {*nearest[nearest != query_id][:20]} & {vec_id for _, vec_id in neighbours}
        )
    return hits / (20 * len(neighbours_by_query))


def test_query_recall_is_at_least_90_percent(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    rows = collect_tuples(
        queries.read_table(spark, folder, "embeddings"), "vec_id", "embedding"
    )
    vectors = np.array([vector for _, vector in rows])
    assert (
        measure_recall(
            queries.nearest_neighbours(spark, folder), vectors, range(0, len(rows), 20)
        )
        >= 0.9
    )


def test_sharded_index_needs_few_leaves_for_clustered_unnormalised_vectors(table):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=6000)] + 0.2 * rng.normal(
        size=(6000, 16)
    )
    vectors *= rng.uniform(0.7, 1.3, size=(6000, 1))
    vectors[::3] = vectors[0]
    vectors_df = table(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors_df, trees=8, leaf_size=16, shard_bytes=400_000)
    assert index.shards == 3 and max(collect_tuples(index.forests, "leaves")) < (
        8 * 128 / 10,
    )
    assert (
        measure_recall(
            search_index(index, vectors_df.filter("vec_id % 10 = 0")),
            vectors,
            range(0, 6000, 10),
        )
        >= 0.9
    )


def test_result_is_independent_of_task_size_and_retries(table, failing_once):
    vectors = np.random.default_rng(1).integers(-2, 3, size=(900, 4)).astype(float)
    vectors[::3] = 2
    vectors_df = table(
        [*enumerate(vectors.tolist()), (900, [1.0]), (901, [3.0])], VECTOR_SCHEMA
    )
    query_df = vectors_df.filter("vec_id % 10 = 0")
    index, retried_index = (
        build_index(df, trees=4, leaf_size=8, shard_bytes=9000)
        for df in (vectors_df, failing_once(vectors_df))
    )
    baseline_rows = collect_tuples(search_index(index, query_df, shards_per_task=1))
    assert (
        index.shards == 7
        and collect_tuples(
            search_index(retried_index, failing_once(query_df), queries_per_block=2)
        )
        == baseline_rows
    )
    first_duplicate_ids = np.flatnonzero((vectors == vectors[0]).all(axis=1))[
        1:21
    ].tolist()
    assert [
        vec_id for query_id, _, vec_id, _ in baseline_rows if query_id == 0
    ] == first_duplicate_ids
    assert baseline_rows[-1] == (900, 1, 901, 3.0)


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(cluttered):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (4, [-1.0, 0.0]),
        (4, [-3.0, 0.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [-math.inf, 1.0]),
    ]
    vectors_df = cluttered(
        [*valid_rows, *invalid_rows, (None, [9.0, 9.0]), (11, [1.0, 1.0, 1.0])],
        VECTOR_SCHEMA,
    )
    result_df = search_index(
        build_index(vectors_df),
        vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)"),
    )
    assert collect_tuples(result_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_empty_input_returns_no_neighbours(table):
    empty_df = table([], VECTOR_SCHEMA)
    single_row_df = table([(1, [1.0])], VECTOR_SCHEMA)
    assert (
        search_index(build_index(empty_df), single_row_df).count()
        == search_index(build_index(single_row_df), empty_df).count()
        == 0
    )
