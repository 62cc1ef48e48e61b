"""Approximate maximum inner product search using random-projection forests.

Vectors are hash-partitioned into shards of bounded size, with one forest per shard. A query traverses all trees
of a forest using a single priority queue, always expanding the branch with the smallest margin penalty. Candidates
from the visited leaves are then re-ranked by exact score, and Spark merges the top results across shards.

The number of leaves to visit depends on the data, so each shard measures its recall against brute-force search
on a sample of its vectors and stores the leaf count needed to reach the target.

Every query block must be searched against every forest, so forests are stored as files in the shared folder
rather than shuffled. Each task reads several forests in turn and emits only the overall top results per query.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, size, xxhash64

from tallywatch.folders import HadoopFileSystem
from tallywatch.llm.batches import repartition_by_index, prepare_workers
from tallywatch.llm.shard_files import read_arrays, write_arrays
from tallywatch.llm.words import counts_to_offsets
from tallywatch.operators.frames import top_n_per_group
from tallywatch.scratch import materialize, new_scratch_path

NEIGHBOURS = 20
TREES = 32
LEAF_SIZE = 64
TARGET_RECALL = 0.96

# Approximate bytes of vectors per shard. Each task searches a group of shards for one query block.
SHARD_BYTES = 16 << 20
QUERIES_PER_BLOCK = 2048
SHARDS_PER_TASK = 64

# Number of vectors sampled from each shard to measure recall.
PROBES = 128

# Limit on queries times leaves per traversal batch, which bounds the memory used by the priority queues.
_MAX_STEPS_PER_BATCH = 1 << 17

_CANDIDATES_DDL = "query_id long, vec_id long, score double"
_FOREST_DDL = "width int, shard int, leaves long, file string"


class VectorIndex(NamedTuple):
    """A materialized table of the forest ``file`` for each ``shard`` and vector ``width``, plus the shard count."""

    forests: DataFrame
    shards: int


def build_index(
    vectors: DataFrame,
    neighbours: int = NEIGHBOURS,
    target_recall: float = TARGET_RECALL,
    trees: int = TREES,
    leaf_size: int = LEAF_SIZE,
    shard_bytes: int = SHARD_BYTES,
) -> VectorIndex:
    """Index each ``embedding`` by ``vec_id``, tuned to reach ``target_recall`` on the top ``neighbours`` results.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or non-finite
    component. Rows are deduplicated. Identical vectors share one entry in the trees, so duplicates
    cannot overflow a leaf. Other columns are ignored, and empty input produces an empty index.
    """
    if min(neighbours, trees) < 1 or leaf_size < 2 or not 0 < target_recall <= 1:
        raise ValueError(
            "Needed: a neighbour, a tree, leaves of two or more, and a recall above 0 and up to 1."
        )
    prepare_workers(vectors.sparkSession)
    valid_df = _filter_valid_vectors(vectors)
    num_shards = math.ceil(
        (valid_df.agg(F.sum(8 * col("width") + 8 * trees)).first()[0] or 1)
        / shard_bytes
    )
    folder = new_scratch_path(vectors.sparkSession, "forest-files")
    HadoopFileSystem(vectors.sparkSession, folder).make(folder)
    sharded_df = repartition_by_index(
        valid_df.distinct().withColumn("shard", _hash_bucket(num_shards)),
        "shard",
        num_shards,
    )
    forests = sharded_df.groupBy("shard", "width").applyInArrow(
        lambda table: _index_shard(
            folder, neighbours, target_recall, trees, leaf_size, table
        ),
        _FOREST_DDL,
    )
    return VectorIndex(materialize(forests, "forests").rows, num_shards)


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    neighbours: int = NEIGHBOURS,
    queries_per_block: int = QUERIES_PER_BLOCK,
    shards_per_task: int = SHARDS_PER_TASK,
) -> DataFrame:
    """Return each query's approximate nearest neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Queries use the same schema and validity filter as indexed vectors. The score is the exact inner product
    in double precision, with ties broken by the smaller ``vec_id``. A query never matches its own id or a
    vector of a different dimension; if too few eligible vectors exist, all of them are returned. Different
    vectors with the same id are deduplicated, keeping the highest score.

    ``queries_per_block`` and ``shards_per_task`` bound the work lost on executor failure and do not affect the result.
    """
    prepare_workers(queries.sparkSession)
    valid_df = _filter_valid_vectors(queries)
    num_blocks = math.ceil(max(valid_df.count(), 1) / queries_per_block)
    # Split each block's shards across tasks. With few blocks, use more tasks per block to keep all cores busy.
    min_tasks_per_block = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / num_blocks
    )
    tasks_per_block = min(
        index.shards,
        max(math.ceil(index.shards / shards_per_task), min_tasks_per_block),
    )

    def group_by_task(df: DataFrame, block: Column, shard_group: Column) -> GroupedData:
        keyed_df = df.withColumn("block", block).withColumn("way", shard_group)
        keyed_df = keyed_df.withColumn(
            "task", col("block") * tasks_per_block + col("way")
        )
        return repartition_by_index(
            keyed_df, "task", num_blocks * tasks_per_block
        ).groupBy("task")

    grouped_queries = group_by_task(
        valid_df.distinct(), _hash_bucket(num_blocks), _explode_range(tasks_per_block)
    )
    grouped_forests = group_by_task(
        index.forests, _explode_range(num_blocks), col("shard") % tasks_per_block
    )
    candidates_df = grouped_queries.cogroup(grouped_forests).applyInArrow(
        partial(_search_shards, neighbours), _CANDIDATES_DDL
    )
    deduplicated_df = candidates_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked_df = top_n_per_group(
        deduplicated_df, ["query_id"], "score DESC, vec_id", neighbours
    )
    return ranked_df.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    )
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid_df = typed_df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.withColumn("width", size("embedding"))


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(num_buckets)).cast("int")


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


class Forest(NamedTuple):
    """Balanced random-projection trees over the same points. Node 1 is the root; node n has children 2n and 2n + 1.

    ``members`` lists each tree's point indices in leaf order. A point goes to the right child if its projection
    onto the node's direction exceeds the threshold.
    """

    members: np.ndarray
    directions: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, leaf_size: int, rng: np.random.Generator
    ) -> "Forest":
        """Build a forest, splitting each node at the median projection onto the line through two of its points, chosen at random."""
        num_points = len(points)
        depth = ((num_points - 1) // leaf_size).bit_length()
        forest = cls(
            np.tile(np.arange(num_points, dtype=np.int32), (trees, 1)),
            np.zeros((trees, 1 << depth, points.shape[1]), np.float32),
            np.zeros((trees, 1 << depth), np.float32),
        )
        for members, directions, thresholds in zip(*forest, strict=True):
            for level in range(depth):
                child_bounds = np.arange((2 << level) + 1) * num_points >> level + 1
                starts = child_bounds[:-1:2]
                midpoints = child_bounds[1::2]
                sizes = np.diff(child_bounds[::2])
                pivot_a = rng.integers(sizes)
                pivot_b = (pivot_a + rng.integers(1, sizes)) % sizes
                normals = _l2_normalize(
                    points[members[starts + pivot_a]]
                    - points[members[starts + pivot_b]]
                )
                nodes = np.repeat(np.arange(1 << level), sizes)
                projections = np.einsum("pd,pd->p", points[members], normals[nodes])
                order = np.lexsort((projections, nodes))
                members[:] = members[order]
                directions[1 << level : 2 << level] = normals
                thresholds[1 << level : 2 << level] = (
                    projections[order[midpoints - 1]] + projections[order[midpoints]]
                ) / 2
        return forest

    def leaf_members(self) -> np.ndarray:
        """Return one row of point indices per leaf, ordered by tree. Short leaves are padded with their last point."""
        num_points = self.members.shape[1]
        num_leaves = self.thresholds.shape[1]
        bounds = np.arange(num_leaves + 1)[:, np.newaxis] * num_points // num_leaves
        positions = np.minimum(
            bounds[:-1] + np.arange(math.ceil(num_points / num_leaves)), bounds[1:] - 1
        )
        return (
            self.members[:, positions].reshape(-1, positions.shape[1]).astype(np.intp)
        )

    def walk(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the next leaf for every query in best-first order, starting with the leaves that contain it.

        Each query has one priority queue across all trees, stored as a row of branches and their ``penalties``:
        the sum of squared margins of the splits crossed to reach them. This vectorizes each step across queries.
        """
        trees, first_leaf = self.thresholds.shape
        query_indices = np.arange(len(queries))
        queue_sizes = np.full(len(queries), trees)
        penalties = np.zeros((len(queries), trees), np.float32)
        branches = np.tile(
            np.arange(trees, dtype=np.int32) * 2 * first_leaf + 1, (len(queries), 1)
        )
        for _ in range(trees * first_leaf):
            while queue_sizes.max() + first_leaf.bit_length() > penalties.shape[1]:
                penalties = np.hstack([penalties, np.full_like(penalties, np.inf)])
                branches = np.hstack([branches, branches])
            best_slots = penalties.argmin(axis=1)
            path_penalty, (tree, node) = penalties[
                query_indices, best_slots
            ], np.divmod(branches[query_indices, best_slots], 2 * first_leaf)
            penalties[query_indices, best_slots] = np.inf
            while len(active := np.flatnonzero(node < first_leaf)):
                split = tree[active], node[active]
                margins = (
                    np.einsum("qd,qd->q", queries[active], self.directions[split])
                    - self.thresholds[split]
                )
                node[active] = 2 * node[active] + (margins > 0)
                penalties[active, queue_sizes[active]] = (
                    path_penalty[active] + margins**2
                )
                branches[active, queue_sizes[active]] = tree[
                    active
                ] * 2 * first_leaf + (node[active] ^ 1)
                queue_sizes[active] += 1
            yield tree * first_leaf + node - first_leaf


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=-1, keepdims=True), np.finfo(vectors.dtype).tiny
    )


def _augment_index_vectors(vectors: np.ndarray) -> np.ndarray:
    """Append a component that equalizes vector norms, so that larger inner products become smaller distances."""
    scaled = vectors / np.abs(vectors).max()
    squared_norms = np.einsum("pd,pd->p", scaled, scaled)
    return _l2_normalize(
        np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
    ).astype(np.float32)


def _augment_query_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return _l2_normalize(np.column_stack([scaled, np.zeros(len(vectors))])).astype(
        np.float32
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )


def _index_shard(
    folder: str,
    neighbours: int,
    target_recall: float,
    trees: int,
    leaf_size: int,
    table: pa.Table,
) -> pa.Table:
    """Build and write one forest. The RNG is seeded with the shard number, so task retries write the same file."""
    table, width, shard = (
        table.sort_by("vec_id"),
        table["width"][0].as_py(),
        table["shard"][0].as_py(),
    )
    vectors, inverse, counts = np.unique(
        _to_embedding_matrix(table), axis=0, return_inverse=True, return_counts=True
    )
    id_arrays = {
        "ids": table["vec_id"].to_numpy()[np.argsort(inverse, kind="stable")],
        "id_offsets": counts_to_offsets(counts),
    }
    rng = np.random.default_rng(shard)
    path = f"{folder}/{width}-{shard:06d}.arrow"
    forest = Forest.grow(_augment_index_vectors(vectors), trees, leaf_size, rng)
    write_arrays(
        path,
        {
            name: array.ravel()
            for name, array in {
                "vectors": vectors,
                **forest._asdict(),
                **id_arrays,
            }.items()
        },
    )
    num_leaves = _estimate_leaves_for_recall(
        forest, vectors, neighbours, target_recall, rng
    )
    return pa.table(
        {
            "width": table["width"][:1],
            "shard": table["shard"][:1],
            "leaves": [num_leaves],
            "file": [path],
        }
    )


def _estimate_leaves_for_recall(
    forest: Forest,
    vectors: np.ndarray,
    neighbours: int,
    target_recall: float,
    rng: np.random.Generator,
) -> int:
    """Return the number of leaves that sampled probes must visit to reach the target recall, at least one per tree."""
    probes = rng.permutation(len(vectors))[:PROBES]
    members = forest.leaf_members()
    probe_rows = np.arange(len(probes))[:, np.newaxis]
    k = min(neighbours, len(vectors) - 1)
    ground_truth = np.empty((len(probes), k), np.intp)
    retrieved = np.zeros((len(probes), len(vectors)), np.bool_)
    for true_neighbours, probe in zip(ground_truth, probes, strict=True):
        scores = vectors @ vectors[probe]
        scores[probe] = -np.inf
        true_neighbours[:] = np.argpartition(-scores, k)[:k]
    leaf_iter = forest.walk(_augment_query_vectors(vectors[probes]))
    num_visited = 0
    while (
        np.count_nonzero(retrieved[probe_rows, ground_truth])
        < target_recall * ground_truth.size
    ):
        retrieved[probe_rows, members[next(leaf_iter)]] = True
        num_visited += 1
    return max(num_visited, len(forest.members))


class _Scored(NamedTuple):
    """Candidate ids and their exact scores for one query."""

    ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0)

    def nearest_with(
        self, other: "_Scored", query_id: int, neighbours: int
    ) -> "_Scored":
        """Merge with ``other`` and return the top distinct ids by descending score, excluding the query's own id."""
        ids, scores = map(np.concatenate, zip(self, other, strict=True))
        order = np.lexsort((ids, -scores))
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
        order = order[ids[order] != query_id][:neighbours]
        return _Scored(ids[order], scores[order])


def _search_shards(neighbours: int, queries: pa.Table, forests: pa.Table) -> pa.Table:
    top_by_query: dict[int, _Scored] = {}
    for forest in forests.to_pylist():
        if (
            matching_queries := queries.filter(pc.field("width") == forest["width"])
        ).num_rows:
            shard_results = _search_shard(
                read_arrays(forest["file"]),
                forest["leaves"],
                _to_embedding_matrix(matching_queries),
                neighbours,
            )
            for query_id, candidates in zip(
                matching_queries["vec_id"].to_pylist(), shard_results, strict=True
            ):
                top_by_query[query_id] = top_by_query.get(
                    query_id, _Scored()
                ).nearest_with(candidates, query_id, neighbours)
    vec_ids, scores = map(
        np.concatenate, zip(_Scored(), *top_by_query.values(), strict=True)
    )
    query_ids = np.repeat(
        np.fromiter(top_by_query, np.int64),
        [len(result.ids) for result in top_by_query.values()],
    )
    return pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})


def _search_shard(
    shard: dict[str, np.ndarray],
    num_leaves: int,
    query_vectors: np.ndarray,
    neighbours: int,
) -> Iterator[_Scored]:
    """Yield each query's nearest-neighbour candidates from one shard, with exact scores."""
    vectors = shard["vectors"].reshape(-1, query_vectors.shape[1])
    offsets = shard["id_offsets"]
    trees = len(shard["members"]) // len(vectors)
    directions = shard["directions"].reshape(trees, -1, vectors.shape[1] + 1)
    forest = Forest(
        shard["members"].reshape(trees, -1),
        directions,
        shard["thresholds"].reshape(trees, -1),
    )
    shortlists = _shortlist_candidates(
        forest,
        _augment_index_vectors(vectors),
        _augment_query_vectors(query_vectors),
        num_leaves,
        neighbours,
    )
    for query, shortlist in zip(query_vectors, shortlists, strict=True):
        # Ties break on the smaller id, so only a duplicated vector's first ids can rank. One extra covers the query's own.
        id_counts = np.minimum(
            offsets[shortlist + 1] - offsets[shortlist], neighbours + 1
        )
        positions = np.repeat(
            offsets[shortlist] - counts_to_offsets(id_counts)[:-1], id_counts
        ) + np.arange(id_counts.sum())
        # Summing left to right gives identical vectors bit-identical scores in every shard.
        yield _Scored(
            shard["ids"][positions],
            np.repeat(np.cumsum(vectors[shortlist] * query, axis=1)[:, -1], id_counts),
        )


def _shortlist_candidates(
    forest: Forest,
    points: np.ndarray,
    queries: np.ndarray,
    num_leaves: int,
    neighbours: int,
) -> Iterator[np.ndarray]:
    """Yield, for each query, the indices of the top-scoring points in the first ``num_leaves`` leaves it visits.

    Points are filtered in single precision, with a tolerance for rounding error. The shortlist is twice the
    required size because some candidates may share an id with the query or with each other.
    """
    members = forest.leaf_members()
    shortlist_size = min(2 * neighbours + 1, len(points))
    tolerance = 4 * points.shape[1] * np.finfo(np.float32).eps
    for batch in np.array_split(
        queries,
        min(len(queries), math.ceil(len(queries) * num_leaves / _MAX_STEPS_PER_BATCH)),
    ):
        for query, visited_leaves in zip(
            batch,
            np.column_stack(list(islice(forest.walk(batch), num_leaves))),
            strict=True,
        ):
            retrieved = np.zeros(len(points), np.bool_)
            retrieved[members[visited_leaves]] = True
            candidates = (
                np.flatnonzero(retrieved)
                if np.count_nonzero(retrieved) >= shortlist_size
                else np.arange(len(points))
            )
            approx_scores = points.take(candidates, axis=0) @ query
            yield candidates[
                approx_scores
                >= np.partition(approx_scores, -shortlist_size)[-shortlist_size]
                - tolerance
            ]
