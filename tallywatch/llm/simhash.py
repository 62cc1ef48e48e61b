"""Near-duplicate detection with SimHash, using covering locality-sensitive hashing to generate candidates.

Standard bit sampling can miss close pairs. In a covering family of masks (Pagh, "Locality-sensitive hashing
without false negatives", SODA 2016), any small set of differing bits is excluded by at least one mask.
Every pair within the Hamming radius therefore shares a bucket, and the resulting groups are exact.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, explode, expr, lit, xxhash64

from tallywatch.llm.batches import make_sliced_udf
from tallywatch.llm.words import Words, counts_to_offsets
from tallywatch.operators.frames import join_salted, union_by_name
from tallywatch.operators.graph import contract_graph, resolve_components
from tallywatch.scratch import Saved, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

# Buckets with more distinct fingerprints than this are split further instead of being compared pairwise.
MAX_BUCKET_SIZE = 2048

# The graph is contracted with joins until the remaining edges fit in a single task, at 16 bytes each.
EDGES_PER_TASK = 1_000_000

_BITS_OF_BYTE = (np.arange(256)[:, np.newaxis] >> np.arange(8) & 1).astype(np.float64)
_ALL_BITS = -1


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with its ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Two documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``component_id`` is the minimum ``doc_id`` in the connected component. Texts are not truncated.

    Text that is null or has no words gets fingerprint 0 and is matched like any other. Matching uses only
    the text, so duplicate rows are all returned and rows with the same ID may be in different components.
    ``component_id`` is null only if every ID in the component is null. Other columns are ignored, and empty
    input gives empty output.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    component_ids = components.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_salted(components, component_ids, ["component"]).selectExpr(
        "doc_id", "node AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the minimum ``doc_id`` from each group found by ``near_duplicate_groups``.

    Null IDs sort last. Ties are broken by text hash; among rows with the same ID and text, an arbitrary one is kept.
    """
    min_sort_key = expr(
        "min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash)) AS first"
    )
    representatives = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("component")
        .agg(min_sort_key)
    )
    keys_to_keep = representatives.selectExpr(
        "concat_ws(' ', first.doc_id, first.text_hash) AS identity"
    )
    keyed_docs = docs.selectExpr(
        "concat_ws(' ', doc_id, xxhash64(text)) AS identity", "struct(*) AS document"
    )
    # Deduplicating first drops repeated rows before the shuffle, and the join reuses the same partitioning.
    return (
        keyed_docs.dropDuplicates(["identity"])
        .join(keys_to_keep, "identity", "left_semi")
        .select("document.*")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    fingerprint_udf = make_sliced_udf(
        docs.sparkSession, partial(fingerprints, shingle_words=shingle_words), "long"
    )
    nodes = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        fingerprint_udf("text").alias("node"),
    )
    return materialize(
        with_connected_components(
            materialize(nodes, "fingerprints").rows, max_distance
        ),
        "groups",
    ).rows


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Compute each text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = Words(pc.ascii_lower(texts))
    n_shingles = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    doc_indices = np.repeat(np.arange(len(texts)), n_shingles)
    starts = (
        np.arange(len(doc_indices))
        + (words.offsets - counts_to_offsets(n_shingles))[doc_indices]
    )
    shingles = words.phrases(
        starts, np.minimum(starts + shingle_words, words.offsets[1:][doc_indices])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(doc_indices)
    )

    majority = np.empty((len(texts), 8, 8), np.bool_)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histograms = np.bincount(
            doc_indices * 256 + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        majority[:, byte_index] = (
            2 * (histograms @ _BITS_OF_BYTE) > n_shingles[:, np.newaxis]
        )
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def with_connected_components(
    nodes: DataFrame,
    max_distance: int,
    bucket_limit: int = MAX_BUCKET_SIZE,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add a ``component`` label, shared by all connected rows, to materialized rows with a fingerprint in ``node``."""
    if not 0 <= max_distance < bucket_limit.bit_length() - 1:
        raise ValueError(
            f"The distance must be from 0 to {bucket_limit.bit_length() - 2} bits."
        )
    merges, remaining_edges = contract_graph(
        _build_edges(nodes, max_distance, bucket_limit), until=links_per_task
    )
    if remaining_edges.row_count:
        merges.append(
            remaining_edges.rows.coalesce(1).mapInArrow(
                _merge_components_locally, "node long, leader long"
            )
        )
    return resolve_components(nodes, merges)


def covering_masks(free_bits: int, max_distance: int) -> list[int]:
    """Build signed 64-bit masks over ``free_bits`` such that any ``max_distance`` bits are excluded by some mask.

    Each bit is assigned a non-zero binary vector of length ``max_distance + 1``. Each non-zero vector defines a mask:
    the bits whose assigned vector has an odd dot product with it. ``max_distance`` vectors cannot span the space,
    so some vector is orthogonal to those of all the differing bits.
    """
    vectors = sorted(range(1, 2 << max_distance), key=int.bit_count)
    bits = [
        1 << position if position < 63 else -1 << position
        for position in range(64)
        if free_bits >> position & 1
    ]
    return [
        sum(
            bit
            for i, bit in enumerate(bits)
            if (vectors[i % len(vectors)] & mask_vector).bit_count() % 2
        )
        for mask_vector in vectors
    ]


def _build_edges(nodes: DataFrame, max_distance: int, bucket_limit: int) -> Saved:
    """Build enough edges between distinct fingerprints to connect every pair within ``max_distance``.

    Members of a bucket match on all bits of its mask. Oversized buckets are split with a new covering family
    over the remaining free bits. This loses no pairs and roughly halves the free bits, so it terminates quickly.
    """
    refine_udf = make_sliced_udf(
        nodes.sparkSession, partial(_refine_masks, max_distance), "array<long>"
    )
    masks = array(
        *(lit(mask).cast("long") for mask in covering_masks(_ALL_BITS, max_distance))
    )
    entries = nodes.select("node").distinct().withColumn("mask", explode(masks))
    edge_dfs = []
    while True:
        entries = entries.withColumn("bits", expr("node & mask"))
        bucket_sizes = entries.groupBy("mask", "bits").count()
        oversized = materialize(
            bucket_sizes.filter(col("count") > bucket_limit).drop("count"), "buckets"
        )
        if not oversized.row_count:
            edge_dfs.append(_find_bucket_edges(entries, max_distance))
            return materialize(union_by_name(edge_dfs).distinct(), "links")
        flagged = join_salted(
            entries,
            oversized.rows.withColumn("oversized", lit(True)),
            ["mask", "bits"],
            "left",
        )
        flagged = materialize(flagged, "entries").rows
        edge_dfs.append(
            _find_bucket_edges(flagged.filter("oversized IS NULL"), max_distance)
        )
        entries = (
            flagged.filter("oversized")
            .select("node", explode(refine_udf(array("mask"))).alias("mask"))
            .distinct()
        )


def _refine_masks(max_distance: int, masks: pa.ListArray) -> pa.Array:
    encoded = masks.flatten().dictionary_encode()
    refined = [
        [mask | extra_bits for extra_bits in covering_masks(~mask, max_distance)]
        for mask in encoded.dictionary.to_pylist()
    ]
    return pa.array(refined, pa.list_(pa.int64())).take(encoded.indices)


def _find_bucket_edges(entries: DataFrame, max_distance: int) -> DataFrame:
    buckets = entries.groupBy("mask", "bits").agg(collect_list("node").alias("members"))
    candidate_buckets = buckets.filter("size(members) > 1").select("members")
    return candidate_buckets.mapInArrow(
        partial(_find_spanning_edges, max_distance), "low long, high long"
    )


def _find_spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute Hamming distances within each bucket and emit at most one edge per member instead of all close pairs."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        nodes, node_indices = np.unique_inverse(members)
        roots = np.arange(len(nodes))
        left_indices = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left_indices = left_indices[
                left_indices + offset < bucket_ends[left_indices]
            ]
            differing_bits = (
                members[left_indices] ^ members[left_indices + offset]
            ).view(np.uint64)
            matches = left_indices[np.bitwise_count(differing_bits) <= max_distance]
            roots = _union_find(
                roots, node_indices[matches], node_indices[matches + offset]
            )
        is_child = roots != np.arange(len(nodes))
        yield pa.record_batch({"low": nodes[roots[is_child]], "high": nodes[is_child]})


def _merge_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique_inverse(
        np.stack([edges["low"].to_numpy(), edges["high"].to_numpy()])
    )
    yield pa.record_batch(
        {"node": nodes, "leader": nodes[_union_find(np.arange(len(nodes)), *endpoints)]}
    )


def _union_find(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the components of each ``src``/``dst`` pair and return every node's root, the minimum of its component."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots
