"""A corpus-wide n-gram language model, built with Spark and stored as a sharded Elias-Fano trie.

Text is split on ASCII whitespace, with A to Z lower-cased, and followed by an end token, which also serves
as the context of a text's first word. Words are identified by a 64-bit hash. Smoothing is interpolated
absolute discounting (Ney, Essen and Kneser, 1994) over add-one unigrams. The probability mass freed by
discounting and pruning goes to the shorter context, so probabilities sum to one.

Fitting takes four shuffles, all of counts that are pre-aggregated per block:

1. Words are hash-partitioned into shards, where they are assigned ids in frequency order.
2. N-grams are counted in buckets keyed on all of their words, which avoids skew from frequent words or pairs.
3. N-grams that reach the minimum count are partitioned by their first two words, and each shard writes its trie.
4. Each trie aggregates its bigrams by first word, and that word's shard computes its backoff weight.

Without pruning, the buckets would filter nothing out. In that case only the longest n-gram starting at each token
is shuffled, directly to its trie, which derives the counts of shorter n-grams by aggregating over prefixes.
"""

import json
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallywatch.folders import HadoopFileSystem, resolve_arrow_path, is_local_path
from tallywatch.llm.batches import repartition_by_index, estimate_text_bytes
from tallywatch.llm.ngram_trie import (
    NO_WORD_ID,
    build_trie,
    dequantise,
    quantise,
    walk_trie,
)
from tallywatch.llm.parcels import (
    MESSAGE_DDL,
    ShuffleRouter,
    aggregate_counts,
    factorize_entries,
    apply_per_destination,
    pack,
    sum_by_group,
)
from tallywatch.llm.shard_files import (
    ShardLookup,
    map_with_lookups,
    read_arrays,
    write_arrays,
)
from tallywatch.llm.words import Words, mix64, counts_to_offsets
from tallywatch.scratch import new_scratch_path

ORDER = 3
MIN_COUNT = 2
DISCOUNT = 0.75
QUANTISATION_BITS = 8

# Bytes of training text per shard. A shard has more n-grams before pruning, so they are counted in several buckets.
SHARD_BYTES = 24 << 20
_BUCKETS_PER_SHARD = 6

# Up to this size, every task memory-maps the whole model. Above it, lookups are shuffled to the shards.
MAX_MAPPED_BYTES = 1 << 30

SCORES_DDL = "doc_id long, n_tokens long, n_known long, base_score double, score double"

_END_HASH = np.uint64(0)
_METADATA_FILE = "model.json"
_SHARD_STATS_DDL = "tokens long, words long, size long"


@dataclass(frozen=True)
class NgramModel:
    """Metadata of a fitted model: its location, ``size`` in bytes, and counts of ``tokens`` and distinct ``words``."""

    folder: str
    order: int
    shards: int
    tokens: int = 0
    words: int = 0
    size: int = 0
    # Models saved without this field store their word backoff weights in the trie files.
    backoffs_in: str = "trie"

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load a fitted model from a folder."""
        return cls(
            **json.loads(
                HadoopFileSystem(spark, folder).read_text(f"{folder}/{_METADATA_FILE}")
            )
            | {"folder": folder}
        )

    def file(self, kind: str, shard: int) -> str:
        """Return the path of a shard's ``words``, ``backoffs`` or ``trie`` file."""
        return f"{self.folder}/{kind}-{shard:06d}.arrow"

    def fits(self, max_mapped_bytes: int) -> bool:
        """Return whether each task can memory-map all model files."""
        return is_local_path(self.folder) and self.size <= max_mapped_bytes


def fit_ngram_model(
    docs: DataFrame,
    folder: str | None = None,
    order: int = ORDER,
    min_count: int = MIN_COUNT,
    discount: float = DISCOUNT,
    bits: int = QUANTISATION_BITS,
    shard_bytes: int = SHARD_BYTES,
    max_mapped_bytes: int = MAX_MAPPED_BYTES,
) -> NgramModel:
    """Count all n-grams in the ``text`` column and write the model to a new folder shared by the executors.

    Every word is kept with its exact count. Longer n-grams are kept if seen at least ``min_count`` times, with
    probabilities quantised to ``bits`` bits. ``folder`` is an absolute path or a URI and defaults to scratch space.

    A null or empty text counts as one end token, and rows are not deduplicated. Other columns are
    ignored. Empty input produces a model with an empty vocabulary that scores every text 0.
    """
    if order < 2 or min_count < 1 or not 0 < discount < 1 or not 1 <= bits <= 16:
        raise ValueError(
            "Needed: an order from 2, a minimum count from 1, a discount below 1, and up to 16 bits."
        )
    spark, docs = docs.sparkSession, docs.select("text")
    num_shards = math.ceil(max(estimate_text_bytes(docs), 1) / shard_bytes)
    num_buckets = num_shards * _BUCKETS_PER_SHARD
    if min_count == 1:
        # Without pruning the tries receive every n-gram, so one trie per bucket is needed for each to fit in a task.
        num_shards = num_buckets
    model = NgramModel(
        folder or new_scratch_path(spark, "ngrams"),
        order,
        num_shards,
        backoffs_in="backoffs",
    )
    fs = HadoopFileSystem(spark, model.folder)
    if fs.names_in(model.folder):
        raise FileExistsError(f"{model.folder} is not empty.")
    fs.make(model.folder)

    word_router = ShuffleRouter(num_shards, count_row=1)
    trie_router = ShuffleRouter(num_shards, count_row=order)
    backoff_router = ShuffleRouter(num_shards)
    bucket_router = ShuffleRouter(num_buckets, count_row=order)
    word_counts_df = map_with_lookups(
        docs,
        _TokenBatch,
        [],
        partial(_count_words, word_router),
        MESSAGE_DDL,
        in_place=True,
    )
    empty_entries = np.empty((2, 0), np.uint64)
    model = _write_shards(
        model,
        word_router.relayed(word_counts_df),
        empty_entries,
        partial(_write_words, model),
    )

    def count_per_batch(count: Callable[[_TokenBatch], pa.Table]) -> DataFrame:
        return map_with_lookups(
            docs,
            _TokenBatch,
            [_word_lookup(model)],
            count,
            MESSAGE_DDL,
            model.fits(max_mapped_bytes),
        )

    if min_count == 1:
        ngrams_df = count_per_batch(partial(_count_paths, trie_router, order))
    else:
        ngrams_df = count_per_batch(
            partial(_count_ngrams, bucket_router, order, min_count)
        )
        ngrams_df = bucket_router.process(
            ngrams_df, partial(_aggregate_and_prune, trie_router, order, min_count)
        )
    ngrams_df = _partition_by_shard(
        model, trie_router.relayed(ngrams_df), np.empty((order + 2, 0), np.int32)
    )
    write = partial(_write_trie, model, backoff_router, discount, bits, min_count == 1)
    bigram_sums_df = apply_per_destination(
        ngrams_df, write, MESSAGE_DDL, count_row=order
    )
    write = partial(_write_backoffs, model, discount, bits)
    model = _write_shards(
        model, backoff_router.relayed(bigram_sums_df), np.empty((4, 0), np.int64), write
    )
    fs.write_text(f"{model.folder}/{_METADATA_FILE}", json.dumps(asdict(model)))
    return model


def score_documents(
    docs: DataFrame, model: NgramModel, max_mapped_bytes: int = MAX_MAPPED_BYTES
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the whole ``text``, and ``base_score`` is the same under the add-one
    unigram model alone. ``n_known`` is the number of in-vocabulary tokens.

    A null or empty text is scored as a single end token. Rows are scored independently, so null ids and duplicate
    rows are preserved. Other columns are ignored, and empty input produces an empty result.
    """
    lookups = [_word_lookup(model, with_backoffs=True), _path_lookup(model)]
    texts_df = docs.select(col("doc_id").cast("long"), "text")
    return map_with_lookups(
        texts_df,
        _TokenBatch,
        lookups,
        partial(_compute_scores, model),
        SCORES_DDL,
        model.fits(max_mapped_bytes),
    )


class _TokenBatch:
    """A batch of texts flattened into one token sequence, with an end token before and after each text.

    ``words`` holds each token's index into the batch's distinct ``hashes``. The word lookup adds ``ids``, ``counts``
    and ``backoffs`` per distinct word. The path lookup adds ``found``, the trie results for the path starting at each token.
    """

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.batch = batch
        words = Words(pc.ascii_lower(batch["text"]))
        self.offsets = counts_to_offsets(words.counts + 2)
        token_hashes = np.insert(
            words.hashes(), np.repeat(words.offsets, 2)[1:-1], _END_HASH
        )
        self.words, self.hashes = pd.factorize(token_hashes, sort=True)

    def paths(self, ids: np.ndarray, order: int) -> np.ndarray:
        """Return the id path starting at each token, as columns. Paths stop at the text's end or at a word without an id."""
        fits_int32 = max(self.ids.max(), self.counts.max()) <= np.iinfo(np.int32).max
        paths = np.zeros((order, len(self.words)), np.int32 if fits_int32 else np.int64)
        paths[0] = ids[self.words]
        can_extend = paths[0] != NO_WORD_ID
        can_extend[self.offsets[1:] - 1] = False
        for depth in range(1, order):
            paths[depth, :-1] = paths[depth - 1, 1:] * can_extend[:-1]
        return paths

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the token values for each text, excluding the leading end token, which only provides context."""
        values[self.offsets[:-1]] = 0
        return np.add.reduceat(values, self.offsets[:-1])


def _hash_partition(rows: np.ndarray, count: int) -> np.ndarray:
    hashes = np.zeros(rows.shape[1], np.uint64)
    for row in rows:
        hashes = mix64(hashes + row.astype(np.uint64))
    return (hashes >> 32) * np.uint64(count) >> 32


def _partition_by_shard(
    model: NgramModel, messages_df: DataFrame, nothing: np.ndarray
) -> DataFrame:
    """Repartition messages by shard, adding an empty message per shard so that no shard is skipped."""
    placeholders_df = messages_df.sparkSession.range(model.shards).select(
        col("id").cast("int"), lit(pack(nothing))
    )
    return repartition_by_index(
        messages_df.union(placeholders_df), "number", model.shards
    )


def _write_shards(
    model: NgramModel, messages_df: DataFrame, nothing: np.ndarray, write: Callable
) -> NgramModel:
    """Write a file for every shard, including empty ones, and return the model with the shard statistics added."""
    stats_df = apply_per_destination(
        _partition_by_shard(model, messages_df, nothing), write, _SHARD_STATS_DDL
    )
    totals = (
        stats_df.agg(*(F.sum(name).alias(name) for name in stats_df.columns))
        .first()
        .asDict()
    )
    return replace(
        model, **{name: getattr(model, name) + total for name, total in totals.items()}
    )


def _count_words(post: ShuffleRouter, tokens: _TokenBatch) -> pa.Table:
    counts = np.bincount(np.delete(tokens.words, tokens.offsets[:-1]))
    entries = np.stack([tokens.hashes, counts.astype(np.uint64)])
    return post.send(entries, _hash_partition(entries[:1], post.destinations))


def _write_words(model: NgramModel, shard: int, entries: np.ndarray) -> pa.Table:
    hashes, counts = aggregate_counts(entries, count_row=1)
    ranks = np.argsort(np.argsort(-counts.astype(np.int64), kind="stable")).astype(
        np.uint32
    )
    arrays = {
        "hashes": hashes,
        "counts": counts.astype(np.min_scalar_type(counts.max(initial=0))),
        "ranks": ranks,
    }
    size = write_arrays(model.file("words", shard), arrays)
    return pa.table(
        {"tokens": [int(counts.sum())], "words": [len(hashes)], "size": [size]}
    )


def _word_lookup(model: NgramModel, with_backoffs: bool = False) -> ShardLookup:
    """Build the vocabulary lookup. Ids derive from shard and rank, so frequent words get small ids without a global sort."""

    def build_requests(tokens: _TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        return tokens.hashes[np.newaxis], _hash_partition(
            tokens.hashes[np.newaxis], model.shards
        )

    def query_shard(shard: int, requests: np.ndarray) -> np.ndarray:
        vocabulary = read_arrays(model.file("words", shard))
        hashes = requests[0]
        positions = np.searchsorted(vocabulary["hashes"], hashes)
        matched = np.flatnonzero(positions < len(vocabulary["hashes"]))
        matched = matched[vocabulary["hashes"][positions[matched]] == hashes[matched]]
        ranks = vocabulary["ranks"][positions[matched]].astype(np.int64)
        results = np.tile([[NO_WORD_ID], [0], [1.0]], len(hashes))
        results[0, matched] = 1 + shard + model.shards * ranks
        results[1, matched] = vocabulary["counts"][positions[matched]]
        if with_backoffs:
            results[2, matched] = dequantise(
                read_arrays(model.file(model.backoffs_in, shard)), "word_backoff", ranks
            )
        return results

    def apply_results(tokens: _TokenBatch, results: np.ndarray) -> None:
        (tokens.ids, tokens.counts), tokens.backoffs = (
            results[:2].astype(np.int64),
            results[2],
        )

    return ShardLookup(build_requests, query_shard, apply_results)


def _count_ngrams(
    post: ShuffleRouter, order: int, min_count: int, tokens: _TokenBatch
) -> pa.Table:
    """Emit each distinct n-gram's ids, its count in the batch, and the corpus count of its first word.

    An n-gram cannot be more frequent than its words, so n-grams containing a word below ``min_count`` are skipped.
    """
    paths = tokens.paths(
        np.where(tokens.counts >= min_count, tokens.ids, NO_WORD_ID), order
    )
    tables = []
    for length in range(2, order + 1):
        starts = np.flatnonzero(paths[length - 1])
        unique_indices, group_ids = factorize_entries(
            row[starts] for row in paths[:length]
        )
        entries = np.zeros((order + 2, len(unique_indices)), paths.dtype)
        entries[:length] = paths[:length].take(starts[unique_indices], axis=1)
        entries[-2], entries[-1] = (
            np.bincount(group_ids),
            tokens.counts[tokens.words[starts[unique_indices]]],
        )
        tables.append(
            post.send(entries, _hash_partition(entries[:length], post.destinations))
        )
    return pa.concat_tables(tables)


def _count_paths(post: ShuffleRouter, order: int, tokens: _TokenBatch) -> pa.Table:
    """Like ``_count_ngrams``, but count only the longest n-gram starting at each token and route it directly to its trie."""
    paths = tokens.paths(tokens.ids, order)
    starts = np.flatnonzero(paths[1])
    unique_indices, group_ids = factorize_entries(row[starts] for row in paths)
    entries = np.empty((order + 2, len(unique_indices)), paths.dtype)
    entries[:order] = paths.take(starts[unique_indices], axis=1)
    entries[-2], entries[-1] = (
        np.bincount(group_ids),
        tokens.counts[tokens.words[starts[unique_indices]]],
    )
    return post.send(entries, _hash_partition(entries[:2], post.destinations))


def _aggregate_and_prune(
    post: ShuffleRouter, order: int, min_count: int, _: int, entries: np.ndarray
) -> pa.Table:
    """Aggregate n-gram counts and route the n-grams that reach ``min_count`` to their tries."""
    totals = aggregate_counts(entries, count_row=order)
    ngrams = totals[:, totals[order] >= min_count]
    return post.send(ngrams, _hash_partition(ngrams[:2], post.destinations))


def _expand_prefixes(paths: np.ndarray, order: int) -> np.ndarray:
    """Expand distinct longest n-grams into all their prefixes of two or more words, summing the counts per prefix."""
    ngrams = [paths[:, paths[order - 1] != NO_WORD_ID]]
    for length in range(2, order):
        prefixes = paths.compress(paths[length - 1] != NO_WORD_ID, axis=1)
        prefixes[length:order] = NO_WORD_ID
        ngrams.append(aggregate_counts(prefixes, count_row=order))
    return np.concatenate(ngrams, axis=1)


def _write_trie(
    model: NgramModel,
    post: ShuffleRouter,
    discount: float,
    bits: int,
    longest_only: bool,
    shard: int,
    entries: np.ndarray,
) -> pa.Table:
    """Write a trie of distinct n-grams, then emit each first word's id, total and distinct bigram counts, and own count."""
    ngrams = _expand_prefixes(entries, model.order) if longest_only else entries
    write_arrays(
        model.file("trie", shard),
        build_trie(ngrams[:-2], ngrams[-2], ngrams[-1], discount, bits),
    )

    bigrams = ngrams[:, ~ngrams[2:-2].any(axis=0)]
    unique_indices, group_ids = factorize_entries(bigrams[:1])
    bigram_totals = sum_by_group(group_ids, bigrams[-2], len(unique_indices))
    sums = np.stack(
        [
            bigrams[0, unique_indices],
            bigram_totals,
            np.bincount(group_ids),
            bigrams[-1, unique_indices],
        ]
    )
    return post.send(sums, (sums[0] - 1) % post.destinations)


def _write_backoffs(
    model: NgramModel, discount: float, bits: int, shard: int, sums: np.ndarray
) -> pa.Table:
    ids, bigram_totals, num_bigrams, word_counts = sums
    ranks = (ids - 1) // model.shards
    num_words = len(read_arrays(model.file("words", shard))["ranks"])
    discounted_totals = sum_by_group(
        ranks, bigram_totals, num_words
    ) - discount * sum_by_group(ranks, num_bigrams, num_words)
    backoffs = np.ones(num_words)
    backoffs[ranks] = 1 - discounted_totals[ranks] / word_counts
    size = write_arrays(
        model.file(model.backoffs_in, shard), quantise("word_backoff", backoffs, bits)
    )
    fs, trie_path = resolve_arrow_path(model.file("trie", shard))
    return pa.table(
        {"tokens": [0], "words": [0], "size": [size + fs.get_file_info(trie_path).size]}
    )


def _path_lookup(model: NgramModel) -> ShardLookup:
    def build_requests(tokens: _TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        paths = tokens.paths(tokens.ids, model.order)
        unique_indices, tokens.path_numbers = factorize_entries(paths)
        unique_paths = paths.take(unique_indices, axis=1)
        return unique_paths, _hash_partition(unique_paths[:2], model.shards)

    def query_shard(shard: int, paths: np.ndarray) -> np.ndarray:
        return walk_trie(read_arrays(model.file("trie", shard)), paths)

    def apply_results(tokens: _TokenBatch, results: np.ndarray) -> None:
        tokens.found = results.take(tokens.path_numbers, axis=1)

    return ShardLookup(build_requests, query_shard, apply_results)


def _compute_scores(model: NgramModel, tokens: _TokenBatch) -> pa.Table:
    unigram_probs = ((tokens.counts + 1) / (model.tokens + model.words + 1))[
        tokens.words
    ]
    probabilities = unigram_probs.copy()
    backoffs = tokens.backoffs[tokens.words]
    for context_len in range(1, model.order):
        # The path starting ``context_len`` tokens earlier has this token's discounted probability and its context's backoff weight.
        discounted_probs, next_backoffs = tokens.found[
            2 * context_len - 2 : 2 * context_len
        ]
        probabilities[context_len:] = (
            discounted_probs[:-context_len]
            + backoffs[:-context_len] * probabilities[context_len:]
        )
        backoffs = next_backoffs
    return pa.table(
        {
            "doc_id": tokens.batch["doc_id"],
            "n_tokens": np.diff(tokens.offsets) - 1,
            "n_known": tokens.per_text(np.sign(tokens.counts)[tokens.words]),
            "base_score": tokens.per_text(np.log10(unigram_probs)),
            "score": tokens.per_text(np.log10(np.minimum(probabilities, 1))),
        }
    )
