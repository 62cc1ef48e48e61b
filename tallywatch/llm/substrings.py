"""Substring deduplication, using a count-min sketch as a prefilter for exact grouping.

Most windows in a corpus are unique, and grouping all of them exactly would shuffle several times the corpus size.
A count-min sketch (Cormode and Muthukrishnan, J. Algorithms 2005) never underestimates, so windows with
an estimated count of one can be skipped without missing any duplicates.

The sketch must grow with the corpus, so it is sharded by hash and never collected or broadcast:

1. Each block of documents builds a partial sketch of its windows and partitions it by shard.
2. Each shard merges the partial sketches and returns the candidate duplicates to each block.
3. Each block sends a 128-bit digest of each candidate window for exact grouping.
4. Each shard reports the false positives: candidates whose digest occurs only once.
5. Each block removes the words covered by the remaining candidates.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallywatch.llm.batches import (
    BLOCK_BYTES,
    get_block_documents,
    repartition_by_index,
    partition_into_blocks,
    to_struct_array,
)
from tallywatch.llm.parcels import (
    MESSAGE_DDL,
    ShuffleRouter,
    factorize_entries,
    opened,
    sum_by_group,
)
from tallywatch.llm.words import (
    WHITE_SPACE,
    Words,
    count_flags_per_range,
    window_coverage_mask,
    mix64,
    window_start_indices,
    window_hashes,
)
from tallywatch.operators.frames import union_by_name

WINDOW_WORDS = 35

# These settings give a false positive rate of about 1% on unique windows.
SKETCH_DEPTH = 3
COUNTERS_PER_KEY = 4

_ADDED_COLUMNS_DDL = "n_words long, n_removed long, removed_spans array<struct<first_word: long, n_words: long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed,
    including repeats within a document, and duplicates are detected on the original input. Whitespace before
    a removed span is kept and whitespace after it is dropped. Adds ``n_words``, ``n_removed`` and
    ``removed_spans`` (zero-based word offsets).

    All rows are returned. Null, empty and short texts are unchanged, and long texts are searched in full.
    Identical rows count as duplicates, and IDs are ignored. Other columns pass through unless their name
    collides with an added column. Empty input gives empty output.

    Each task processes ``block_bytes`` of text at a time, and a window emits one entry per block regardless
    of its frequency. Use 64 MB for tens of terabytes, to limit the number of blocks and relays.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_DDL)
    docs = docs.drop(*added_schema.names)
    blocks, num_blocks = partition_into_blocks(docs, block_bytes)
    # The shard count equals the block count, so one router handles both directions.
    router = ShuffleRouter(num_blocks)

    sketches = blocks.applyInArrow(
        lambda block: _sketch_block(window, router, block), MESSAGE_DDL
    )
    estimates = router.delivered(
        router.process(sketches, partial(_merge_and_estimate, router))
    )
    digests = blocks.cogroup(estimates.groupBy("number")).applyInArrow(
        partial(_digest_block, window, router), MESSAGE_DDL
    )
    false_positives = router.relayed(
        router.process(digests, partial(_find_false_positives, router))
    )
    replies = repartition_by_index(
        union_by_name([estimates, false_positives.withColumn("exact", lit(True))]),
        "number",
        num_blocks,
    )
    schema = StructType([*docs.schema, *added_schema])
    return blocks.cogroup(replies.groupBy("number")).applyInArrow(
        partial(_remove_block_passages, window, router), schema
    )


def _window_keys(
    words: Words, window: int, post: ShuffleRouter
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's start index and key. The high bits select the shard, and the low 32 its counters."""
    starts = window_start_indices(words.offsets, window)
    return starts, window_hashes(words.hashes(), window)[starts] % np.uint64(
        post.destinations << 32
    )


def _sketch_block(window: int, post: ShuffleRouter, block: pa.Table) -> pa.Table:
    """Emit a block's sparse sketch: distinct keys with counts capped at two, so a hot key is a single entry."""
    keys, counts = np.unique_counts(
        _window_keys(Words(get_block_documents(block)["text"]), window, post)[1]
    )
    sketch = np.empty((3, len(keys)), np.uint32)
    sketch[0], sketch[1], sketch[2] = (
        keys,
        np.minimum(counts, 2),
        block["block"][0].as_py(),
    )
    return post.send(sketch, keys >> 32)


def count_min_estimates(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a count-min sketch and return each key's estimated total, which is never an underestimate."""
    width_bits = max(1, COUNTERS_PER_KEY * len(keys) - 1).bit_length()
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    hashes = keys.astype(np.uint64)
    for _ in range(SKETCH_DEPTH):
        hashes = mix64(hashes)
        buckets = (hashes >> (64 - width_bits)).view(np.int64)
        counters = np.zeros(1 << width_bits, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _merge_and_estimate(
    post: ShuffleRouter, shard: int, sketches: np.ndarray
) -> pa.Table:
    keys, _, block_ids = sketches[:, count_min_estimates(*sketches[:2]) > 1]
    return post.send(keys[np.newaxis] | np.uint64(shard << 32), block_ids)


def _find_candidate_windows(
    words: Words, window: int, post: ShuffleRouter, estimates: pa.Table
) -> np.ndarray:
    """Return the start indices of the windows that the sketch flagged as candidate duplicates."""
    if not estimates.num_rows:
        return np.empty(0, np.int64)
    starts, keys = _window_keys(words, window, post)
    return starts[pd.Index(opened(estimates)[0]).get_indexer(keys) >= 0]


def _digest_block(
    window: int, post: ShuffleRouter, block: pa.Table, estimates: pa.Table
) -> pa.Table:
    """Emit one entry per distinct candidate: an occurrence's start index, count capped at two, block ID and digest."""
    words = Words(get_block_documents(block)["text"])
    candidates = _find_candidate_windows(words, window, post, estimates)
    digests = np.fromiter(
        map(xxhash.xxh3_128_digest, words.phrases(candidates, candidates + window)),
        "V16",
    )
    digest_halves = digests.view(np.uint64).reshape(-1, 2).T
    unique_indices, group_ids = factorize_entries(digest_halves)
    unique_indices.sort()
    entries = np.empty((5, len(unique_indices)), np.uint64)
    entries[0], entries[1] = (
        candidates[unique_indices],
        np.minimum(np.bincount(group_ids), 2)[group_ids[unique_indices]],
    )
    entries[2], entries[3:] = (
        block["block"][0].as_py(),
        digest_halves[:, unique_indices],
    )
    return post.send(entries, entries[3] % np.uint64(post.destinations))


def _find_false_positives(post: ShuffleRouter, _: int, entries: np.ndarray) -> pa.Table:
    starts, counts, block_ids, *digest_halves = entries
    unique_indices, group_ids = factorize_entries(digest_halves)
    is_singleton = sum_by_group(group_ids, counts, len(unique_indices))[group_ids] == 1
    return post.send(starts[np.newaxis, is_singleton], block_ids[is_singleton])


def _remove_block_passages(
    window: int, post: ShuffleRouter, block: pa.Table, replies: pa.Table
) -> pa.Table:
    documents = pa.table(get_block_documents(block))
    texts = documents["text"].combine_chunks()
    words = Words(texts)
    duplicate_starts = _find_candidate_windows(
        words, window, post, replies.filter(replies["exact"].is_null())
    )
    if (false_positives := replies.filter(replies["exact"])).num_rows:
        duplicate_starts = np.delete(
            duplicate_starts,
            np.searchsorted(
                duplicate_starts, opened(false_positives)[0].astype(np.int64)
            ),
        )
    removed_mask = window_coverage_mask(duplicate_starts, window, len(words))

    starts, ends = _spans(removed_mask, words.offsets)
    text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    spans = to_struct_array(
        first_word=starts - words.offsets[text_indices], n_words=ends - starts
    )
    columns = dict(zip(documents.column_names, documents.columns, strict=True))
    return pa.table(
        columns
        | {
            "text": _remove_spans(texts, words, text_indices, starts, ends),
            "n_words": words.counts,
            "n_removed": count_flags_per_range(removed_mask, words.offsets),
            "removed_spans": pa.ListArray.from_arrays(
                np.searchsorted(starts, words.offsets), spans
            ),
        }
    )


def _spans(
    removed_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of removed words, splitting runs at text boundaries."""
    continues_span = np.zeros(len(removed_mask) + 1, np.bool_)
    continues_span[1:-1] = removed_mask[1:] & removed_mask[:-1]
    continues_span[offsets] = False
    return (
        np.flatnonzero(removed_mask & ~continues_span[:-1]),
        np.flatnonzero(removed_mask & ~continues_span[1:]) + 1,
    )


def _remove_spans(
    texts: pa.Array,
    words: Words,
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Remove the spans from the texts. If a span ends a text, the whitespace before it is also stripped."""
    cleaned = texts.cast(pa.binary()).to_pylist()
    for text_idx, first_span, num_spans in zip(
        *np.unique(text_indices, return_index=True, return_counts=True), strict=True
    ):
        spans = slice(first_span, first_span + num_spans)
        keep_starts = [
            words.text_offsets[text_idx] + 1,
            *words.starts[ends[spans][ends[spans] < words.offsets[text_idx + 1]]],
        ]
        keep_stops = [*words.starts[starts[spans]], words.text_offsets[text_idx + 1]]
        text = b"".join(
            words.data[start:stop]
            for start, stop in zip(keep_starts, keep_stops, strict=False)
        )
        cleaned[text_idx] = (
            text if len(keep_starts) == len(keep_stops) else text.rstrip(WHITE_SPACE)
        )
    return pa.array(cleaned, pa.binary()).view(pa.string())
