"""Harmonic bin packing of tokenised documents into training sequences.

A piece longer than 1/(k+1) and at most 1/k of the capacity is in size class k, and a class k sequence holds
exactly k pieces (Lee and Lee, "A simple on-line bin-packing algorithm", JACM 1985). This requires no search
and no knowledge of other documents, so each partition is packed independently, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallywatch.llm.batches import (
    BLOCK_BYTES,
    SLICE_BYTES,
    prepare_workers,
    to_struct_array,
    split_batches,
)
from tallywatch.llm.bpe import BytePairCodec
from tallywatch.llm.words import counts_to_offsets

SEQUENCE_CAPACITY = 1024
END_TOKEN_ID = 0
NUM_SIZE_CLASSES = 12
MAX_SLACK = 24

SEQUENCES_DDL = (
    "sequence_id long, token_ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


class Piece(NamedTuple):
    """A contiguous span of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        doc_id, doc_tokens, start, ids = self
        return Piece(doc_id, doc_tokens, start, ids[:length]), Piece(
            doc_id, doc_tokens, start + length, ids[length:]
        )


def pack_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = END_TOKEN_ID,
    classes: int = NUM_SIZE_CLASSES,
    max_slack: int = MAX_SLACK,
) -> DataFrame:
    """Return one row per packed sequence of at most ``capacity`` tokens: ``sequence_id``, ``token_ids`` and ``pieces``.

    Token ids are little-endian unsigned 32-bit integers, which a training loop can use without decoding.
    Each document is its tokenised ``text`` followed by ``end_id``, and every token belongs to exactly one piece.
    A piece records its ``doc_id``, its ``start`` in that document, its ``length``, the document's total
    ``doc_tokens``, and its ``offset`` in the sequence. Padding is left to the consumer.

    ``max_slack`` trades padding against splits: a piece that would leave more than this many tokens of its slot unused
    is split to fill a smaller slot exactly. Set it to the capacity to split only documents longer than a sequence.

    A null or empty text becomes just the end token, and a long text spans as many sequences as needed.
    Rows with a null or duplicate id are packed like any other. Other columns are ignored, and empty
    input produces no sequences. Sequence ids are unique but not consecutive. Partitions are sorted
    first, so task retries produce the same sequences.
    """
    if capacity < 1 or classes < 1 or max_slack < 0:
        raise ValueError(
            "The capacity and the number of classes must be positive, and the slack not negative."
        )
    prepare_workers(docs.sparkSession)
    vocabulary = codec.vocabulary

    def tokenise_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in split_batches(batches, BLOCK_BYTES):
            encoded = vocabulary.value.encode(batch["text"]).to_numpy(
                zero_copy_only=False
            )
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                yield Piece(
                    doc_id, len(ids) + 1, 0, np.append(ids, end_id).astype("<u4")
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        sequences = pack_harmonic_bins(
            tokenise_documents(batches), capacity, classes, max_slack
        )
        for sequence_batch in batched(sequences, max(1, SLICE_BYTES // capacity)):
            yield _to_record_batch(sequence_batch, sequence_ids)

    texts_df = docs.select(col("doc_id").cast("long"), "text")
    return texts_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, SEQUENCES_DDL
    )


def pack_harmonic_bins(
    documents: Iterable[Piece], capacity: int, classes: int, max_slack: int
) -> Iterator[list[Piece]]:
    """Pack a stream of documents, keeping one open bin per size class.

    Pieces too small for the last class are packed next-fit in arrival order. At the end, pieces in bins that
    are still open are repacked the same way, so each worker leaves only one incomplete bin.
    """
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    next_fit_bin = _NextFitBin(capacity, max_slack)
    for document in documents:
        for piece in _split_to_fit(document, capacity, classes, max_slack):
            size_class = capacity // len(piece.ids)
            if size_class > classes:
                yield from next_fit_bin.add(piece)
                continue
            open_bins[size_class].append(piece)
            if len(open_bins[size_class]) == size_class:
                yield open_bins.pop(size_class)
    for size_class in sorted(open_bins):
        for piece in open_bins[size_class]:
            yield from next_fit_bin.add(piece)
    if next_fit_bin.pieces:
        yield next_fit_bin.pieces


def _split_to_fit(
    remainder: Piece, capacity: int, classes: int, max_slack: int
) -> Iterator[Piece]:
    """Split off pieces that fill a slot exactly until the remainder nearly fills its own. Class 0 exceeds the capacity."""
    while (size_class := capacity // len(remainder.ids)) <= classes:
        if size_class and capacity // size_class - len(remainder.ids) <= max_slack:
            break
        piece, remainder = remainder.cut(capacity // (size_class + 1))
        yield piece
    yield remainder


class _NextFitBin:
    """A next-fit bin that accepts pieces of any length and closes when one does not fit."""

    def __init__(self, capacity: int, max_slack: int) -> None:
        self._capacity = self._room = capacity
        self._max_slack = max_slack
        self.pieces: list[Piece] = []

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a piece, yielding the completed bin if the piece overflows it."""
        if len(piece.ids) > self._room:
            if self._room > self._max_slack:
                head, piece = piece.cut(self._room)
                self.pieces.append(head)
            yield self.pieces
            self.pieces, self._room = [], self._capacity
        self.pieces.append(piece)
        self._room -= len(piece.ids)


def _to_record_batch(
    sequences: tuple[list[Piece], ...], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    doc_ids, doc_tokens, starts, ids = zip(
        *(piece for sequence in sequences for piece in sequence), strict=True
    )
    piece_counts = [len(sequence) for sequence in sequences]
    token_offsets = counts_to_offsets([len(piece_ids) for piece_ids in ids])
    pieces = to_struct_array(
        doc_id=pa.array(doc_ids, pa.int64()),
        start=pa.array(starts),
        length=np.diff(token_offsets),
        doc_tokens=pa.array(doc_tokens),
        offset=token_offsets[:-1]
        - np.repeat(token_offsets[counts_to_offsets(piece_counts)[:-1]], piece_counts),
    )
    return pa.record_batch(
        {
            "sequence_id": np.fromiter(sequence_ids, np.int64, len(sequences)),
            "token_ids": [
                b"".join(piece.ids for piece in sequence) for sequence in sequences
            ],
            "pieces": pa.ListArray.from_arrays(counts_to_offsets(piece_counts), pieces),
        }
    )
