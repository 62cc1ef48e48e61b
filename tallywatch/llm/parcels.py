"""Efficient shuffling of many small numeric records.

A Spark row takes about 40 bytes, which is too much for a single hash or n-gram. Entries are therefore batched
into messages (``parcels``): rows whose payload is a compressed matrix with one column per entry.
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallywatch.llm.batches import repartition_by_index

MESSAGE_DDL = "number int, payload binary"

# Maximum number of messages that entries are split into in a single hop.
FAN_OUT = 2048

# Number of newly unpacked entries an aggregating destination buffers before running a partial aggregation.
MAX_BUFFERED_ENTRIES = 1 << 21

_ARROW_SCHEMA = pa.schema({"number": pa.int32(), "payload": pa.binary()})
_HEADER = struct.Struct("<ccHQ")


class ShuffleRouter:
    """Routes entries to a fixed number of indexed destinations, such as shards or blocks.

    The number of destinations grows with the corpus, so one message per destination would be nearly empty.
    Above ``FAN_OUT`` destinations, each message covers a range of them and goes to a relay in that range,
    which merges its input and splits it again. This keeps messages full at any scale, at the cost of one
    extra shuffle per factor of ``FAN_OUT``.

    If ``count_row`` is set, relays sum that row over entries with the same key (the rows before it). A key
    emitted by every sender then arrives only once per relay.
    """

    def __init__(self, num_destinations: int, count_row: int | None = None) -> None:
        self.destinations = num_destinations
        self._count_row = count_row
        hops = next(hops for hops in count(1) if FAN_OUT**hops >= num_destinations)
        self._spans = [
            math.ceil(num_destinations ** (1 / hops)) ** hops_left
            for hops_left in reversed(range(hops))
        ]

    def send(self, entries: np.ndarray, destinations: np.ndarray) -> pa.Table:
        """Build messages that route each matrix column to its destination. Must be called inside a Spark task."""
        return _build_messages(entries, destinations, self._spans[0])

    def relayed(self, parcels: DataFrame) -> DataFrame:
        """Run all relay hops, after which each message's ``number`` is its final destination."""
        for span in self._spans[1:]:
            by_relay = repartition_by_index(
                parcels, "number", self.destinations
            ).sortWithinPartitions("number")
            parcels = by_relay.mapInArrow(
                partial(_relay, span, self._count_row), MESSAGE_DDL
            )
        return parcels

    def delivered(self, parcels: DataFrame) -> DataFrame:
        """Relay the messages and repartition them by destination."""
        return repartition_by_index(self.relayed(parcels), "number", self.destinations)

    def process(
        self, parcels: DataFrame, handler: Callable[[int, np.ndarray], pa.Table]
    ) -> DataFrame:
        """Call ``handler`` with each destination's index and all its entries, and return the messages it emits."""
        return apply_per_destination(self.delivered(parcels), handler, MESSAGE_DDL)


def apply_per_destination(
    messages: DataFrame,
    handler: Callable[[int, np.ndarray], pa.Table],
    schema: str,
    count_row: int | None = None,
) -> DataFrame:
    """Call ``handler`` with the index and entries of each destination that received messages.

    If ``count_row`` is set, the entries are aggregated first.
    """
    decode = opened if count_row is None else partial(_unpack_and_aggregate, count_row)
    return messages.groupBy("number").applyInArrow(
        lambda key, group: handler(key[0].as_py(), decode(group)), schema
    )


def opened(parcels: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Unpack one or more messages and concatenate their entries, in no particular order."""
    return np.concatenate(
        [unpack(payload.as_py()) for payload in parcels["payload"]], axis=1
    )


def _unpack_and_aggregate(count_row: int, parcels: pa.Table) -> np.ndarray:
    """Unpack and aggregate messages incrementally, so keys emitted by every sender do not accumulate in memory."""
    buffer, n_pending = [], 0
    for payload in parcels["payload"]:
        if n_pending > MAX_BUFFERED_ENTRIES:
            buffer = [aggregate_counts(np.concatenate(buffer, axis=1), count_row)]
            n_pending = 0
        buffer.append(unpack(payload.as_py()))
        n_pending += buffer[-1].shape[1]
    return aggregate_counts(np.concatenate(buffer, axis=1), count_row)


def _build_messages(
    entries: np.ndarray, destinations: np.ndarray, span: int
) -> pa.Table:
    # The relay depends only on the sender's partition ID, so a retried task picks the same one.
    relay = TaskContext.get().partitionId() % span
    if span > 1:
        entries = np.vstack([entries, destinations.astype(entries.dtype)])
    rows = [
        {
            "number": range_id * span + relay,
            "payload": pack(entries.take(indices, axis=1)),
        }
        for range_id, indices in group_indices(destinations // span)
    ]
    return pa.Table.from_pylist(rows, _ARROW_SCHEMA)


def _relay(
    span: int, count_row: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, indices in group_indices(batch["number"].to_numpy()):
            entries = opened(batch.take(indices))
            entries = (
                entries if count_row is None else aggregate_counts(entries, count_row)
            )
            yield from _build_messages(
                entries[:-1], entries[-1].astype(np.int64), span
            ).to_batches()


def pack(matrix: np.ndarray) -> bytes:
    """Compress a matrix of floats or non-negative integers. Compression is best when the first row is sorted."""
    stored = matrix
    if matrix.dtype.kind != "f":
        stored = matrix.astype(
            np.min_scalar_type(int(matrix.max(initial=0))), order="C"
        )
        stored[0, 1:] = np.diff(stored[0])
    # Split into byte planes, since bytes of the same significance compress better together.
    planes = (
        np.ascontiguousarray(stored)
        .view(np.uint8)
        .reshape(*stored.shape, stored.itemsize)
        .transpose(0, 2, 1)
    )
    header = _HEADER.pack(
        matrix.dtype.char.encode(), stored.dtype.char.encode(), *matrix.shape
    )
    return header + pa.compress(
        np.ascontiguousarray(planes).ravel(), "zstd", asbytes=True
    )


def unpack(payload: bytes) -> np.ndarray:
    """Decompress a payload produced by ``pack`` into the original matrix."""
    original_dtype, stored_dtype, n_rows, n_cols = _HEADER.unpack_from(payload)
    width = np.dtype(stored_dtype).itemsize
    raw = pa.decompress(
        memoryview(payload)[_HEADER.size :], n_rows * width * n_cols, "zstd"
    )
    planes = np.frombuffer(raw, np.uint8).reshape(n_rows, width, n_cols)
    stored = (
        np.stack([planes[:, byte] for byte in range(width)], axis=2)
        .view(stored_dtype)
        .reshape(n_rows, n_cols)
    )
    if stored.dtype.kind != "f":
        stored[0] = np.cumsum(stored[0], dtype=stored.dtype)
    return stored.astype(original_dtype, copy=False)


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key in ascending order, with the sorted indices where it occurs."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(int(keys.max(initial=0)))), kind="stable"
    )
    for start, end in pairwise(
        [*np.flatnonzero(flag_run_starts(keys[order])).tolist(), len(order)]
    ):
        yield int(keys[order[start]]), order[start:end]


def flag_run_starts(*rows: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the entries that differ from the previous entry in any row."""
    starts = np.zeros(len(rows[0]), np.bool_)
    starts[:1] = True
    for row in rows:
        starts[1:] |= row[1:] != row[:-1]
    return starts


def factorize_entries(rows: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Group entries by the composite key formed from rows of non-negative integers.

    Returns the index of one representative per group, in lexicographic key order, and each entry's group ID.
    """
    keys, *other_rows = rows
    for row in other_rows:
        if int(row.max(initial=0)) >= 1 << 32:
            row = np.unique_inverse(row).inverse_indices
        radix = int(row.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = np.unique_inverse(keys).inverse_indices
        keys = keys.astype(np.int64, copy=False) * radix + row.astype(
            np.int64, copy=False
        )
    unique_keys, groups = np.unique_inverse(keys)
    representatives = np.empty(len(unique_keys), np.int64)
    representatives[groups] = np.arange(len(groups))
    return representatives, groups


def sum_by_group(groups: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Return the exact integer sum of ``values`` for each of ``count`` groups."""
    sums = np.zeros(count, np.int64)
    np.add.at(sums, groups, values.astype(np.int64, copy=False))
    return sums


def aggregate_counts(entries: np.ndarray, count_row: int) -> np.ndarray:
    """Group entries by the rows before ``count_row`` and sum their counts. The result is sorted by key."""
    representatives, groups = factorize_entries(entries[:count_row])
    totals = entries.take(representatives, axis=1)
    totals[count_row] = sum_by_group(groups, entries[count_row], len(representatives))
    return totals
