"""Lookup tables that are too large to broadcast, stored as one Arrow file per shard in a shared directory."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallywatch.folders import resolve_arrow_path, is_local_path
from tallywatch.llm.batches import (
    BLOCK_BYTES,
    get_block_documents,
    repartition_by_index,
    partition_into_blocks,
    prepare_workers,
    split_batches,
)
from tallywatch.llm.parcels import MESSAGE_DDL, ShuffleRouter, group_indices, opened
from tallywatch.llm.words import mix64


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> int:
    """Write named arrays and return the file size. The write is atomic, even with concurrent task attempts."""
    fs, path = resolve_arrow_path(uri)
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    batch = pa.record_batch(columns)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with (
        fs.open_output_stream(temp_path) as stream,
        pa.ipc.new_file(stream, batch.schema) as writer,
    ):
        writer.write_batch(batch)
    fs.move(temp_path, path)
    return fs.get_file_info(path).size


def read_arrays(uri: str) -> dict[str, np.ndarray]:
    """Read named arrays from a file. Local or mounted files are memory-mapped, so only accessed pages are read."""
    fs, path = resolve_arrow_path(uri)
    with (
        pa.memory_map(path) if is_local_path(uri) else fs.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


class ShardLookup[State](NamedTuple):
    """One round of shard lookups for a batch of documents.

    ``ask`` takes the batch state and returns a request matrix and the shard ID of each request. ``answer`` takes
    a shard ID and its requests and returns a float matrix. ``learn`` stores all responses in the state.
    """

    ask: Callable[[State], tuple[np.ndarray, np.ndarray]]
    answer: Callable[[int, np.ndarray], np.ndarray]
    learn: Callable[[State, np.ndarray], None]

    def answers(self, requests: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """Return the responses to one or more requests, querying one shard at a time."""
        responses = None
        for shard, indices in group_indices(shards):
            shard_responses = self.answer(shard, requests.take(indices, axis=1))
            if responses is None:
                responses = np.empty(
                    (len(shard_responses), len(shards)), shard_responses.dtype
                )
            responses[:, indices] = shard_responses
        return responses


def map_with_lookups[State](
    docs: DataFrame,
    begin: Callable[[pa.RecordBatch], State],
    lookups: Sequence[ShardLookup[State]],
    finish: Callable[[State], pa.Table],
    schema: str,
    in_place: bool,
) -> DataFrame:
    """Build a state for each document batch with ``begin``, apply the lookups in order, then call ``finish``.

    With ``in_place``, each task reads the shards directly and there is no shuffle; the caller must check that
    the total shard size is small enough for this. Otherwise requests are shuffled to their shards and responses
    are shuffled back, so each task opens only a few shards regardless of the shard count.
    """

    def run_in_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for state in map(begin, split_batches(batches, BLOCK_BYTES)):
            for lookup in lookups:
                lookup.learn(state, lookup.answers(*lookup.ask(state)))
            yield from finish(state).to_batches()

    def rebuild_state(n_steps: int, block: pa.Table, responses: pa.Table) -> State:
        state = begin(get_block_documents(block))
        for step, lookup in enumerate(lookups[:n_steps]):
            lookup.ask(state)
            step_responses = opened(responses.filter(pc.field("step") == step))
            lookup.learn(
                state, step_responses[1:].take(np.argsort(step_responses[0]), axis=1)
            )
        return state

    def build_requests(step: int, block: pa.Table, responses: pa.Table) -> pa.Table:
        return _send_requests(
            post,
            block["block"][0].as_py(),
            *lookups[step].ask(rebuild_state(step, block, responses)),
        )

    def finish_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return finish(rebuild_state(len(lookups), block, responses))

    prepare_workers(docs.sparkSession)
    if in_place:
        return docs.mapInArrow(run_in_place, schema)
    blocks, n_blocks = partition_into_blocks(docs)
    post, responses = ShuffleRouter(n_blocks), docs.sparkSession.createDataFrame(
        [], f"{MESSAGE_DDL}, step int"
    )
    for step, lookup in enumerate(lookups):
        cogrouped = blocks.cogroup(
            repartition_by_index(responses, "number", n_blocks).groupBy("number")
        )
        step_responses = post.process(
            cogrouped.applyInArrow(partial(build_requests, step), MESSAGE_DDL),
            partial(_serve_requests, post, lookup),
        )
        responses = responses.union(
            post.delivered(step_responses).withColumn("step", lit(step))
        )
    return blocks.cogroup(
        repartition_by_index(responses, "number", n_blocks).groupBy("number")
    ).applyInArrow(finish_block, schema)


def _send_requests(
    post: ShuffleRouter, block_id: int, requests: np.ndarray, shards: np.ndarray
) -> pa.Table:
    """Route requests, salting each shard in proportion to its request count, since any task can open any shard."""
    _, groups, request_counts = np.unique(
        shards, return_inverse=True, return_counts=True
    )
    salts = block_id % np.ceil(request_counts * post.destinations / len(shards)).astype(
        np.uint64
    )
    entries = np.empty((len(requests) + 3, len(shards)), requests.dtype)
    entries[:-3], entries[-3], entries[-2], entries[-1] = (
        requests,
        shards,
        block_id,
        np.arange(len(shards)),
    )
    return post.send(
        entries,
        (mix64(shards.astype(np.uint64)) + salts[groups])
        % np.uint64(post.destinations),
    )


def _serve_requests(
    post: ShuffleRouter, lookup: ShardLookup, _: int, entries: np.ndarray
) -> pa.Table:
    shards, block_ids, request_indices = entries[-3:]
    return post.send(
        np.vstack(
            [request_indices, lookup.answers(entries[:-3], shards)], dtype=np.float64
        ),
        block_ids,
    )
