"""Helpers for running vectorized code over texts in size-bounded batches."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from tallywatch.session import ship_library

# Bytes of text that a task processes at a time. Intermediate arrays use about 30x as much memory.
SLICE_BYTES = 1 << 20
BLOCK_BYTES = 4 << 20

# Per-row overhead added to the text size, so that many empty texts cannot form an unbounded slice or block.
ROW_OVERHEAD_BYTES = 64

# Each block or shard gets its own task up to this limit. Beyond it, each task processes several sequentially.
MAX_TASKS = 100_000

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size unless it is already configured."""
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BLOCK_BYTES)


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive non-empty slices of a string or list array, each of about ``target_size`` bytes or elements."""
    if not len(values):
        return
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    cumulative_sizes = np.cumsum(
        lengths.fill_null(0).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
    )
    split_points = np.linspace(
        0, cumulative_sizes[-1], max(1, round(cumulative_sizes[-1] / target_size)) + 1
    )
    for start, end in pairwise(
        np.unique(
            np.searchsorted(cumulative_sizes, split_points, side="right")
        ).tolist()
    ):
        yield slice(start, end)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each has about ``target_size`` bytes in its ``text`` column."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], target_size):
            yield batch[row_slice]


def make_sliced_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    target_size: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create a single-column Arrow UDF that applies ``func`` to one slice of its input at a time."""
    prepare_workers(spark)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in iter_slices(values, target_size):
                yield func(values[row_slice])

    return arrow_udf(apply_to_slices, return_type)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct's fields into top-level columns, replacing existing columns of the same name."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    # Wrap the struct in explode() so it is evaluated once, even if a downstream filter uses one of its fields.
    df = df.withColumn(temp_col, explode(array(struct)))
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def estimate_text_bytes(docs: DataFrame) -> int:
    """Return the total text size plus per-row overhead, used to choose the number of blocks or shards."""
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    return docs.agg(F.sum(row_bytes)).first()[0] or 0


def repartition_by_index(
    df: DataFrame, index_col: str, num_partitions: int
) -> DataFrame:
    """Repartition by an index in ``[0, num_partitions)``. Hash partitioning on the index would cause skew."""
    return df.repartitionById(min(num_partitions, MAX_TASKS), index_col)


class DocumentBlocks(NamedTuple):
    """Documents grouped by ``block``, and the number of blocks."""

    grouped: GroupedData
    count: int


def partition_into_blocks(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DocumentBlocks:
    """Distribute documents evenly across blocks, so multiple passes over the same blocks share one shuffle.

    Blocks are assigned by row position rather than by value, so skewed ids or texts cannot inflate a block.
    Partitions are sorted first so that positions are deterministic across task retries.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    num_blocks = max(
        math.ceil(estimate_text_bytes(docs) / block_bytes),
        spark.sparkContext.defaultParallelism,
    )
    sorted_df = docs.select(F.struct("*").alias("document")).sortWithinPartitions(
        xxhash64(col("document").cast("string"))
    )
    indexed_df = sorted_df.withColumn("position", monotonically_increasing_id())
    indexed_df = indexed_df.withColumn(
        "block", pmod(xxhash64("position"), lit(num_blocks)).cast("int")
    )
    return DocumentBlocks(
        repartition_by_index(indexed_df, "block", num_blocks).groupBy("block"),
        num_blocks,
    )


def get_block_documents(block: pa.Table) -> pa.RecordBatch:
    """Return a block's documents with their original columns, in the same order on every pass."""
    return pa.RecordBatch.from_struct_array(
        block.sort_by("position")["document"].combine_chunks()
    )


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows deterministically by hash. The input rows are expected to be distinct."""
    row_count = df.count()
    if row_count <= max_rows:
        return df
    hash_bucket = pmod(xxhash64(*df.columns), lit(row_count))
    return (
        df.filter(hash_bucket < 2 * max_rows)
        .orderBy(hash_bucket, *df.columns)
        .limit(max_rows)
    )
