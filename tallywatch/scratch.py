"""Materialize intermediate results in a shared scratch directory that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from tallywatch.folders import HadoopFileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_KEYS = 2_000_000

_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "scratch folders", default=None
)


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data, which is shared by all executors and outlives them.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode can fall back to a
    temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallywatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    path = f"{get_shared_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"
    if (tracked_paths := _scratch_dirs.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def scratch_removed_after(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created inside the block. Their data must be consumed before then."""
    tracked_paths: list[str] = []
    token = _scratch_dirs.set(tracked_paths)
    try:
        yield
    finally:
        _scratch_dirs.reset(token)
        for path in tracked_paths:
            HadoopFileSystem(spark, path).remove(path)


class Saved(NamedTuple):
    """A DataFrame backed by files in the scratch directory, with its row count."""

    rows: DataFrame
    row_count: int

    def narrow(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Semi-join ``df`` to this frame on a 64-bit hash of the key. Hash collisions can let extra rows through.

        Up to ``MAX_BROADCAST_KEYS`` hashes are broadcast, so ``df`` is scanned but not shuffled.
        """
        hashes_df = self.rows.select(xxhash64(*key).alias("saved_hash"))
        hashes_df = (
            broadcast(hashes_df)
            if self.row_count <= MAX_BROADCAST_KEYS
            else hashes_df.distinct()
        )
        return df.join(hashes_df, xxhash64(*key) == col("saved_hash"), "left_semi")


def materialize(
    df: DataFrame,
    label: str,
    spark: SparkSession | None = None,
    compression: str | None = None,
) -> Saved:
    """Compute a DataFrame once, write it to the scratch directory and read it back.

    This truncates lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so the result is broadcast in joins exactly when it is small enough. ``spark`` is the
    session to read the result in, and defaults to the DataFrame's own.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, label)
    observation = Observation()
    df.observe(observation, expr("count(*) AS row_count")).write.parquet(
        path, compression=compression
    )
    return Saved(
        spark.read.schema(df.schema).parquet(path), observation.get["row_count"]
    )
