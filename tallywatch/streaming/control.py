"""Helpers for starting streaming queries and awaiting their termination."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallywatch.sources.schemas import SchemaError
from tallywatch.sources.store import Store
from tallywatch.sources.tables import Table

_POLL_INTERVAL_SECONDS = 5

# Spark's default state store keeps all state on the executor heap, and a catch-up batch spanning months holds
# state for every key in that range. RocksDB keeps state on local disk with bounded memory. Explicit session settings
# take precedence, and a query resumed from a checkpoint keeps its original state store provider.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "500",
}

# Matches a schema mismatch in a task failure message, whether raised by this library or by the Parquet reader.
_SCHEMA_ERROR_PATTERN = re.compile(
    r"(?:SchemaError:|PARQUET_COLUMN_DATA_TYPE_MISMATCH\]) (.*)"
)


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state options for a streaming query.

    Without ``every_seconds``, the query processes all available data and stops. ``state_partitions`` is fixed
    when the query first starts, and defaults to the session's number of shuffle partitions.
    A period's state is retained for ``disorder_days`` after it closes, to handle rows that arrive out of load
    order. Rows that arrive even later are still counted, at the cost of recomputing their period.
    """

    every_seconds: int | None = None
    state_partitions: int | None = None
    disorder_days: int = 1


AVAILABLE_NOW = StreamOptions()


def check_safe_to_start(store: Store, table: Table) -> None:
    """Raise if the table has rows but no checkpoint, since partial aggregates would overwrite complete ones."""
    if store[table].folders() and not store.has_progress(table.name):
        raise RuntimeError(
            f"{table.name} has rows that no stream has counted. Stream all history into a new store."
        )


def start(
    stream_df: DataFrame,
    name: str,
    store: Store,
    write: Callable[[DataFrame, int], object],
    options: StreamOptions,
) -> StreamingQuery:
    """Start or resume a query that passes each micro-batch of new or updated rows, and its ID, to ``write``."""
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", store.progress_folder(name))
        .foreachBatch(write)
    )
    if options.every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{options.every_seconds} seconds")
    # In update mode, no-data micro-batches write nothing, and the next batch with data evicts expired state anyway.
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    session_conf = stream_df.sparkSession.conf.getAll
    settings |= {
        key: value
        for key, value in _ROCKSDB_STATE_SETTINGS.items()
        if key not in session_conf
    }
    if options.state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    with _override_settings(stream_df.sparkSession, settings):
        return writer.start()


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop them all and raise."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    except StreamingQueryException as error:
        if error_match := _SCHEMA_ERROR_PATTERN.search(str(error)):
            raise SchemaError(error_match[1]) from error
        raise
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query retains the settings that it was started with."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
