"""Streaming job entry points that read from a landing directory with one subdirectory per table.

With ``every_seconds``, a job runs until it is stopped. Otherwise it processes all available files and exits.
For other sources, such as Kafka, pass the streaming DataFrames to the functions that these jobs call.
Marts and bursts are built only from streamed data, so their tables must be empty when a stream first starts.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tallywatch.operators.rules import STANDARD_RULES, Rules
from tallywatch.plans.dimensions import DIMENSIONS
from tallywatch.plans.subjects import MARTS
from tallywatch.sources.readers import ParquetSources
from tallywatch.sources.schemas import FACT_TABLES, TRANSACTIONS, UX_EVENTS
from tallywatch.sources.store import Target, open_store
from tallywatch.streaming import alerts, bursts, marts, records
from tallywatch.streaming.control import (
    StreamOptions,
    check_safe_to_start,
    await_queries,
)

type Inbox = str | os.PathLike


def stream_marts(
    spark: SparkSession,
    source: Inbox,
    store: Target,
    every_seconds: int | None = None,
    files_per_batch: int | None = None,
    rules: Rules = STANDARD_RULES,
    fixed_time: datetime | None = None,
    disorder_days: int = 1,
) -> None:
    """Incrementally update all five marts and the alert log. ``fixed_time`` overrides the current time.

    A file that arrives more than ``disorder_days`` out of load order triggers a recompute of its periods.
    """
    sources = ParquetSources(spark, source)
    store = open_store(spark, store)
    options = StreamOptions(every_seconds, disorder_days=disorder_days)
    for mart in MARTS:
        check_safe_to_start(store, mart.table)
    transactions, events, *friction_streams = (
        sources.stream(table, files_per_batch) for table in FACT_TABLES
    )

    def get_current_time() -> datetime:
        return fixed_time or datetime.now(UTC)

    await_queries(
        [
            *alerts.stream_alerts(
                transactions,
                events,
                *friction_streams,
                store,
                get_current_time,
                options,
                rules,
                sources,
            ),
            marts.stream_monthly_turnover(transactions, store, options, sources),
            marts.stream_monthly_service_usage(events, store, options, sources),
        ]
    )


def stream_dimensions(
    spark: SparkSession,
    source: Inbox,
    store: Target,
    every_seconds: int | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Sync the business and client dimensions from incoming registry snapshots."""
    sources, store, options = (
        ParquetSources(spark, source),
        open_store(spark, store),
        StreamOptions(every_seconds),
    )
    streams = [
        (dimension, sources.stream(dimension.archive, files_per_batch))
        for dimension in DIMENSIONS
        if dimension.archive
    ]
    await_queries(
        [
            records.stream_dimension_sync(stream, store, options, dimension)
            for dimension, stream in streams
        ]
    )


def stream_distinct_transactions(
    spark: SparkSession,
    source: Inbox,
    store: Target,
    every_seconds: int | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Maintain a deduplicated transactions table, however often each record is redelivered."""
    transactions = ParquetSources(spark, source).stream(TRANSACTIONS, files_per_batch)
    await_queries(
        [
            records.stream_transaction_dedup(
                transactions, open_store(spark, store), StreamOptions(every_seconds)
            )
        ]
    )


def stream_bursts(
    spark: SparkSession,
    source: Inbox,
    store: Target,
    every_seconds: int | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Maintain the friction bursts table, which identifies clients currently experiencing UX problems."""
    ux_events = ParquetSources(spark, source).stream(UX_EVENTS, files_per_batch)
    await_queries(
        [
            bursts.stream_friction_bursts(
                ux_events, open_store(spark, store), StreamOptions(every_seconds)
            )
        ]
    )
