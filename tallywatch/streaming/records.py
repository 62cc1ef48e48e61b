"""Stateless streams that rely on the target table to track which records have been processed.

They tolerate out-of-order and duplicate rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallywatch.plans.dimensions import CLIENT_DIMENSION, Dimension
from tallywatch.sources.store import Store
from tallywatch.sources.tables import DISTINCT_TRANSACTIONS
from tallywatch.streaming.control import AVAILABLE_NOW, StreamOptions, start


def stream_dimension_sync(
    snapshots: DataFrame,
    store: Store,
    options: StreamOptions = AVAILABLE_NOW,
    dimension: Dimension = CLIENT_DIMENSION,
) -> StreamingQuery:
    """Sync a dimension from snapshots of its registry. An older snapshot never overwrites a newer one."""
    return start(
        snapshots,
        dimension.table.name,
        store,
        lambda batch, _: dimension.absorb(batch, store),
        options,
    )


def stream_transaction_dedup(
    transactions: DataFrame, store: Store, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Deduplicate transactions, with no limit on the time between redeliveries.

    Duplicates differ only in ``loaded_at``. A watermark would evict old records from state, so each batch
    is instead compared with the stored rows for the days it covers. These are scanned but not shuffled.
    """

    def write_batch(batch: DataFrame, _: int) -> None:
        store[DISTINCT_TRANSACTIONS].append_unseen(batch.distinct())

    return start(
        transactions.drop("loaded_at"),
        DISTINCT_TRANSACTIONS.name,
        store,
        write_batch,
        options,
    )
