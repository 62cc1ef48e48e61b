"""Sync the registries into dimension tables, and derive their history from archived snapshots.

A sync never deletes: an entity removed from its registry keeps its last row, so that historical facts
still join to a name.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallywatch.defaults import default_run_time
from tallywatch.functions.sql import literal
from tallywatch.operators import dimensions, registry_history
from tallywatch.operators.frames import union_by_name
from tallywatch.session import run_concurrently
from tallywatch.sources import schemas, tables
from tallywatch.sources.readers import Source, Sources, open_sources
from tallywatch.sources.store import Store, Target, open_store

SYNC_INTERVAL = timedelta(hours=24)


@dataclass(frozen=True)
class Dimension:
    """A persisted dimension table that mirrors a source registry."""

    table: tables.Table
    registry: schemas.SourceTable
    prepare: Callable[[DataFrame, str], DataFrame]
    archive: schemas.SourceTable | None = None

    def current(self, sources: Sources, synced_at: datetime) -> DataFrame:
        """Return the current registry records as dimension rows."""
        return self.prepare(sources.read(self.registry), literal(synced_at))

    def archived(self, snapshots_df: DataFrame) -> DataFrame:
        """Convert archived snapshots to dimension rows, using ``snapshot_at`` as the sync timestamp."""
        return self.prepare(snapshots_df, "snapshot_at")

    def sync(self, sources: Sources, store: Store, synced_at: datetime) -> int:
        """Upsert the registry into the dimension table and return the number of registry records."""
        return store[self.table].upsert(self.current(sources, synced_at))

    def absorb(self, snapshots_df: DataFrame, store: Store) -> int:
        """Upsert archived snapshots. They may arrive out of order and never overwrite newer rows."""
        return store[self.table].upsert(
            dimensions.get_latest_versions(self.archived(snapshots_df))
        )

    def is_due(self, store: Store, run_time: datetime) -> bool:
        """Check whether the sync interval has elapsed. The last sync time is read from the table, so it survives restarts."""
        return (
            store[self.table]
            .read()
            .filter(f"synced_at > {literal(run_time - SYNC_INTERVAL)}")
            .isEmpty()
        )


BUSINESS_DIMENSION = Dimension(
    tables.DIM_BUSINESSES,
    schemas.BUSINESSES,
    dimensions.dim_businesses,
    schemas.BUSINESS_SNAPSHOTS,
)
CLIENT_DIMENSION = Dimension(
    tables.DIM_CLIENTS,
    schemas.CLIENTS,
    dimensions.dim_clients,
    schemas.CLIENT_SNAPSHOTS,
)
SERVICE_DIMENSION = Dimension(
    tables.DIM_SERVICES, schemas.SERVICES, dimensions.dim_services
)
FUNNEL_DIMENSION = Dimension(
    tables.DIM_FUNNELS, schemas.FUNNELS, dimensions.dim_funnels
)
DIMENSIONS = (BUSINESS_DIMENSION, CLIENT_DIMENSION, SERVICE_DIMENSION, FUNNEL_DIMENSION)


def sync_dimensions(
    sources: Sources,
    store: Store,
    synced_at: datetime,
    dimensions_to_sync: Sequence[Dimension] = DIMENSIONS,
) -> int:
    """Sync dimensions with a shared timestamp and return the total number of registry records."""
    return sum(
        run_concurrently(
            store.spark,
            lambda dimension: dimension.sync(sources, store, synced_at),
            dimensions_to_sync,
        )
    )


def dimension_sync(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Sync the four dimensions and return their union, with nulls for missing columns."""
    run_time = run_time or default_run_time()
    store = open_store(spark, store)
    sync_dimensions(open_sources(spark, source), store, run_time)

    def read_with_dimension_name(table: tables.Table) -> DataFrame:
        df = store[table].read().toDF("entity_id", "name", *table.schema.names[2:])
        return df.selectExpr(f"{literal(table.name)} AS dimension", "*")

    union_df = union_by_name(
        read_with_dimension_name(dimension.table) for dimension in DIMENSIONS
    )
    shared_columns = ["is_active", "synced_at"]
    return union_df.selectExpr(
        *(name for name in union_df.columns if name not in shared_columns),
        *shared_columns,
    )


def dim_businesses_sync(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert the archived snapshots and then the registry into the business dimension, and return it."""
    run_time = run_time or default_run_time()
    return _sync_from_archive_and_registry(
        BUSINESS_DIMENSION,
        open_sources(spark, source),
        open_store(spark, store),
        run_time,
    )


def dim_clients_sync(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert the archived snapshots and then the registry into the client dimension, and return it."""
    run_time = run_time or default_run_time()
    return _sync_from_archive_and_registry(
        CLIENT_DIMENSION,
        open_sources(spark, source),
        open_store(spark, store),
        run_time,
    )


def _sync_from_archive_and_registry(
    dimension: Dimension, sources: Sources, store: Store, synced_at: datetime
) -> DataFrame:
    dimension.absorb(sources.read(dimension.archive), store)
    dimension.sync(sources, store, synced_at)
    return store[dimension.table].read()


def dim_businesses(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Build the business dimension from the current registry without persisting it."""
    run_time = run_time or default_run_time()
    return BUSINESS_DIMENSION.current(open_sources(spark, source), run_time)


def dim_clients(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Build the client dimension from the current registry without persisting it."""
    run_time = run_time or default_run_time()
    return CLIENT_DIMENSION.current(open_sources(spark, source), run_time)


def dim_services(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Build the service dimension from the current registry without persisting it."""
    run_time = run_time or default_run_time()
    return SERVICE_DIMENSION.current(open_sources(spark, source), run_time)


def dim_funnels(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Build the funnel dimension from the current registry without persisting it."""
    run_time = run_time or default_run_time()
    return FUNNEL_DIMENSION.current(open_sources(spark, source), run_time)


def registry_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Diff the business and client registries against their latest archived snapshots."""
    sources = open_sources(spark, source)
    return union_by_name(
        registry_history.diff_registry(
            sources.read(dimension.registry),
            sources.read(dimension.archive),
            entity_type,
        )
        for entity_type, dimension in (
            ("business", BUSINESS_DIMENSION),
            ("client", CLIENT_DIMENSION),
        )
    )


def business_dimension_history(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Persist and return the validity periods of each business's attributes (SCD Type 2)."""
    snapshots_df = open_sources(spark, source).read(BUSINESS_DIMENSION.archive)
    history_table = open_store(spark, store)[tables.BUSINESS_HISTORY]
    history_table.replace(
        registry_history.build_validity_periods(
            BUSINESS_DIMENSION.archived(snapshots_df)
        )
    )
    return history_table.read()
