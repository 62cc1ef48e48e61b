"""Store inspection and table maintenance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywatch.functions.sql import literal
from tallywatch.operators.frames import union_by_name
from tallywatch.periods import DateRange
from tallywatch.session import run_concurrently
from tallywatch.sources.store import Target, open_store
from tallywatch.sources.tables import ALL_TABLES, CORE_TABLES, Table, get_table

# A table's control total is the sum of the first of these columns present in its schema.
CONTROL_COLUMNS = ("session_count", "tx_count", "is_active")


def read_table(
    spark: SparkSession,
    store: Target,
    table: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Read a mart, dimension or other stored table, filtered to a date range if it has a date column."""
    return open_store(spark, store)[get_table(table)].read(
        DateRange(first_date, last_date)
    )


def catalog_totals(spark: SparkSession, catalog_database: str) -> DataFrame:
    """Return the row count and control total of each core table, read through the catalog as dashboards do.

    The control total counts sessions or transactions for a mart, and active records for a dimension. It is
    zero for other tables.
    """

    def compute_totals(table: Table) -> DataFrame:
        control_expr = next(
            (name for name in CONTROL_COLUMNS if name in table.schema.names), "0"
        )
        return spark.table(f"`{catalog_database}`.{table.name}").selectExpr(
            f"{literal(table.name)} AS table_name",
            "count(*) AS row_count",
            f"coalesce(sum({control_expr}), 0) AS control_total",
        )

    return union_by_name(run_concurrently(spark, compute_totals, CORE_TABLES))


def compact_table(
    spark: SparkSession,
    store: Target,
    table: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> None:
    """Compact the small files that repeated appends have left in a table's monthly partitions."""
    open_store(spark, store)[get_table(table)].compact(DateRange(first_date, last_date))


def superseded_folders(spark: SparkSession, store: Target) -> list[str]:
    """List the store directories that contain only superseded rows, for a retention job to delete."""
    store = open_store(spark, store)
    return [folder for table in ALL_TABLES for folder in store[table].superseded()]
