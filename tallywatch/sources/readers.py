"""Readers for the raw source tables."""

import os
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywatch.folders import HadoopFileSystem
from tallywatch.periods import ALL_TIME, Days
from tallywatch.session import run_concurrently
from tallywatch.sources.footers import (
    check_file_schema,
    check_file_schemas,
    with_file_schema_checks,
)
from tallywatch.sources.schemas import SourceTable, conform_to_schema

# Large raw tables should be partitioned by this column, which holds the UTC date of the event time.
# Partition pruning then limits a refresh to the files of the few days it covers.
DAY_PARTITION = "event_date"

_CATALOG_PREFIX = "catalog:"


class Sources(ABC):
    """Base class for readers that return raw tables conformed to their declared schemas."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def check(self, table: SourceTable) -> None:
        """Raise an error unless the table is readable and has its declared columns."""

    @abstractmethod
    def read(self, table: SourceTable, dates: Days = ALL_TIME) -> DataFrame:
        """Read the rows whose event time falls on the given days. Registry tables are always read in full."""

    def read_all(
        self, tables: Iterable[SourceTable], dates: Days = ALL_TIME
    ) -> list[DataFrame]:
        """Read several tables, listing and validating their files concurrently."""
        return run_concurrently(
            self.spark, lambda table: self.read(table, dates), tables
        )

    def for_several_reads(
        self, tables: Iterable[SourceTable], dates: Days
    ) -> "Sources":
        """Return sources that are cheap to reread for the given tables and days. File-based sources already are."""
        return self


class ParquetSources(Sources):
    """Reads from a directory that holds each table as a file or subdirectory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str | os.PathLike) -> None:
        super().__init__(spark)
        self._folder = os.fspath(folder).rstrip("/")
        self._sound_files: set[str] = set()

    def path(self, table: SourceTable) -> str:
        """Return the path of the table's file or directory."""
        return f"{self._folder}/{table.name}.parquet"

    def read(self, table: SourceTable, dates: Days = ALL_TIME) -> DataFrame:
        # List the files before validating them, so that a file arriving in between is never read unvalidated.
        df = self.spark.read.schema(table.schema).parquet(self.path(table))
        self.check(table, dates)
        return select_date_range(df, table, dates)

    def stream(
        self,
        table: SourceTable,
        files_per_batch: int | None = None,
        validate: bool = True,
    ) -> DataFrame:
        """Read the table's directory as a stream that picks up new files, oldest first.

        Schema validation requires a filesystem that Arrow can read from the executors.
        """
        reader = self.spark.readStream.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        # By default, Spark skips files whose modification time is more than a week older than the newest file's.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        df = reader.parquet(self.path(table))
        return with_file_schema_checks(df, table) if validate else df

    def check(self, table: SourceTable, dates: Days = ALL_TIME) -> None:
        path = self.path(table)
        if path in self._sound_files:
            return
        if HadoopFileSystem(self.spark, path).is_file(path):
            check_file_schema(self.spark, table, path)
            self._sound_files.add(path)
            return
        files_df = self.spark.read.format("binaryFile").load(path)
        if DAY_PARTITION in files_df.columns:
            files_df = files_df.filter(dates.has_date(DAY_PARTITION))
        # Partition columns come from directory names, so they need not be in the files.
        file_schema = StructType(
            [field for field in table.schema if field.name not in files_df.columns]
        )
        check_file_schemas(files_df, replace(table, schema=file_schema))


class CatalogSources(Sources):
    """Reads tables of any format from a database in the session's catalog, which avoids listing all files."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        super().__init__(spark)
        self._database = database

    def check(self, table: SourceTable) -> None:
        self.read(table)

    def read(self, table: SourceTable, dates: Days = ALL_TIME) -> DataFrame:
        return select_date_range(
            self.spark.table(f"{self._database}.{table.name}"), table, dates
        )


type Source = Sources | str | os.PathLike


def open_sources(spark: SparkSession, source: Source) -> Sources:
    """Resolve a ``Sources`` instance, a ``catalog:<database>`` string or a directory of Parquet tables to a reader."""
    if isinstance(source, Sources):
        return source
    if os.fspath(source).startswith(_CATALOG_PREFIX):
        return CatalogSources(spark, os.fspath(source).removeprefix(_CATALOG_PREFIX))
    return ParquetSources(spark, source)


def select_date_range(df: DataFrame, table: SourceTable, dates: Days) -> DataFrame:
    """Filter a raw table to the given days by event time and conform it to its declared schema."""
    if table.time_column is not None and dates != ALL_TIME:
        if DAY_PARTITION in df.columns:
            df = df.filter(dates.has_date(DAY_PARTITION))
        df = df.filter(dates.has_time(table.time_column))
    return conform_to_schema(df, table.name, table.schema)
