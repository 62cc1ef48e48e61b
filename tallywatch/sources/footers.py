"""Validate the schema of every Parquet file that a job reads.

With an explicit schema, Spark reads a column that is missing from a file as nulls. Without one, it infers
the schema from a single file. A column dropped from new files would therefore look like missing values.
To detect this, executors read the footer of each file.
"""

from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tallywatch.folders import resolve_arrow_path
from tallywatch.session import ship_library
from tallywatch.sources.schemas import SchemaError, SourceTable, check_schema


def check_file_schema(spark: SparkSession, table: SourceTable, file: str) -> None:
    """Raise ``SchemaError`` if the file's schema, as read by Spark, is incompatible with the table's."""
    check_schema(
        f"{table.name}, file {file}", spark.read.parquet(file).schema, table.schema
    )


def check_file_schemas(files_df: DataFrame, table: SourceTable) -> None:
    """Validate each file in the ``path`` column. Spark rechecks files that fail validation or are unreadable in Arrow."""
    ship_library(files_df.sparkSession)
    suspect_df = files_df.select("path").mapInArrow(
        partial(_find_suspect_files, table), "path string"
    )
    if suspect_df.count():
        for (file,) in suspect_df.toLocalIterator():
            check_file_schema(files_df.sparkSession, table, file)


def with_file_schema_checks(stream_df: DataFrame, table: SourceTable) -> DataFrame:
    """Add schema validation to a file stream, so that a micro-batch with an invalid file fails before writing."""
    ship_library(stream_df.sparkSession)
    files_df = stream_df.where("_metadata.row_index = 0").selectExpr(
        "_metadata.file_path AS path"
    )
    return stream_df.select(*table.schema.names).union(
        files_df.mapInArrow(partial(_check_footer_batches, table), table.schema)
    )


def _check_footer(table: SourceTable, file: str) -> None:
    fs, path = resolve_arrow_path(file)
    fields = [
        field
        for field in pq.read_schema(path, filesystem=fs)
        if field.name.lower() in table.schema.names
    ]
    check_schema(
        f"{table.name}, file {file}", from_arrow_schema(pa.schema(fields)), table.schema
    )


def _find_suspect_files(
    table: SourceTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, file in enumerate(batch["path"].to_pylist()):
            try:
                _check_footer(table, file)
            except (SchemaError, OSError, TypeError, pa.ArrowException):
                yield batch.slice(row_index, 1)


def _check_footer_batches(
    table: SourceTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch["path"].to_pylist():
            _check_footer(table, unquote(uri))
    yield from ()
