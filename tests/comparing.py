"""Helpers for comparing results against reference SQL or rows computed in plain Python."""

import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa

from tallywatch.sources.schemas import SNAPSHOT_TABLES, FACT_TABLES, REGISTRY_TABLES

# The standard deviation is computed in floating point and then rounded, so an exact half cent can round either way.
TOLERANCES = {"balance_volatility": Decimal("0.01")}


def run_sql(query, folder):
    """Run a DuckDB query over the raw tables in a folder and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for table in FACT_TABLES + REGISTRY_TABLES + SNAPSHOT_TABLES:
            if (path := Path(folder) / f"{table.name}.parquet").exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {table.name} AS SELECT * FROM '{file_pattern}'"
                )
        return connection.sql(query).to_arrow_table()


def collect_rows(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_null_safe_sort_key)


def assert_matches_sql(df, query, folder):
    """Assert that the DataFrame has the same columns, types and rows as the query result. Return the row count."""
    actual = df.toArrow()
    expected = run_sql(query, folder)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    return expected.num_rows


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal, ignoring row order and floating-point error."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert left.keys() == right.keys()
        mismatched_columns = [
            name
            for name in left
            if not _is_close(left[name], right[name], TOLERANCES.get(name, 0))
        ]
        assert not mismatched_columns, f"{mismatched_columns} differ:\n{left}\n{right}"


def _column_types(table):
    return [
        (field.name, "timestamp" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]


def _null_safe_sort_key(values):
    return [(value is not None, value) for value in values]


def _row_sort_key(row):
    key_values = (row[name] for name in sorted(row) if name not in TOLERANCES)
    return _null_safe_sort_key(
        None if isinstance(value, float) else value for value in key_values
    )


def _is_close(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-8)
    return left == right or (tolerance > 0 and abs(left - right) <= tolerance)
