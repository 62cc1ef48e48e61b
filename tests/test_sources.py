"""Tests for reading raw tables with their declared schemas, and for the shared scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tallywatch.periods import DateRange
from tallywatch.plans.marts import refresh_turnover
from tallywatch.scratch import (
    materialize,
    scratch_removed_after,
    get_shared_scratch_dir,
)
from tallywatch.session import run_concurrently
from tallywatch.sources.readers import DAY_PARTITION, ParquetSources, open_sources
from tallywatch.sources.schemas import TICKETS, TRANSACTIONS, SchemaError
from tallywatch.sources.tables import DAILY_TURNOVER
from tests.builders import (
    RUN_TIME,
    make_arrow_table,
    days_ending_on,
    write_source_files,
    make_df,
    ticket,
    transaction,
)
from tests.comparing import collect_tuples


def cast_column(table, column, new_type):
    return table.set_column(
        table.column_names.index(column), column, table[column].cast(new_type)
    )


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    table = cast_column(
        make_arrow_table(TRANSACTIONS, [transaction("2026-04-01")]),
        "amount",
        pa.float64(),
    )
    pq.write_table(table.drop_columns("status"), tmp_path / "bank_transactions.parquet")
    with pytest.raises(
        SchemaError,
        match=r"amount is double, not decimal\(18,2\); column status is missing",
    ):
        ParquetSources(spark, tmp_path).read(TRANSACTIONS)


def refresh(spark, inbox, store):
    refresh_turnover(spark, inbox, store, RUN_TIME)


@pytest.mark.parametrize("take_up", [refresh])
@pytest.mark.parametrize(
    "amount_type", [None, pa.float64()], ids=["missing", "mistyped"]
)
def test_schema_drift_in_one_new_file_fails_the_job(
    spark, tmp_path, store, take_up, amount_type
):
    inbox = write_source_files(
        tmp_path / "raw 100%", bank_transactions=[transaction("2026-04-01")]
    )
    take_up(spark, inbox, store)
    table = make_arrow_table(TRANSACTIONS, [transaction("2026-04-01")])
    drifted_table = (
        cast_column(table, "amount", amount_type)
        if amount_type
        else table.drop_columns("amount")
    )
    pq.write_table(
        drifted_table, Path(inbox, "bank_transactions.parquet", "newest.parquet")
    )
    with pytest.raises(SchemaError, match="newest.parquet.*amount"):
        take_up(spark, inbox, store)
    assert collect_tuples(store[DAILY_TURNOVER].read(), "tx_count", "inflow_sum") == [
        (1, 10)
    ]


def test_read_accepts_narrower_types_extra_columns_and_partition_directories(
    spark, tmp_path
):
    expected_table = make_arrow_table(TRANSACTIONS, [transaction("2026-04-01")])
    narrowed_table = cast_column(
        cast_column(expected_table, "amount", pa.decimal128(9, 1)),
        "transaction_id",
        pa.int32(),
    )
    pq.write_to_dataset(
        narrowed_table.append_column("branch", [["x"]]),
        tmp_path / "bank_transactions.parquet",
        ["branch"],
    )
    result_df = ParquetSources(spark, tmp_path).read(TRANSACTIONS)
    assert result_df.schema == TRANSACTIONS.schema
    assert result_df.toArrow().to_pylist() == expected_table.to_pylist()


def test_empty_directory_reads_as_empty_table_and_missing_directory_raises(
    spark, tmp_path
):
    (tmp_path / "support_tickets.parquet").mkdir()
    assert ParquetSources(spark, tmp_path).read(TICKETS).isEmpty()
    with pytest.raises(AnalysisException, match="bank_transactions"):
        ParquetSources(spark, tmp_path).read(TRANSACTIONS)


def test_date_range_ends_just_before_midnight(spark, inbox):
    times = [
        "2026-03-31 23:59:59.999999",
        "2026-04-01",
        "2026-04-01 23:59:59.999999",
        "2026-04-02",
    ]
    source = write_source_files(
        inbox,
        support_tickets=[ticket(time, ticket_id=i) for i, time in enumerate(times)],
    )
    day = date(2026, 4, 1)
    assert collect_tuples(
        ParquetSources(spark, source).read(TICKETS, DateRange(day, day)), "ticket_id"
    ) == [(1,), (2,)]


@pytest.mark.parametrize("through", ["folder", "catalog"])
def test_read_prunes_day_partitions(spark, tmp_path, through):
    days = days_ending_on("2026-04-01", 3)
    table_dir = tmp_path / "support_tickets.parquet"
    df = make_df(spark, TICKETS, map(ticket, days)).selectExpr(
        "*", f"date(created_at) AS {DAY_PARTITION}"
    )
    spark.sql(f"CREATE DATABASE raw_{through} LOCATION '{tmp_path}/database'")
    df.write.partitionBy(DAY_PARTITION).option("path", str(table_dir)).saveAsTable(
        f"raw_{through}.support_tickets"
    )
    # Add a deliberately corrupt test file so that any read of this partition fails.
    (table_dir / f"{DAY_PARTITION}={days[1]}" / "corrupt.parquet").write_text(
        "not Parquet"
    )

    sources = open_sources(
        spark, "catalog:raw_catalog" if through == "catalog" else tmp_path
    )
    result_df = sources.read(TICKETS, DateRange(days[2]))
    assert result_df.schema == TICKETS.schema and len(result_df.collect()) == 1


def test_materialize_writes_to_shared_scratch_dir(spark):
    materialized = materialize(spark.range(5), "numbers")
    assert materialized.row_count == materialized.rows.count() == 5
    assert all(
        get_shared_scratch_dir(spark).removeprefix("file:") in file
        for file in materialized.rows.inputFiles()
    )


def test_scratch_cleanup_removes_only_files_created_inside_the_block(spark):
    def write_scratch_file(label):
        return Path(
            materialize(spark.range(1), label)
            .rows.inputFiles()[0]
            .removeprefix("file:")
        )

    existing_file = write_scratch_file("earlier")
    with scratch_removed_after(spark):
        scoped_files = run_concurrently(spark, write_scratch_file, ["one", "other"])
        assert all(file.exists() for file in scoped_files)
    assert existing_file.exists() and not any(file.exists() for file in scoped_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch/"}, sparkContext=context
    )
    assert get_shared_scratch_dir(configured_session) == "hdfs:///scratch"
