"""Streaming output matches batch output over accepted rows, regardless of micro-batch boundaries or restarts."""

import os
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from tallywatch.plans.investigations import friction_bursts
from tallywatch.plans.subjects import TURNOVER
from tallywatch.sources import schemas, tables
from tallywatch.sources.readers import ParquetSources
from tallywatch.streaming import jobs
from tallywatch.streaming.control import StreamOptions, await_queries
from tests.builders import (
    RUN_TIME,
    make_arrow_table,
    at,
    client,
    days_ending_on,
    write_source_files,
    service_event,
    session,
    ticket,
    transaction,
    ux_event,
)
from tests.comparing import collect_tuples

SMALL_STREAM_OPTIONS = StreamOptions(state_partitions=2)


@pytest.fixture
def take_up(spark, inbox, store):
    """Start a stream on the inbox, process all available files, and return the terminated query."""

    def run(start_stream, *source_tables, **options):
        sources = ParquetSources(spark, inbox)
        query = start_stream(
            *map(sources.stream, source_tables),
            store,
            SMALL_STREAM_OPTIONS,
            **{"history": sources} | options,
        )
        await_queries([query])
        return query

    return run


@pytest.fixture
def crash_after(monkeypatch):
    """Inject a failure after the next successful table write, before the micro-batch is committed."""

    def inject_failure(table, method_name):
        original_write = getattr(table, method_name)

        def write_and_crash(*args):
            monkeypatch.undo()
            original_write(*args)
            raise OSError("power cut")

        monkeypatch.setattr(table, method_name, write_and_crash)
        return pytest.raises(StreamingQueryException, match="power cut")

    return inject_failure


def filter_facts(rows_by_table, predicate):
    return {
        table.name: [
            row
            for row in rows_by_table[table.name]
            if predicate(row[table.time_column], row["loaded_at"])
        ]
        for table in schemas.FACT_TABLES
    }


def stream_in_two_runs(spark, inbox, store, rows_by_table):
    cutoff = at("2026-04-01 12:00:30")
    for batch in (
        filter_facts(rows_by_table, lambda _, loaded_at: loaded_at < cutoff),
        filter_facts(rows_by_table, lambda _, loaded_at: loaded_at >= cutoff),
    ):
        jobs.stream_marts(
            spark, write_source_files(inbox, **batch), store.root, fixed_time=RUN_TIME
        )


def stream_four_unordered_files(spark, inbox, store, rows_by_table):
    for table in schemas.FACT_TABLES:
        os.makedirs(table_dir := inbox / f"{table.name}.parquet")
        for file_index in range(4):
            pq.write_table(
                make_arrow_table(table, rows_by_table[table.name][file_index::4]),
                table_dir / f"{file_index}.parquet",
            )
    jobs.stream_marts(spark, inbox, store, files_per_batch=1, fixed_time=RUN_TIME)


def test_new_stream_rejects_backfilled_mart(spark, inbox, store):
    TURNOVER.monthly.backfill(
        ParquetSources(
            spark, write_source_files(inbox, bank_transactions=[transaction(RUN_TIME)])
        ),
        store,
    )
    with pytest.raises(
        RuntimeError, match="monthly_turnover has rows that no stream has counted"
    ):
        jobs.stream_marts(spark, inbox, store)
    assert not spark.streams.active and store[tables.DAILY_TURNOVER].read().isEmpty()


def test_late_event_merges_bursts_across_month_boundary_after_crash(
    spark, inbox, store, crash_after
):
    bursts_table = store[tables.FRICTION_BURSTS]
    first_burst_time = at("2026-02-28 23:59")
    gap_time = at("2026-03-01 00:01")
    second_burst_time = at("2026-03-01 00:03")
    isolated_events = [
        ux_event("2026-03-01 00:05:00.000001"),
        ux_event(gap_time, client_id="c2"),
    ]
    jobs.stream_bursts(
        spark,
        write_source_files(
            inbox,
            ux_events=[ux_event(first_burst_time)] * 5
            + [ux_event(second_burst_time)] * 5
            + isolated_events,
        ),
        store,
    )
    assert collect_tuples(bursts_table.read()) == [
        ("c1", first_burst_time, first_burst_time, 5, 5, 0),
        ("c1", second_burst_time, second_burst_time, 5, 5, 0),
    ]

    late_events = [
        ux_event(
            gap_time,
            event_type="ui_error",
            loaded_at=gap_time + timedelta(hours=48, seconds=-1),
        ),
        ux_event(gap_time, loaded_at=gap_time + timedelta(hours=48)),
    ]
    with crash_after(store[tables.FRICTION_RUNS], "append_unseen"):
        jobs.stream_bursts(
            spark, write_source_files(inbox, ux_events=late_events), store
        )
    jobs.stream_bursts(
        spark, write_source_files(inbox, ux_events=[ux_event("2026-03-10")]), store.root
    )
    assert collect_tuples(bursts_table.read()) == [
        ("c1", first_burst_time, second_burst_time, 11, 10, 1)
    ]

    # A late-arriving file with old loaded_at timestamps is still counted.
    jobs.stream_bursts(
        spark,
        write_source_files(
            inbox,
            ux_events=[ux_event(gap_time), ux_event(gap_time, client_id="c2")] * 4,
        ),
        store,
    )
    assert collect_tuples(bursts_table.read()) == [
        ("c1", first_burst_time, second_burst_time, 15, 14, 1),
        ("c2", gap_time, gap_time, 5, 5, 0),
    ]


def test_micro_batch_writes_only_changed_friction_runs(spark, inbox, store):
    start_time = at("2026-03-01 10:00")
    runs_table = store[tables.FRICTION_RUNS]
    events = [
        ux_event(start_time + timedelta(hours=hour_offset), client_id=client_id)
        for hour_offset in range(5)
        for client_id in "abc"
    ]
    jobs.stream_bursts(spark, write_source_files(inbox, ux_events=events), store)
    initial_folders = runs_table.folders()
    jobs.stream_bursts(
        spark,
        write_source_files(inbox, ux_events=[ux_event(start_time, client_id="b")]),
        store,
    )
    assert collect_tuples(
        runs_table.read().filter("batch_id = 1"), "client_id", "event_count"
    ) == [("b", 2)]
    assert runs_table.folders()[:-1] == initial_folders


def test_bursts_from_out_of_order_files_match_batch_job(spark, sample, inbox, store):
    events_df = (
        ParquetSources(spark, sample)
        .read(schemas.UX_EVENTS)
        .withColumn("loaded_at", col("event_time"))
    )
    events_df.repartition(4).write.parquet(str(inbox / "ux_events.parquet"))
    jobs.stream_bursts(spark, inbox, store, files_per_batch=1)
    expected = collect_tuples(friction_bursts(spark, sample))
    assert expected and collect_tuples(store[tables.FRICTION_BURSTS].read()) == expected


def test_deduplicates_transactions_across_batches_and_restarts(
    spark, inbox, store, crash_after
):
    pending = transaction("2026-01-05", status="pending", counterparty_id=None)
    duplicate = pending | {"loaded_at": at("2026-09-01")}
    settled = pending | {"status": "settled"}
    jobs.stream_distinct_transactions(
        spark, write_source_files(inbox, bank_transactions=[pending, pending]), store
    )
    with crash_after(store[tables.DISTINCT_TRANSACTIONS], "append_unseen"):
        jobs.stream_distinct_transactions(
            spark,
            write_source_files(inbox, bank_transactions=[duplicate, settled]),
            store,
        )
    jobs.stream_distinct_transactions(spark, inbox, store.root)
    assert collect_tuples(store[tables.DISTINCT_TRANSACTIONS].read(), "status") == [
        ("pending",),
        ("settled",),
    ]


def test_older_snapshot_does_not_overwrite_newer_snapshot(spark, inbox, store):
    older_time = at("2026-01-05")
    newer_time = at("2026-01-12")
    write_source_files(
        inbox, retail_snapshots=[client("c1", snapshot_at=newer_time)] * 2
    )
    write_source_files(
        inbox,
        retail_snapshots=[
            client(client_id, region="north", snapshot_at=older_time)
            for client_id in ("c1", "c2")
        ],
    )
    jobs.stream_dimensions(spark, inbox, store, files_per_batch=1)
    stored_rows = collect_tuples(
        store[tables.DIM_CLIENTS].read(), "client_id", "region", "synced_at"
    )
    assert stored_rows == [("c1", "", newer_time), ("c2", "north", older_time)]
