"""Tests for how many times jobs scan the raw tables and the store."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallywatch.plans import cold_start, marts, quality
from tallywatch.plans.subjects import TURNOVER, USAGE
from tallywatch.sources.readers import ParquetSources
from tests.builders import RUN_TIME, write_source_files, service_event, transaction


@pytest.fixture
def passes(spark, monkeypatch):
    """Run a job and return a function that counts its write and collect actions that read from the given folders."""

    def run(job):
        df_class = type(spark.range(0))
        files_per_action = []

        def track_input_files(action, get_df):
            def wrapper(target, *args, **kwargs):
                files_per_action.append(
                    [set(Path(file).parts) for file in get_df(target).inputFiles()]
                )
                return action(target, *args, **kwargs)

            return wrapper

        with monkeypatch.context() as patch:
            # Skip schema validation, which reads only file footers and no rows.
            patch.setattr(ParquetSources, "check", lambda *_: None)
            patch.setattr(
                df_class, "collect", track_input_files(df_class.collect, lambda df: df)
            )
            patch.setattr(
                DataFrameWriter,
                "parquet",
                track_input_files(DataFrameWriter.parquet, lambda writer: writer._df),
            )
            job()
        return lambda *folders: sum(
            any(path_parts.issuperset(folders) for path_parts in files)
            for files in files_per_action
        )

    return run


def test_refresh_counts_transactions_once_for_both_marts(spark, inbox, store, passes):
    source = write_source_files(inbox, bank_transactions=[transaction(RUN_TIME)])
    assert (
        passes(lambda: marts.refresh_turnover(spark, source, store, RUN_TIME))(
            "bank_transactions.parquet"
        )
        == 3
    )


def test_repeated_refresh_scans_stored_days_once(spark, inbox, store, passes):
    source = write_source_files(
        inbox,
        service_events=[
            service_event(RUN_TIME),
            service_event(RUN_TIME, client_id=None),
        ]
        * 2,
    )
    marts.refresh_service_usage(spark, source, store, RUN_TIME)
    count_scans = passes(
        lambda: marts.refresh_service_usage(spark, source, store, RUN_TIME)
    )
    assert (
        count_scans("daily_service_usage"),
        count_scans("monthly_service_usage"),
    ) == (1, 1)


def test_refresh_after_bootstrap_scans_raw_and_placeholder_tables_once(
    spark, inbox, store, passes
):
    source = write_source_files(inbox, service_events=[service_event("2026-04-01")])
    cold_start.bootstrap_usage(spark, source, store)
    count_scans = passes(
        lambda: USAGE.daily.refresh(ParquetSources(spark, source), store, RUN_TIME)
    )
    assert (
        count_scans("service_events.parquet"),
        count_scans("daily_service_usage_stand_ins"),
    ) == (1, 1)


def test_end_cold_start_scans_synthetic_days_once_to_identify_and_once_to_count(
    spark, inbox, store, passes
):
    source = write_source_files(inbox, service_events=[service_event("2026-04-01")])
    cold_start.bootstrap_usage(spark, source, store)
    marts.refresh_service_usage(spark, source, store, RUN_TIME)
    count_scans = passes(lambda: cold_start.end_cold_start(spark, source, store))
    assert count_scans("daily_service_usage_stand_ins", "year_month=202603") == 1
    assert count_scans("daily_service_usage", "year_month=202603") == 2


def test_repair_scans_raw_table_once_for_late_rows_and_once_per_mart(
    spark, inbox, store, passes
):
    marts.daily_turnover(
        spark,
        write_source_files(inbox, bank_transactions=[transaction("2026-01-05")]),
        store,
    )
    late_fields = {"time": "2026-01-05", "loaded_at": RUN_TIME}
    source = write_source_files(
        inbox,
        bank_transactions=[transaction(**late_fields)],
        service_events=[service_event(**late_fields)],
    )
    (partition_dir,) = store[TURNOVER.daily.table].folders()
    count_scans = passes(lambda: quality.repair_late_measures(spark, source, store))
    assert (
        count_scans("bank_transactions.parquet"),
        count_scans("service_events.parquet"),
    ) == (3, 3)
    assert count_scans(*Path(partition_dir).parts[-2:]) == 3
