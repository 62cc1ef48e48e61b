"""Tests for the initial load and scheduled cycle: reruns, failed steps, restarts and the daily dimension sync."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext
from tallywatch.plans import dimensions, marts
from tallywatch.sources import tables
from tallywatch.sources.readers import ParquetSources
from tallywatch.sources.schemas import SESSIONS
from tallywatch.vocabulary import NIL_UUID
from tests.builders import (
    RUN_TIME,
    business,
    days_ending_on,
    write_source_files,
    service_event,
    session,
    transaction,
)
from tests.comparing import collect_tuples

DAYS = days_ending_on("2026-04-01", 7)
LEVELS = [8, 12, 8, 12, 8, 12]
LATER = RUN_TIME + timedelta(minutes=5)


class UnreachableSessionsSources(ParquetSources):
    def path(self, table):
        return super().path(table) + ("-unreachable" if table == SESSIONS else "")


class FlakyTaskSources(ParquetSources):
    """Sources whose read tasks fail on their first attempt, after emitting all of their rows."""

    def read(self, *args):
        def fail_first_attempt(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

        df = super().read(*args)
        return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.fixture
def bank(spark, inbox, store):
    """Backfill the marts with six normal days and write raw rows for a seventh that triggers each detector once."""

    def write_daily_activity(day, inflow, session_count, duration):
        return write_source_files(
            inbox,
            bank_transactions=[transaction(day, amount=inflow)],
            service_events=[service_event(day) for _ in range(session_count)],
            ux_sessions=[session(day, duration_sec=duration)],
        )

    write_source_files(inbox, business_clients=[business("b1")])
    for day, level in zip(DAYS, LEVELS, strict=False):
        write_daily_activity(day, level, level, level)
    marts.backfill(spark, inbox, store)
    return write_daily_activity(DAYS[-1], inflow=18, session_count=6, duration=16)


def get_step_outcomes(report):
    return {result.step: (result.status, result.row_count) for result in report.steps}


def read_logged_alerts(store, *columns):
    return collect_tuples(store[tables.ANOMALY_ALERTS].read(), "metric_name", *columns)


@pytest.mark.parametrize(
    "refresh, count",
    [
        (marts.refresh_monthly_turnover, "tx_count"),
        (marts.refresh_monthly_service_usage, "session_count"),
    ],
)
def test_monthly_refresh_includes_late_rows_for_open_months_only(
    spark, inbox, store, refresh, count
):
    days = ["2026-02-28", "2026-03-01", "2026-04-01"]
    rows = {
        "bank_transactions": list(map(transaction, days)),
        "service_events": list(map(service_event, days)),
    }
    marts.backfill(spark, write_source_files(inbox, **rows), store)
    refreshed_df = refresh(spark, write_source_files(inbox, **rows), store, RUN_TIME)
    assert [
        (month.month, total)
        for month, total in collect_tuples(refreshed_df, "month", count)
    ] == [(2, 1), (3, 2), (4, 2)]


def test_dimension_sync_fills_defaults_and_upserts_whole_rows_without_deleting(
    spark, tmp_path, store
):
    def sync_funnels(run_time, *funnels):
        dimensions.dimension_sync(
            spark,
            write_source_files(
                tmp_path / str(len(funnels)), funnel_definitions=funnels
            ),
            store,
            run_time,
        )
        return collect_tuples(store[tables.DIM_FUNNELS].read())

    minimal_funnel = {"funnel_id": "f1", "funnel_name": "Join"}
    funnel_with_target = {
        "funnel_id": "f2",
        "funnel_name": "Pay",
        "target_event": "paid",
    }
    sync_funnels(RUN_TIME, minimal_funnel, funnel_with_target)
    expected = [
        ("f1", "Join", NIL_UUID, "", 0, 0, RUN_TIME),
        ("f2", "Send", NIL_UUID, "", 0, 1, LATER),
    ]
    assert (
        sync_funnels(
            LATER, {"funnel_id": "f2", "funnel_name": "Send", "is_active": True}
        )
        == expected
    )
    assert sync_funnels(LATER + timedelta(days=1)) == expected
