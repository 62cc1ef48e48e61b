"""Tests for reports over non-standard date ranges."""

from datetime import date

from tallywatch.defaults import HISTORY_START_VARIABLE, RUN_TIME_VARIABLE
from tallywatch.plans import dashboards, estimates, quality
from tallywatch.sources.tables import QUARANTINED_TRANSACTIONS
from tests.builders import client, days_ending_on, write_source_files, service_event
from tests.comparing import collect_tuples


def test_client_overview_counts_active_days_in_custom_window(spark, inbox):
    events = [
        service_event(day, service_id=name)
        for day in days_ending_on("2026-04-01", 100)
        for name in "ab"
    ]
    write_source_files(inbox, service_events=events, retail_clients=[client("c1")])
    assert collect_tuples(
        dashboards.client_overview(spark, inbox, days=90),
        "active_days",
        "services_used",
    ) == [(90, 2)]


def test_default_range_covers_plausible_history_through_yesterday(
    spark, inbox, monkeypatch
):
    monkeypatch.delenv(RUN_TIME_VARIABLE)
    monkeypatch.delenv(HISTORY_START_VARIABLE)
    write_source_files(
        inbox,
        service_events=[
            service_event(day) for day in ("1970-01-01", "2015-06-01", "2999-01-01")
        ],
    )
    assert collect_tuples(
        dashboards.service_retention_cohorts(spark, inbox), "cohort_week"
    ) == [(date(2015, 6, 1),)]
    assert estimates.approx_rolling_active_clients(spark, inbox).count() == 30


def test_incremental_quality_checks_match_full_run_for_recent_loads(spark, odd, store):
    since = date(2026, 3, 20)
    expected_audit = collect_tuples(
        quality.raw_source_audit(spark, odd).filter(f"load_date >= '{since}'")
    )
    assert (
        expected_audit
        and collect_tuples(quality.raw_source_audit(spark, odd, since))
        == expected_audit
    )

    quarantined_df = quality.transaction_quarantine(spark, odd, store)
    recent_rows = collect_tuples(
        quality.transaction_quarantine(spark, odd, store, since)
    )
    assert recent_rows and recent_rows == collect_tuples(
        quarantined_df.filter(f"loaded_at >= '{since}'")
    )
    assert store[QUARANTINED_TRANSACTIONS].read().count() == quarantined_df.count()
