"""Tests for backfilling the alert log, resolving ended episodes, and reconciling it with repaired marts."""

from datetime import date

import pytest

from tallywatch.plans import marts
from tallywatch.plans.alert_log import correct_alerts, log_past_alerts, resolve_alerts
from tallywatch.plans.definitions import load_sql_definition
from tallywatch.sources.tables import ALERT_CORRECTIONS, ANOMALY_ALERTS
from tests.builders import (
    RUN_TIME,
    make_alert,
    at,
    days_ending_on,
    write_source_files,
    make_df,
    transaction,
)
from tests.comparing import assert_matches_sql, run_sql, collect_tuples

YESTERDAY = date(2026, 4, 1)


@pytest.fixture
def log(store):
    return store[ANOMALY_ALERTS]


def get_open_alert_ids(alerts_df):
    return {
        alert_id
        for (alert_id,) in collect_tuples(
            alerts_df.filter("is_resolved = 0"), "alert_id"
        )
    }


def test_alert_backfill_matches_cycle_output_without_duplicates(spark, odd, store, log):
    log_past_alerts(spark, odd, store, first_date=YESTERDAY)
    assert assert_matches_sql(log.read(), load_sql_definition("anomaly_alerts"), odd)
    log_past_alerts(spark, odd, store, last_date=date(2030, 1, 1))
    assert (
        log.read().count()
        == run_sql(load_sql_definition("rolling_anomalies"), odd).num_rows
    )


def test_resolves_episodes_that_ended_before_yesterday(spark, store, log):
    ended = [
        make_alert("2026-03-27"),
        make_alert("2026-03-28"),
        make_alert("2026-03-31", metric_name="inflow_sum"),
    ]
    ongoing = [
        make_alert("2026-03-30"),
        make_alert(YESTERDAY, deviation_sigma=-4.5, severity="critical"),
    ]
    manually_resolved = make_alert("2026-03-31", is_resolved=1)
    future_alert = make_alert("2026-04-05")
    log.append(
        make_df(
            spark, ANOMALY_ALERTS, [*ended, *ongoing, manually_resolved, future_alert]
        )
    )
    rows_before = collect_tuples(log.read().drop("is_resolved"))

    assert get_open_alert_ids(resolve_alerts(spark, store, RUN_TIME)) == {
        row["alert_id"] for row in [*ongoing, future_alert]
    }
    assert get_open_alert_ids(resolve_alerts(spark, store, at("2026-04-03"))) == {
        future_alert["alert_id"]
    }
    assert collect_tuples(log.read().drop("is_resolved")) == rows_before


def test_resolve_recovers_from_interrupted_write_and_never_reopens_alerts(
    spark, store, log, stopped_while_writing
):
    logged_df = make_df(
        spark,
        ANOMALY_ALERTS,
        [make_alert("2026-03-20"), make_alert(YESTERDAY, alert_id="lasting")],
    )
    log.append(logged_df)
    with stopped_while_writing(ANOMALY_ALERTS):
        resolve_alerts(spark, store, RUN_TIME)
    assert collect_tuples(log.read()) == collect_tuples(logged_df)

    resolve_alerts(spark, store.root, RUN_TIME)
    folders = log.folders()
    assert log.append_unseen(logged_df) == 0
    alerts_df = resolve_alerts(spark, store.root, RUN_TIME)
    assert (get_open_alert_ids(alerts_df), alerts_df.count(), log.folders()) == (
        {"lasting"},
        2,
        folders,
    )


def test_corrections_report_mismatches_between_log_and_marts(spark, inbox, store, log):
    # Six days alternating between 10 and 20 have a mean of 15 and a standard deviation of 5.
    last_amounts = {"missed": 25, "unfounded": 15, "regraded": 35, "same grade": 26}
    transactions = [
        transaction(day, business_id=business_id, amount=amount)
        for business_id, last_amount in last_amounts.items()
        for day, amount in zip(
            days_ending_on(YESTERDAY, 7), [10, 20] * 3 + [last_amount], strict=True
        )
    ]
    marts.daily_turnover(
        spark, write_source_files(inbox, bank_transactions=transactions), store
    )
    logged_alerts = [
        make_alert(YESTERDAY, entity_id=business_id, metric_name="inflow_sum")
        for business_id in list(last_amounts)[1:]
    ]
    log.append(
        make_df(
            spark,
            ANOMALY_ALERTS,
            [*logged_alerts, make_alert("2026-02-28", entity_id="never scored")],
        )
    )
    folders = log.folders()

    expected = [
        (
            date(2026, 2, 28),
            "business",
            "never scored",
            "tx_count",
            "unfounded",
            "low",
            None,
            2.0,
            None,
        ),
        (
            YESTERDAY,
            "business",
            "missed",
            "inflow_sum",
            "missed",
            None,
            "low",
            None,
            2.0,
        ),
        (
            YESTERDAY,
            "business",
            "regraded",
            "inflow_sum",
            "regraded",
            "low",
            "critical",
            2.0,
            4.0,
        ),
        (
            YESTERDAY,
            "business",
            "unfounded",
            "inflow_sum",
            "unfounded",
            "low",
            None,
            2.0,
            None,
        ),
    ]
    assert collect_tuples(correct_alerts(spark, store)) == expected
    assert (
        collect_tuples(correct_alerts(spark, store, YESTERDAY, YESTERDAY))
        == expected[1:]
    )
    assert (collect_tuples(store[ALERT_CORRECTIONS].read()), log.folders()) == (
        expected,
        folders,
    )


def test_empty_store_has_no_alerts_to_resolve_or_correct(spark, store):
    assert (
        resolve_alerts(spark, store, RUN_TIME).isEmpty()
        and correct_alerts(spark, store).isEmpty()
    )
