"""Maintain the alert log: backfill past days, resolve ended alerts and reconcile against repaired marts.

Logged alerts are immutable except for their resolution status. Corrections based on later data are stored in a
separate table, so the log remains an audit trail of what was reported to analysts.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallywatch.defaults import default_run_time
from tallywatch.operators import alerts
from tallywatch.operators.frames import union_by_name
from tallywatch.operators.rules import (
    STANDARD_RULES,
    Rule,
    Rules,
    group_rules_by_series,
    load_rules,
    get_max_window_days,
)
from tallywatch.operators.scoring import filter_breaches, score_days
from tallywatch.periods import DateRange, get_run_date, get_scored_day
from tallywatch.plans.alert_history import compute_historical_scores
from tallywatch.plans.subjects import read_series_from_mart
from tallywatch.sources.readers import Source, open_sources
from tallywatch.sources.store import Store, Target, open_store
from tallywatch.sources.tables import ALERT_CORRECTIONS, ANOMALY_ALERTS


def log_past_alerts(
    spark: SparkSession,
    source: Source,
    store: Target,
    first_date: date | None = None,
    last_date: date | None = None,
    run_time: datetime | None = None,
    rules: Rules = STANDARD_RULES,
) -> None:
    """Backfill the alerts that daily cycles would have logged, by default for all dates through yesterday.

    Each alert's detection time is the day after its scored day, at the run's time of day. IDs match those
    generated by a daily cycle, so alerts that are already logged are left unchanged.
    """
    run_time = run_time or default_run_time()
    rules = load_rules(rules)
    date_range = _get_scored_days(first_date, last_date, run_time)
    scores = compute_historical_scores(
        open_sources(spark, source), rules, date_range, clustered=True
    )
    open_store(spark, store)[ANOMALY_ALERTS].append_unseen(
        alerts.build_backdated_alerts(scores, rules, run_time)
    )


def resolve_alerts(spark: SparkSession, store: Target, run_time: datetime) -> DataFrame:
    """Mark the alerts of ended episodes as resolved, and return the state of every logged alert.

    An episode is considered ended unless it includes yesterday, so run this after a cycle has scored that day.
    Alerts are never reopened. Episodes are computed from the oldest open alert onward, and only days with a
    newly resolved alert are rewritten.
    """
    log_table = open_store(spark, store)[ANOMALY_ALERTS]
    oldest_open_date = (
        log_table.read()
        .filter("is_resolved = 0")
        .selectExpr(f"min({ANOMALY_ALERTS.day()})")
        .first()[0]
    )
    if oldest_open_date is not None:
        candidate_alerts = log_table.read(
            DateRange(oldest_open_date, get_run_date(run_time))
        )
        log_table.upsert(
            alerts.resolve_ended_alerts(candidate_alerts, get_scored_day(run_time))
        )
    return alerts.get_alert_states(log_table.read())


def correct_alerts(
    spark: SparkSession,
    store: Target,
    first_date: date | None = None,
    last_date: date | None = None,
    run_time: datetime | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Rescore past days from the stored marts, and return missed, false-positive and reclassified alerts.

    Run this after a repair, using the rules that populated the log. Repairing a day also changes the baselines
    of subsequent days, so the range extends through yesterday by default. The result overwrites that range of
    the ``alert_corrections`` table. The log is not modified.
    """
    store = open_store(spark, store)
    date_range = _get_scored_days(first_date, last_date, run_time or default_run_time())
    logged_alerts = store[ANOMALY_ALERTS].read(date_range.shifted(1))
    expected_alerts = filter_breaches(
        _score_from_marts(store, load_rules(rules), date_range)
    )
    store[ALERT_CORRECTIONS].replace(
        alerts.reconcile_alerts(logged_alerts, expected_alerts), date_range
    )
    return store[ALERT_CORRECTIONS].read(date_range)


def _get_scored_days(
    first_date: date | None, last_date: date | None, run_time: datetime
) -> DateRange:
    """Return the date range capped at the last complete day, since no cycle can have scored a later one."""
    return DateRange(first_date, min(last_date or date.max, get_scored_day(run_time)))


def _score_from_marts(
    store: Store, rules: Sequence[Rule], date_range: DateRange
) -> DataFrame:
    return union_by_name(
        score_days(
            read_series_from_mart(
                store,
                series,
                date_range.with_history(get_max_window_days(series_rules)),
            ),
            series_rules,
            date_range,
        )
        for series, series_rules in group_rules_by_series(rules).items()
    )
