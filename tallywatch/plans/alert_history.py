"""Backtest rules on historical data, as if the detectors had run daily on complete data."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallywatch.defaults import BASELINE_DAYS, LONG_BASELINE_DAYS, default_run_time
from tallywatch.operators import triage
from tallywatch.operators.frames import union_by_name
from tallywatch.operators.friction import daily_ux_tickets
from tallywatch.operators.rules import (
    FRICTION_RULES,
    FUNNEL_RULES,
    STANDARD_RULES,
    TURNOVER_RULES,
    USAGE_RULES,
    Rule,
    Rules,
    group_rules_by_series,
    load_rules,
    get_max_window_days,
)
from tallywatch.operators.scoring import SCORE_COLUMNS, filter_breaches, score_days
from tallywatch.operators.series import FUNNEL_SERIES, TURNOVER_SERIES
from tallywatch.periods import DateRange, get_complete_days, get_scored_day
from tallywatch.plans.dimensions import BUSINESS_DIMENSION, CLIENT_DIMENSION
from tallywatch.plans.subjects import build_series_from_raw
from tallywatch.session import run_concurrently
from tallywatch.sources.readers import Source, Sources, open_sources
from tallywatch.sources.schemas import TICKETS
from tallywatch.sources.store import Target, open_store
from tallywatch.sources.tables import ALERT_HISTORY

# Rules for outflow, cash, cancellations and spending. The file also serves as a template for custom rules.
EXTRA_RULES_PATH = Path(__file__).with_name("extra_rules.json")

SWEEP_WINDOWS = (BASELINE_DAYS, LONG_BASELINE_DAYS)
SWEEP_THRESHOLDS = (2.0, 2.5, 3.0, 4.0)


def compute_historical_scores(
    sources: Sources,
    rules: Sequence[Rule],
    date_range: DateRange,
    clustered: bool = False,
) -> DataFrame:
    """Compute scores for a date range directly from the raw tables.

    With ``clustered``, each entity's days stay colocated throughout, trading an extra scan for much smaller shuffles.
    """

    def score_series(series_rules: Sequence[Rule]) -> DataFrame:
        daily_df = build_series_from_raw(
            sources,
            series_rules[0].series,
            date_range.with_history(get_max_window_days(series_rules)),
            clustered,
        )
        return score_days(daily_df, series_rules, date_range)

    return union_by_name(
        run_concurrently(
            sources.spark, score_series, group_rules_by_series(rules).values()
        )
    )


def rolling_anomalies(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    first_date: date | None = None,
    last_date: date | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Overwrite and return the alert history for a date range, by default all dates through yesterday."""
    run_time = run_time or default_run_time()
    date_range = DateRange(first_date, last_date or get_scored_day(run_time))
    history_table = open_store(spark, store)[ALERT_HISTORY]
    history_table.replace(
        filter_breaches(
            compute_historical_scores(
                open_sources(spark, source), STANDARD_RULES, date_range
            )
        ),
        date_range,
    )
    return history_table.read(date_range)


def custom_rule_alerts(
    spark: SparkSession,
    source: Source,
    rules: Rules = EXTRA_RULES_PATH,
    run_time: datetime | None = None,
) -> DataFrame:
    """Evaluate custom rules over all past days. Each rule sets its metric, direction, window and threshold."""
    run_time = run_time or default_run_time()
    scores = compute_historical_scores(
        open_sources(spark, source), load_rules(rules), get_complete_days(run_time)
    )
    return filter_breaches(scores).selectExpr(
        "date", "entity_id", "metric_name", *SCORE_COLUMNS
    )


def alert_threshold_sweep(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD_RULES,
    run_time: datetime | None = None,
) -> DataFrame:
    """Count the alerts each rule would have raised for each combination of threshold and baseline window."""
    run_time = run_time or default_run_time()
    rule_variants = [
        replace(rule, window_days=days)
        for rule in load_rules(rules)
        for days in SWEEP_WINDOWS
    ]
    scores = compute_historical_scores(
        open_sources(spark, source), rule_variants, get_complete_days(run_time)
    )
    return triage.sweep_thresholds(scores, rule_variants, SWEEP_THRESHOLDS)


def alert_episodes(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD_RULES,
    run_time: datetime | None = None,
) -> DataFrame:
    """Merge alerts on consecutive days into episodes, so that a persistent problem is reported once."""
    run_time = run_time or default_run_time()
    scores = compute_historical_scores(
        open_sources(spark, source), load_rules(rules), get_complete_days(run_time)
    )
    return triage.build_alert_episodes(
        filter_breaches(scores), get_scored_day(run_time)
    )


def alert_triage_queue(
    spark: SparkSession,
    source: Source,
    run_time: datetime | None = None,
    days: int = 7,
    size: int = 20,
) -> DataFrame:
    """Return the highest-priority businesses and clients in each region, based on their recent alerts."""
    run_time = run_time or default_run_time()
    sources = open_sources(spark, source)
    recent_alerts = filter_breaches(
        compute_historical_scores(
            sources, STANDARD_RULES, DateRange.ending(get_scored_day(run_time), days)
        )
    )
    businesses = BUSINESS_DIMENSION.current(sources, run_time)
    clients = CLIENT_DIMENSION.current(sources, run_time)
    return triage.build_triage_queue(recent_alerts, businesses, clients, size)


def friction_then_usage_drop(
    spark: SparkSession,
    source: Source,
    run_time: datetime | None = None,
    lookback_days: int = 7,
) -> DataFrame:
    """Return each drop in a client's service usage with the preceding friction alerts and UX tickets."""
    run_time = run_time or default_run_time()
    sources = open_sources(spark, source)
    date_range = get_complete_days(run_time)
    alerts = filter_breaches(
        compute_historical_scores(sources, USAGE_RULES + FRICTION_RULES, date_range)
    )
    tickets = daily_ux_tickets(sources.read(TICKETS, date_range))
    return triage.friction_before_usage_drops(alerts, tickets, lookback_days)


def weekday_baseline_anomalies(
    spark: SparkSession,
    source: Source,
    run_time: datetime | None = None,
    window_days: int = LONG_BASELINE_DAYS,
) -> DataFrame:
    """Detect turnover anomalies against a same-weekday baseline to avoid false positives on weekends."""
    run_time = run_time or default_run_time()
    rules = [replace(rule, window_days=window_days) for rule in TURNOVER_RULES]
    date_range = get_complete_days(run_time)
    daily_df = build_series_from_raw(
        open_sources(spark, source), TURNOVER_SERIES, date_range
    )
    return filter_breaches(
        score_days(daily_df, rules, date_range, same_weekday=True)
    ).selectExpr(
        "date", "entity_id AS business_id", "metric_name", "days_count", *SCORE_COLUMNS
    )


def funnel_wide_incidents(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Detect days with funnel-wide failures, reporting one incident instead of an alert per client."""
    run_time = run_time or default_run_time()
    date_range = get_complete_days(run_time)
    daily_df = build_series_from_raw(
        open_sources(spark, source), FUNNEL_SERIES, date_range
    )
    return filter_breaches(
        score_days(daily_df, FUNNEL_RULES, date_range, keep=["session_count"])
    ).selectExpr(
        "date", "entity_id AS funnel_id", "metric_name", "session_count", *SCORE_COLUMNS
    )
