"""Anomaly detection for the last complete day: the three detectors, single-rule jobs and alert views."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallywatch.defaults import THRESHOLD, default_run_time
from tallywatch.operators import alerts
from tallywatch.operators.dimensions import enrich_with_entity_attributes
from tallywatch.operators.frames import union_by_name
from tallywatch.operators.rules import (
    FRICTION_RULES,
    STANDARD_RULES,
    TURNOVER_RULES,
    USAGE_RULES,
    Rule,
    Rules,
    group_rules_by_series,
    load_rules,
    get_max_window_days,
    get_standard_rule,
)
from tallywatch.operators.scoring import SCORE_COLUMNS, score_day
from tallywatch.periods import get_scored_day, get_scoring_window
from tallywatch.plans.dimensions import BUSINESS_DIMENSION, CLIENT_DIMENSION
from tallywatch.plans.subjects import (
    build_series_from_raw,
    read_series_from_mart,
    get_subject_area,
)
from tallywatch.scratch import Saved
from tallywatch.session import run_concurrently
from tallywatch.sources.readers import Source, Sources, open_sources
from tallywatch.sources.store import Store, Target, open_store


def score_from_raw(sources: Sources, rules: Sequence[Rule], day: date) -> DataFrame:
    """Compute one day's scores directly from the raw tables."""

    def score_series(series_rules: Sequence[Rule]) -> DataFrame:
        return score_day(
            build_series_from_raw(
                sources,
                series_rules[0].series,
                get_scoring_window(day, get_max_window_days(series_rules)),
            ),
            series_rules,
            day,
        )

    return union_by_name(
        run_concurrently(
            sources.spark, score_series, group_rules_by_series(rules).values()
        )
    )


def build_alerts_from_marts(
    store: Store,
    rules: Sequence[Rule],
    run_time: datetime,
    entities: Saved | None = None,
) -> DataFrame:
    """Build a run's alerts from the stored marts, optionally filtered to ``entities``. Reads only the required dates."""
    day = get_scored_day(run_time)
    scores_df = union_by_name(
        score_day(
            read_series_from_mart(
                store,
                series,
                get_scoring_window(day, get_max_window_days(series_rules)),
                entities,
            ),
            series_rules,
            day,
        )
        for series, series_rules in group_rules_by_series(rules).items()
    )
    return alerts.build_alerts(scores_df, rules, run_time)


def group_rules_by_detector(rules: Sequence[Rule]) -> dict[str, list[Rule]]:
    """Group rules by the detector that can score them from its own mart."""
    rules_by_detector: dict[str, list[Rule]] = {}
    for rule in rules:
        rules_by_detector.setdefault(get_subject_area(rule.series).detector, []).append(
            rule
        )
    return rules_by_detector


def detect(
    spark: SparkSession,
    store: Target,
    run_time: datetime,
    rules: Rules = STANDARD_RULES,
    threshold: float | None = None,
) -> DataFrame:
    """Return yesterday's alerts from the stored marts, without refreshing or logging anything."""
    return build_alerts_from_marts(
        open_store(spark, store), load_rules(rules, threshold), run_time
    )


def turnover_detector(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    run_time: datetime | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Backfill daily turnover, then alert on unusually high or low inflow and transaction counts."""
    run_time = run_time or default_run_time()
    return _backfill_and_detect(
        spark, source, store, run_time, load_rules(TURNOVER_RULES, threshold)
    )


def usage_drop_detector(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    run_time: datetime | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Backfill daily service usage, then alert on unusual drops in sessions and services used."""
    run_time = run_time or default_run_time()
    return _backfill_and_detect(
        spark, source, store, run_time, load_rules(USAGE_RULES, threshold)
    )


def friction_detector(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    run_time: datetime | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Backfill daily friction, then alert on friction spikes, low success rates and long task durations."""
    run_time = run_time or default_run_time()
    return _backfill_and_detect(
        spark, source, store, run_time, load_rules(FRICTION_RULES, threshold)
    )


def _backfill_and_detect(
    spark: SparkSession,
    source: Source,
    store: Target,
    run_time: datetime,
    rules: Sequence[Rule],
) -> DataFrame:
    store = open_store(spark, store)
    get_subject_area(rules[0].series).daily.backfill(open_sources(spark, source), store)
    return build_alerts_from_marts(store, rules, run_time)


def anomaly_alerts(
    spark: SparkSession,
    source: Source,
    run_time: datetime | None = None,
    rules: Rules = STANDARD_RULES,
    threshold: float | None = None,
) -> DataFrame:
    """Compute yesterday's alerts for all detectors directly from the raw tables."""
    run_time = run_time or default_run_time()
    rules = load_rules(rules, threshold)
    scores_df = score_from_raw(
        open_sources(spark, source), rules, get_scored_day(run_time)
    )
    return alerts.build_alerts(scores_df, rules, run_time)


def inflow_anomalies(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return alerts for businesses with unusually high or low inflow yesterday."""
    return anomaly_alerts(spark, source, run_time, [get_standard_rule("inflow_sum")])


def tx_count_anomalies(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return alerts for businesses with an unusually high or low transaction count yesterday."""
    return anomaly_alerts(spark, source, run_time, [get_standard_rule("tx_count")])


def session_drops(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return alerts for clients with unusually few service sessions yesterday."""
    return anomaly_alerts(spark, source, run_time, [get_standard_rule("session_count")])


def service_breadth_drops(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return alerts for clients who used unusually few distinct services yesterday."""
    return anomaly_alerts(
        spark, source, run_time, [get_standard_rule("unique_services_used")]
    )


def friction_spikes(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return alerts for clients with an unusually high friction event count yesterday."""
    return anomaly_alerts(
        spark, source, run_time, [get_standard_rule("friction_event_count")]
    )


def success_rate_drops(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return alerts for clients with an unusually low funnel success rate yesterday."""
    return anomaly_alerts(
        spark, source, run_time, [get_standard_rule("funnel_success_rate")]
    )


def duration_spikes(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return alerts for clients with an unusually long average task duration yesterday."""
    return anomaly_alerts(
        spark, source, run_time, [get_standard_rule("avg_task_duration_sec")]
    )


def score_deviations(
    spark: SparkSession,
    source: Source,
    run_time: datetime | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return yesterday's value, baseline and deviation for every entity and metric, whether or not it alerts."""
    run_time = run_time or default_run_time()
    scores_df = score_from_raw(
        open_sources(spark, source), load_rules(rules), get_scored_day(run_time)
    )
    return scores_df.select(
        "entity_type", "entity_id", "metric_name", "days_count", *SCORE_COLUMNS
    )


def alert_messages(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return the analyst-facing message for each of yesterday's alerts."""
    return anomaly_alerts(spark, source, run_time).select(
        "entity_id", "metric_name", "details"
    )


def alert_summary(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Count yesterday's alerts by anomaly type and, separately, by severity."""
    return alerts.summarize_alerts(anomaly_alerts(spark, source, run_time))


def alerts_with_names(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Enrich yesterday's alerts with the name, segment and region of the business or client."""
    run_time = run_time or default_run_time()
    sources = open_sources(spark, source)
    alerts_df = anomaly_alerts(spark, sources, run_time).select(
        "entity_type", "entity_id", "metric_name", "anomaly_type", "severity"
    )
    businesses_df = BUSINESS_DIMENSION.current(sources, run_time)
    clients_df = CLIENT_DIMENSION.current(sources, run_time)
    return enrich_with_entity_attributes(alerts_df, businesses_df, clients_df)
