"""Detect anomalies that the standard rules miss, and trace the causes and downstream impact of turnover alerts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallywatch.defaults import (
    BASELINE_DAYS,
    LONG_BASELINE_DAYS,
    default_history_start,
    default_run_time,
)
from tallywatch.functions.sql import literal
from tallywatch.operators import bursts, changes, outliers, payments, triage
from tallywatch.operators.frames import union_by_name
from tallywatch.operators.rules import get_standard_rule
from tallywatch.operators.scoring import filter_breaches
from tallywatch.operators.series import TURNOVER_SERIES, USAGE_SERIES
from tallywatch.periods import (
    DateRange,
    get_baseline_window,
    get_complete_days,
    get_scored_day,
    get_scoring_window,
)
from tallywatch.plans.baselines import BUSINESS_METRICS, business_baseline
from tallywatch.plans.detection import score_from_raw
from tallywatch.plans.subjects import build_series_from_raw
from tallywatch.sources.readers import Source, open_sources
from tallywatch.sources.schemas import BUSINESSES, TRANSACTIONS, UX_EVENTS
from tallywatch.sources.store import Target

_INFLOW_RULE = get_standard_rule("inflow_sum")


def silent_entities(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Find businesses and clients that became inactive yesterday. The standard rules never score a day with no data."""
    run_time = run_time or default_run_time()
    sources = open_sources(spark, source)
    day = get_scored_day(run_time)
    date_range = get_scoring_window(day, BASELINE_DAYS)
    return union_by_name(
        outliers.detect_inactive_entities(
            build_series_from_raw(sources, series, date_range),
            series,
            activity_column,
            day,
        )
        for series, activity_column in (
            (TURNOVER_SERIES, "tx_count"),
            (USAGE_SERIES, "event_count"),
        )
    )


def quartile_fence_anomalies(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Persist the business baselines, and detect IQR outliers in yesterday's turnover using their 90-day quartiles."""
    run_time = run_time or default_run_time()
    sources = open_sources(spark, source)
    day = get_scored_day(run_time)
    # Exclude stale baselines, which remain stored for businesses that no longer have enough days of history.
    baselines_df = business_baseline(spark, sources, store, run_time).filter(
        f"calculated_at >= {literal(run_time)}"
    )
    daily_df = build_series_from_raw(sources, TURNOVER_SERIES, DateRange(day, day))
    return outliers.detect_iqr_outliers(
        daily_df, baselines_df, "business_id", BUSINESS_METRICS, day
    )


def joint_turnover_outliers(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Score yesterday's inflow, outflow and transaction count against each business's joint distribution."""
    run_time = run_time or default_run_time()
    day = get_scored_day(run_time)
    daily_df = build_series_from_raw(
        open_sources(spark, source),
        TURNOVER_SERIES,
        get_scoring_window(day, LONG_BASELINE_DAYS),
    )
    return outliers.detect_multivariate_outliers(
        daily_df, "business_id", BUSINESS_METRICS, day
    )


def cumulative_usage_drift(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Find clients whose session count declines too gradually to trigger a single-day alert.

    The first 30 days of the 90-day baseline are the reference period. Drift is tracked over all later days.
    """
    run_time = run_time or default_run_time()
    date_range = get_scoring_window(get_scored_day(run_time), LONG_BASELINE_DAYS)
    daily_df = build_series_from_raw(
        open_sources(spark, source), USAGE_SERIES, date_range
    )
    return changes.detect_cumulative_drift(
        daily_df, "client_id", "session_count", date_range
    )


def turnover_level_shifts(
    spark: SparkSession,
    source: Source,
    first_date: date | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Find the dates of sustained level shifts in each business's transaction count, which invalidate older baselines."""
    run_time = run_time or default_run_time()
    date_range = get_complete_days(run_time, first_date or default_history_start())
    daily_df = build_series_from_raw(
        open_sources(spark, source), TURNOVER_SERIES, date_range
    )
    return changes.detect_level_shifts(daily_df, "business_id", "tx_count", date_range)


def friction_bursts(spark: SparkSession, source: Source) -> DataFrame:
    """Find all bursts of closely spaced friction events, including late events that the streaming job drops."""
    return bursts.filter_bursts(
        bursts.merge_runs(
            bursts.build_partial_runs(open_sources(spark, source).read(UX_EVENTS))
        )
    )


def inflow_alert_drivers(
    spark: SparkSession,
    source: Source,
    run_time: datetime | None = None,
    count: int = 3,
) -> DataFrame:
    """Return the counterparties that contributed most to each of yesterday's inflow alerts."""
    run_time = run_time or default_run_time()
    sources = open_sources(spark, source)
    day = get_scored_day(run_time)
    alerts_df = filter_breaches(score_from_raw(sources, [_INFLOW_RULE], day))
    transactions_df = sources.read(
        TRANSACTIONS, get_scoring_window(day, _INFLOW_RULE.window_days)
    )
    return triage.find_top_inflow_contributors(
        alerts_df, transactions_df, day, _INFLOW_RULE.window_days, count
    )


def inflow_drop_exposure(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Find at-risk suppliers by traversing the payment graph downstream from businesses whose inflow dropped."""
    run_time = run_time or default_run_time()
    sources = open_sources(spark, source)
    day = get_scored_day(run_time)
    inflow_drops_df = filter_breaches(
        score_from_raw(sources, [_INFLOW_RULE], day)
    ).filter("deviation_sigma < 0")
    return payments.find_downstream_exposure(
        inflow_drops_df.selectExpr("entity_id AS business_id"),
        sources.read(TRANSACTIONS, get_baseline_window(day, _INFLOW_RULE.window_days)),
        sources.read(BUSINESSES),
    )


def business_payment_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find groups of businesses connected by payments, whose turnover alerts should be reviewed together."""
    sources = open_sources(spark, source)
    return payments.find_payment_groups(*sources.read_all([TRANSACTIONS, BUSINESSES]))
