"""Approximate aggregations with bounded cost and memory, even for the largest businesses, services and funnels."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallywatch.defaults import (
    LONG_BASELINE_DAYS,
    default_history_start,
    default_run_time,
)
from tallywatch.operators import estimates
from tallywatch.periods import (
    DateRange,
    get_baseline_window,
    get_complete_days,
    get_scored_day,
)
from tallywatch.sources.readers import Source, open_sources
from tallywatch.sources.schemas import SERVICE_EVENTS, SESSIONS, TRANSACTIONS
from tallywatch.sources.store import Target, open_store
from tallywatch.sources.tables import COUNTERPARTY_SKETCHES


def approx_monthly_counterparties(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    first_date: date | None = None,
) -> DataFrame:
    """Estimate distinct counterparties per business and month from stored daily sketches.

    Raw rows are read only from ``first_date`` onward. Existing sketches for earlier dates are left unchanged.
    """
    sketch_table = open_store(spark, store)[COUNTERPARTY_SKETCHES]
    transactions_df = open_sources(spark, source).read(
        TRANSACTIONS, DateRange(first_date)
    )
    sketch_table.upsert(estimates.build_daily_counterparty_sketches(transactions_df))
    return estimates.estimate_monthly_counterparties(sketch_table.read())


def approx_rolling_active_clients(
    spark: SparkSession,
    source: Source,
    first_date: date | None = None,
    run_time: datetime | None = None,
    window_days: int = 30,
) -> DataFrame:
    """Estimate active clients per service and day over a trailing window."""
    run_time = run_time or default_run_time()
    date_range = get_complete_days(run_time, first_date or default_history_start())
    events_df = open_sources(spark, source).read(
        SERVICE_EVENTS, date_range.with_history(window_days - 1)
    )
    return estimates.estimate_rolling_active_clients(events_df, date_range, window_days)


def approx_amount_quartiles(
    spark: SparkSession,
    source: Source,
    run_time: datetime | None = None,
    window_days: int = LONG_BASELINE_DAYS,
) -> DataFrame:
    """Estimate the quartiles of incoming and outgoing payment amounts per business."""
    run_time = run_time or default_run_time()
    baseline_window = get_baseline_window(get_scored_day(run_time), window_days)
    return estimates.estimate_amount_quartiles(
        open_sources(spark, source).read(TRANSACTIONS, baseline_window)
    )


def approx_funnel_duration_percentiles(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Estimate task duration percentiles per funnel and week. Abandoned sessions cannot distort them."""
    return estimates.estimate_funnel_duration_percentiles(
        open_sources(spark, source).read(SESSIONS)
    )
