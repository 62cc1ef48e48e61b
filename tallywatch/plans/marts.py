"""Backfill the five marts over all history, and incrementally refresh their recent periods.

A backfill includes every raw row, regardless of load time. A refresh recomputes only the periods that are
still open, which picks up late-arriving rows at a small fraction of the cost. Both are idempotent.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators.frames import create_literal_df
from tallywatch.periods import DateRange
from tallywatch.plans.subjects import (
    FRICTION,
    MARTS,
    TURNOVER,
    USAGE,
    Mart,
    SubjectArea,
    backfill_marts,
)
from tallywatch.sources.readers import Source, open_sources
from tallywatch.sources.store import Target, open_store


def backfill(
    spark: SparkSession,
    source: Source,
    store: Target,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Recompute all five marts for the whole months covering a date range, and return the row count written to each."""
    sources = open_sources(spark, source)
    store = open_store(spark, store)
    month_range = DateRange(first_date, last_date).whole_months()
    row_counts = backfill_marts(sources, store, MARTS, month_range)
    return create_literal_df(spark, row_counts.items(), "mart string, row_count bigint")


def daily_turnover(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Backfill the daily turnover mart, and return it."""
    return _backfill_mart(TURNOVER.daily, spark, source, store)


def monthly_turnover(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Backfill the monthly turnover mart, and return it."""
    return _backfill_mart(TURNOVER.monthly, spark, source, store)


def daily_service_usage(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Backfill the daily service usage mart, and return it."""
    return _backfill_mart(USAGE.daily, spark, source, store)


def monthly_service_usage(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Backfill the monthly service usage mart, and return it."""
    return _backfill_mart(USAGE.monthly, spark, source, store)


def daily_friction_stats(
    spark: SparkSession, source: Source, store: Target = None
) -> DataFrame:
    """Backfill the daily friction mart from UX events, sessions and tickets, and return it."""
    return _backfill_mart(FRICTION.daily, spark, source, store)


def refresh_turnover(
    spark: SparkSession, source: Source, store: Target, run_time: datetime
) -> DataFrame:
    """Refresh both turnover marts, and return the daily one."""
    return _refresh_subject_area(TURNOVER, spark, source, store, run_time)


def refresh_service_usage(
    spark: SparkSession, source: Source, store: Target, run_time: datetime
) -> DataFrame:
    """Refresh both service usage marts, and return the daily one."""
    return _refresh_subject_area(USAGE, spark, source, store, run_time)


def refresh_friction(
    spark: SparkSession, source: Source, store: Target, run_time: datetime
) -> DataFrame:
    """Refresh the friction mart, and return it."""
    return _refresh_subject_area(FRICTION, spark, source, store, run_time)


def refresh_monthly_turnover(
    spark: SparkSession, source: Source, store: Target, run_time: datetime
) -> DataFrame:
    """Refresh only the monthly turnover mart, and return it."""
    return _refresh_mart(TURNOVER.monthly, spark, source, store, run_time)


def refresh_monthly_service_usage(
    spark: SparkSession, source: Source, store: Target, run_time: datetime
) -> DataFrame:
    """Refresh only the monthly service usage mart, and return it."""
    return _refresh_mart(USAGE.monthly, spark, source, store, run_time)


def _backfill_mart(
    mart: Mart, spark: SparkSession, source: Source, store: Target
) -> DataFrame:
    store = open_store(spark, store)
    mart.backfill(open_sources(spark, source), store)
    return store[mart.table].read()


def _refresh_mart(
    mart: Mart, spark: SparkSession, source: Source, store: Target, run_time: datetime
) -> DataFrame:
    store = open_store(spark, store)
    mart.refresh(open_sources(spark, source), store, run_time)
    return store[mart.table].read()


def _refresh_subject_area(
    subject: SubjectArea,
    spark: SparkSession,
    source: Source,
    store: Target,
    run_time: datetime,
) -> DataFrame:
    store = open_store(spark, store)
    subject.refresh(open_sources(spark, source), store, run_time)
    return store[subject.daily.table].read()
