"""Aggregates of the raw tables that are not persisted: friction mart components, roll-ups and profiles."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import friction, turnover, usage
from tallywatch.sources.readers import Source, open_sources
from tallywatch.sources.schemas import (
    SERVICE_EVENTS,
    SESSIONS,
    TICKETS,
    TRANSACTIONS,
    UX_EVENTS,
)


def daily_ux_events(spark: SparkSession, source: Source) -> DataFrame:
    """Count UX events per day, client and funnel, in total and by type."""
    return friction.daily_ux_events(open_sources(spark, source).read(UX_EVENTS))


def daily_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return session count, completions and mean duration per day, client and funnel."""
    return friction.daily_sessions(open_sources(spark, source).read(SESSIONS))


def daily_ux_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact UX ticket counts per day and client. The friction mart can duplicate or drop these counts."""
    return friction.daily_ux_tickets(open_sources(spark, source).read(TICKETS))


def client_daily_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each client's daily session count and number of services used."""
    events_df = open_sources(spark, source).read(SERVICE_EVENTS)
    return usage.client_daily_usage(usage.daily_service_usage(events_df))


def client_daily_friction(spark: SparkSession, source: Source) -> DataFrame:
    """Return each client's daily friction, success rate and task duration across funnels."""
    sources = open_sources(spark, source)
    daily_funnel_df = friction.join_ux_sessions(
        *sources.read_all([UX_EVENTS, SESSIONS])
    )
    return friction.client_daily_friction(daily_funnel_df)


def business_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each business's all-time cash flow."""
    return turnover.business_profile(open_sources(spark, source).read(TRANSACTIONS))


def usage_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each client's all-time activity per service."""
    return usage.usage_profile(open_sources(spark, source).read(SERVICE_EVENTS))


def ux_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each client's all-time UX event counts."""
    return friction.ux_profile(open_sources(spark, source).read(UX_EVENTS))


def session_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each client's all-time session count, completions and mean duration."""
    return friction.session_profile(open_sources(spark, source).read(SESSIONS))


def friction_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each client's all-time friction and session metrics."""
    sources = open_sources(spark, source)
    return friction.friction_profile(*sources.read_all([UX_EVENTS, SESSIONS]))
