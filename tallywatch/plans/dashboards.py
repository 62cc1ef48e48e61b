"""Reports for dashboards."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallywatch.defaults import default_history_start, default_run_time
from tallywatch.operators import attribution, dashboards, registry_history
from tallywatch.operators.dimensions import enrich_with_dimensions
from tallywatch.periods import DateRange, get_complete_days, get_scored_day
from tallywatch.plans.dimensions import DIMENSIONS
from tallywatch.plans.subjects import MARTS
from tallywatch.sources.readers import Source, open_sources
from tallywatch.sources.schemas import (
    BUSINESS_SNAPSHOTS,
    BUSINESSES,
    CLIENTS,
    FUNNELS,
    SERVICE_EVENTS,
    SERVICES,
    SESSIONS,
    TICKETS,
    TRANSACTIONS,
    UX_EVENTS,
)


def mart_with_names(
    spark: SparkSession,
    source: Source,
    mart: str = "monthly_service_usage",
    run_time: datetime | None = None,
) -> DataFrame:
    """Compute one of the five marts and enrich it with business, client, service or funnel names."""
    run_time = run_time or default_run_time()
    marts_by_name = {m.table.name: m for m in MARTS}
    if mart not in marts_by_name:
        raise ValueError(f"Unknown mart {mart!r}; use one of {sorted(marts_by_name)}.")
    sources = open_sources(spark, source)
    mart_df = marts_by_name[mart].compute(sources)
    required_dimensions = [
        dimension
        for dimension in DIMENSIONS
        if dimension.registry.id_column in mart_df.columns
    ]
    return enrich_with_dimensions(
        mart_df,
        (dimension.current(sources, run_time) for dimension in required_dimensions),
    )


def turnover_by_industry_region(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly turnover by industry and region, with subtotals."""
    sources = open_sources(spark, source)
    return dashboards.turnover_by_industry_region(
        *sources.read_all([TRANSACTIONS, BUSINESSES])
    )


def monthly_turnover_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each business's monthly inflow, growth and rank within its industry."""
    sources = open_sources(spark, source)
    return dashboards.monthly_turnover_growth(
        *sources.read_all([TRANSACTIONS, BUSINESSES])
    )


def turnover_by_tariff_at_the_time(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly turnover by each business's tariff as of the transaction time."""
    sources = open_sources(spark, source)
    return registry_history.turnover_by_tariff(
        *sources.read_all([TRANSACTIONS, BUSINESS_SNAPSHOTS])
    )


def service_usage_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly active clients, purchases and cancellations by service and client segment."""
    sources = open_sources(spark, source)
    return dashboards.service_usage_by_segment(
        *sources.read_all([SERVICE_EVENTS, CLIENTS, SERVICES])
    )


def service_retention_cohorts(
    spark: SparkSession,
    source: Source,
    first_date: date | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Compute weekly client retention for each service, with cohorts based on first use."""
    run_time = run_time or default_run_time()
    date_range = get_complete_days(run_time, first_date or default_history_start())
    return dashboards.service_retention_cohorts(
        open_sources(spark, source).read(SERVICE_EVENTS, date_range)
    )


def client_overview(
    spark: SparkSession,
    source: Source,
    run_time: datetime | None = None,
    days: int = 30,
) -> DataFrame:
    """Return one row per registered client with recent usage, friction and tickets."""
    run_time = run_time or default_run_time()
    sources = open_sources(spark, source)
    window = DateRange.ending(get_scored_day(run_time), days)
    inputs = sources.read_all(
        [CLIENTS, SERVICE_EVENTS, UX_EVENTS, SESSIONS, TICKETS], window
    )
    return dashboards.client_overview(*inputs, window)


def funnel_benchmark_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each funnel's monthly completion, friction and duration with its benchmark."""
    sources = open_sources(spark, source)
    return dashboards.funnel_benchmark_report(
        *sources.read_all([SESSIONS, UX_EVENTS, FUNNELS, SERVICES])
    )


def session_friction_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Report each funnel's completion rate by the level of in-session friction."""
    sources = open_sources(spark, source)
    return attribution.session_friction_attribution(
        *sources.read_all([SESSIONS, UX_EVENTS])
    )


def ticket_preceding_friction(spark: SparkSession, source: Source) -> DataFrame:
    """Match each UX ticket to the most recent preceding friction event and its funnel."""
    sources = open_sources(spark, source)
    return attribution.ticket_preceding_friction(
        *sources.read_all([TICKETS, UX_EVENTS])
    )
