"""Baseline statistics for businesses and clients over the window preceding the scored day."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallywatch.defaults import BASELINE_DAYS, LONG_BASELINE_DAYS, default_run_time
from tallywatch.operators import baselines
from tallywatch.operators.series import (
    FRICTION_SERIES,
    TURNOVER_SERIES,
    USAGE_SERIES,
    Series,
)
from tallywatch.periods import get_baseline_window, get_scored_day
from tallywatch.plans.subjects import build_series_from_raw
from tallywatch.sources import tables
from tallywatch.sources.readers import Source, Sources, open_sources
from tallywatch.sources.store import StoredTable, Target, open_store

BUSINESS_METRICS = ("inflow_sum", "outflow_sum", "tx_count")
SERVICE_METRICS = ("session_count", "tx_sum", "unique_services_used")


def business_baseline(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert each business's 30- and 90-day baselines for inflow, outflow and transaction count."""
    run_time = run_time or default_run_time()
    table = open_store(spark, store)[tables.BUSINESS_BASELINE]
    return _write_baselines(
        open_sources(spark, source), TURNOVER_SERIES, BUSINESS_METRICS, table, run_time
    )


def client_service_baseline(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert each client's 30- and 90-day baselines for sessions, spending and services used."""
    run_time = run_time or default_run_time()
    table = open_store(spark, store)[tables.CLIENT_SERVICE_BASELINE]
    return _write_baselines(
        open_sources(spark, source), USAGE_SERIES, SERVICE_METRICS, table, run_time
    )


def client_friction_baseline(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert each client's 30- and 90-day baselines for friction, funnel success and task duration."""
    run_time = run_time or default_run_time()
    table = open_store(spark, store)[tables.CLIENT_FRICTION_BASELINE]
    return _write_baselines(
        open_sources(spark, source),
        FRICTION_SERIES,
        FRICTION_SERIES.metrics,
        table,
        run_time,
    )


def _write_baselines(
    sources: Sources,
    series: Series,
    metrics: Sequence[str],
    table: StoredTable,
    run_time: datetime,
) -> DataFrame:
    daily_df = build_series_from_raw(
        sources,
        series,
        get_baseline_window(get_scored_day(run_time), LONG_BASELINE_DAYS),
    )
    table.upsert(
        baselines.compute_period_baselines(daily_df, series.entity, metrics, run_time)
    )
    return table.read()


def turnover_baseline(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Compute the turnover detector's baseline means and standard deviations, one row per business."""
    run_time = run_time or default_run_time()
    metrics = {"inflow": "inflow_sum", "tx": "tx_count"}
    return _compute_detector_baselines(
        open_sources(spark, source), TURNOVER_SERIES, metrics, run_time
    )


def usage_baseline(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Compute the usage detector's baseline means and standard deviations, one row per client."""
    run_time = run_time or default_run_time()
    metrics = {"sessions": "session_count", "services": "unique_services_used"}
    return _compute_detector_baselines(
        open_sources(spark, source), USAGE_SERIES, metrics, run_time
    )


def friction_baseline(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Compute the friction detector's baseline means and standard deviations, one row per client."""
    run_time = run_time or default_run_time()
    metrics = {
        "friction": "friction_event_count",
        "success_rate": "funnel_success_rate",
        "duration": "avg_task_duration_sec",
    }
    return _compute_detector_baselines(
        open_sources(spark, source), FRICTION_SERIES, metrics, run_time
    )


def _compute_detector_baselines(
    sources: Sources, series: Series, metrics: Mapping[str, str], run_time: datetime
) -> DataFrame:
    window = get_baseline_window(get_scored_day(run_time), BASELINE_DAYS)
    return baselines.compute_baseline_statistics(
        build_series_from_raw(sources, series, window), series.entity, metrics, window
    )


def clipped_baselines(
    spark: SparkSession,
    source: Source,
    run_time: datetime | None = None,
    window_days: int = LONG_BASELINE_DAYS,
) -> DataFrame:
    """Compute inflow and transaction count baselines, clipping outliers so past anomalies do not inflate them."""
    run_time = run_time or default_run_time()
    window = get_baseline_window(get_scored_day(run_time), window_days)
    daily_df = build_series_from_raw(
        open_sources(spark, source), TURNOVER_SERIES, window
    )
    return baselines.compute_clipped_baselines(
        daily_df, "business_id", ("inflow_sum", "tx_count"), window
    )
