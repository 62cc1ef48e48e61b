"""Definitions of the daily time series that rules can monitor.

A series has one row per entity and active day, and one column per metric. An entity's row count is
therefore bounded by the number of calendar days, regardless of event volume, which makes it safe to
process an entity's whole series in a single task.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Series:
    """A daily time series, defined by its entity, metrics and default anomaly type."""

    name: str
    entity_type: str
    entity: str
    anomaly_type: str
    metrics: tuple[str, ...]


TURNOVER_SERIES = Series(
    "turnover",
    entity_type="business",
    entity="business_id",
    anomaly_type="turnover_anomaly",
    metrics=("inflow_sum", "outflow_sum", "tx_count", "cash_withdrawal_sum"),
)
USAGE_SERIES = Series(
    "usage",
    entity_type="client",
    entity="client_id",
    anomaly_type="service_usage_drop",
    metrics=(
        "session_count",
        "unique_services_used",
        "event_count",
        "tx_sum",
        "cancel_count",
    ),
)
FRICTION_SERIES = Series(
    "friction",
    entity_type="client",
    entity="client_id",
    anomaly_type="ux_friction_spike",
    metrics=("friction_event_count", "funnel_success_rate", "avg_task_duration_sec"),
)
FUNNEL_SERIES = Series(
    "funnel",
    entity_type="funnel",
    entity="funnel_id",
    anomaly_type="funnel_incident",
    metrics=("friction_per_session", "success_rate"),
)

SERIES_BY_METRIC = {
    metric: series
    for series in (TURNOVER_SERIES, USAGE_SERIES, FRICTION_SERIES, FUNNEL_SERIES)
    for metric in series.metrics
}
