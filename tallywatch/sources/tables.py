"""Output table definitions: schemas, keys and partitioning."""

from dataclasses import dataclass, replace
from datetime import date
from enum import Enum

from pyspark.sql.types import ArrayType, BinaryType, DataType, StructField, StructType

from tallywatch.functions.dates import utc_date
from tallywatch.periods import Days
from tallywatch.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    MONEY,
    TEXT,
    TIMESTAMP,
    TRANSACTIONS,
    columns,
)


class Partitioning(Enum):
    """How a table is split into folders. The value names the folders, as in ``year_month=202603``."""

    MONTH = "year_month"
    YEAR = "year"

    def expression(self, date_expr: str) -> str:
        """Return the SQL expression for a date's partition value."""
        return (
            f"year({date_expr}) * 100 + month({date_expr})"
            if self is Partitioning.MONTH
            else f"year({date_expr})"
        )

    def number(self, day: date) -> int:
        """Return the partition value for a date."""
        return day.year * 100 + day.month if self is Partitioning.MONTH else day.year


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Rows with the same ``key`` are versions of one record. The highest value in the ``version`` column
    wins, falling back to the latest write. ``dated_by`` is the date or timestamp column that determines
    a row's partition; all versions of a record must fall on the same day.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    partitioning: Partitioning = Partitioning.MONTH
    version: str | None = None

    def day(self) -> str:
        """Return the SQL expression for a row's UTC date."""
        return utc_date(self.dated_by) if self._dated_by_time else self.dated_by

    def partition(self) -> str:
        """Return the SQL expression for a row's partition value, aliased to the partition column name."""
        return (
            f"{self.partitioning.expression(self.day())} AS {self.partitioning.value}"
        )

    def dated_in(self, period: Days) -> str:
        """Return a SQL predicate that matches rows in ``period``."""
        return (
            period.has_time(self.dated_by)
            if self._dated_by_time
            else period.has_date(self.dated_by)
        )

    @property
    def _dated_by_time(self) -> bool:
        return self.schema[self.dated_by].dataType == TIMESTAMP


def _baseline_table(name: str, entity_col: str) -> Table:
    schema = columns(
        **{entity_col: TEXT},
        baseline_period=TEXT,
        metric=TEXT,
        mean_value=DOUBLE,
        std_deviation=DOUBLE,
        p25=DOUBLE,
        p75=DOUBLE,
        calculated_at=TIMESTAMP,
    )
    return Table(
        name,
        schema,
        key=(entity_col, "metric", "baseline_period"),
        version="calculated_at",
    )


def _dimension_table(name: str, **attributes: DataType) -> Table:
    schema = columns(**attributes, is_active=INT, synced_at=TIMESTAMP)
    return Table(name, schema, key=(schema.names[0],), version="synced_at")


DAILY_TURNOVER = Table(
    "daily_turnover",
    columns(
        date=DATE,
        business_id=TEXT,
        inflow_sum=MONEY,
        outflow_sum=MONEY,
        inflow_count=BIGINT,
        outflow_count=BIGINT,
        tx_count=BIGINT,
        avg_tx_amount=MONEY,
        unique_counterparties=BIGINT,
        active_day=INT,
        cash_withdrawal_sum=MONEY,
        balance_avg=MONEY,
        balance_min=MONEY,
        balance_volatility=MONEY,
    ),
    key=("business_id", "date"),
    dated_by="date",
)
MONTHLY_TURNOVER = Table(
    "monthly_turnover",
    columns(
        month=DATE,
        business_id=TEXT,
        inflow_sum=MONEY,
        outflow_sum=MONEY,
        tx_count=BIGINT,
        avg_balance=MONEY,
        unique_counterparties=BIGINT,
    ),
    key=("business_id", "month"),
    dated_by="month",
    partitioning=Partitioning.YEAR,
)
DAILY_SERVICE_USAGE = Table(
    "daily_service_usage",
    columns(
        date=DATE,
        client_id=TEXT,
        service_id=TEXT,
        session_count=BIGINT,
        event_count=BIGINT,
        tx_sum=DOUBLE,
        tx_count=BIGINT,
        cancel_count=BIGINT,
    ),
    key=("client_id", "service_id", "date"),
    dated_by="date",
)
MONTHLY_SERVICE_USAGE = Table(
    "monthly_service_usage",
    columns(
        month=DATE,
        client_id=TEXT,
        service_id=TEXT,
        active_days=BIGINT,
        session_count=BIGINT,
        tx_sum=DOUBLE,
        unique_services_used=BIGINT,
    ),
    key=("client_id", "service_id", "month"),
    dated_by="month",
    partitioning=Partitioning.YEAR,
)
DAILY_FRICTION_STATS = Table(
    "daily_friction_stats",
    columns(
        date=DATE,
        client_id=TEXT,
        funnel_id=TEXT,
        friction_event_count=BIGINT,
        rage_click_count=BIGINT,
        idle_count=BIGINT,
        ui_error_count=BIGINT,
        exit_without_action_count=BIGINT,
        session_count=BIGINT,
        completed_session_count=BIGINT,
        funnel_success_rate=DOUBLE,
        avg_task_duration_sec=DOUBLE,
        ux_tickets_count=BIGINT,
        is_active_day=INT,
    ),
    key=("client_id", "funnel_id", "date"),
    dated_by="date",
)

BUSINESS_BASELINE = _baseline_table("business_baseline", "business_id")
CLIENT_SERVICE_BASELINE = _baseline_table("client_service_baseline", "client_id")
CLIENT_FRICTION_BASELINE = _baseline_table("client_friction_baseline", "client_id")

# An alert ID identifies the scored day, which is only ever scored on the following day. The same ID
# therefore cannot appear under another detection date.
ANOMALY_ALERTS = Table(
    "anomaly_alerts",
    columns(
        alert_id=TEXT,
        detected_at=TIMESTAMP,
        anomaly_type=TEXT,
        entity_type=TEXT,
        entity_id=TEXT,
        metric_name=TEXT,
        metric_value=DOUBLE,
        baseline_mean=DOUBLE,
        baseline_std=DOUBLE,
        deviation_sigma=DOUBLE,
        severity=TEXT,
        details=TEXT,
        is_resolved=INT,
    ),
    key=("alert_id",),
    dated_by="detected_at",
)

DIM_BUSINESSES = _dimension_table(
    "dim_businesses",
    business_id=TEXT,
    company_name=TEXT,
    inn=TEXT,
    industry=TEXT,
    segment=TEXT,
    region=TEXT,
    tax_regime=TEXT,
    current_tariff=TEXT,
)
DIM_CLIENTS = _dimension_table(
    "dim_clients",
    client_id=TEXT,
    full_name=TEXT,
    segment=TEXT,
    region=TEXT,
    primary_product=TEXT,
    subscription_plan=TEXT,
)
DIM_SERVICES = _dimension_table(
    "dim_services", service_id=TEXT, service_name=TEXT, service_type=TEXT
)
DIM_FUNNELS = _dimension_table(
    "dim_funnels",
    funnel_id=TEXT,
    funnel_name=TEXT,
    service_id=TEXT,
    target_event=TEXT,
    benchmark_duration_sec=BIGINT,
)

# Tables created during initial setup and read by dashboards.
CORE_TABLES = (
    DAILY_TURNOVER,
    MONTHLY_TURNOVER,
    DAILY_SERVICE_USAGE,
    MONTHLY_SERVICE_USAGE,
    DAILY_FRICTION_STATS,
    BUSINESS_BASELINE,
    CLIENT_SERVICE_BASELINE,
    CLIENT_FRICTION_BASELINE,
    ANOMALY_ALERTS,
    DIM_BUSINESSES,
    DIM_CLIENTS,
    DIM_SERVICES,
    DIM_FUNNELS,
)

# The tables below are created on the first run of the job that populates them.

ALERT_HISTORY = Table(
    "alert_history",
    columns(
        date=DATE,
        entity_type=TEXT,
        entity_id=TEXT,
        metric_name=TEXT,
        metric_value=DOUBLE,
        baseline_mean=DOUBLE,
        baseline_std=DOUBLE,
        deviation_sigma=DOUBLE,
        severity=TEXT,
    ),
    key=("entity_id", "metric_name", "date"),
    dated_by="date",
)
ALERT_CORRECTIONS = Table(
    "alert_corrections",
    columns(
        scored_date=DATE,
        entity_type=TEXT,
        entity_id=TEXT,
        metric_name=TEXT,
        change_kind=TEXT,
        old_severity=TEXT,
        new_severity=TEXT,
        old_sigma=DOUBLE,
        new_sigma=DOUBLE,
    ),
    key=("entity_id", "metric_name", "scored_date"),
    dated_by="scored_date",
)
BUSINESS_HISTORY = Table(
    "dim_businesses_history",
    StructType(
        [
            *columns(
                business_id=TEXT, version=INT, valid_from=TIMESTAMP, valid_to=TIMESTAMP
            ),
            *(
                field
                for field in DIM_BUSINESSES.schema
                if field.name not in ("business_id", "synced_at")
            ),
        ]
    ),
    key=("business_id", "version"),
)
COUNTERPARTY_SKETCHES = Table(
    "daily_counterparty_sketches",
    columns(date=DATE, business_id=TEXT, tx_count=BIGINT, sketch=BinaryType()),
    key=("business_id", "date"),
    dated_by="date",
)
TX_COUNT_MODEL = Table(
    "tx_count_model",
    columns(
        business_id=TEXT,
        level=DOUBLE,
        weekday_factors=ArrayType(DOUBLE),
        flat_mean=DOUBLE,
    ),
    key=("business_id",),
)
DAILY_UX_TICKETS = Table(
    "daily_ux_tickets",
    columns(date=DATE, client_id=TEXT, ux_tickets_count=BIGINT),
    key=("client_id", "date"),
    dated_by="date",
)
FRICTION_BURSTS = Table(
    "friction_bursts",
    columns(
        client_id=TEXT,
        burst_start=TIMESTAMP,
        burst_end=TIMESTAMP,
        event_count=BIGINT,
        rage_click_count=BIGINT,
        ui_error_count=BIGINT,
    ),
    key=("client_id", "burst_end"),
    dated_by="burst_end",
)
FRICTION_RUNS = Table(
    "friction_runs",
    StructType([*FRICTION_BURSTS.schema, *columns(batch_id=BIGINT)]),
    key=("client_id", "burst_end", "batch_id"),
    dated_by="burst_end",
)
ACCEPTED_TRANSACTIONS = Table(
    "accepted_transactions", TRANSACTIONS.schema, dated_by="loaded_at"
)
QUARANTINED_TRANSACTIONS = Table(
    "quarantined_transactions",
    StructType([*TRANSACTIONS.schema, StructField("reason", TEXT)]),
    dated_by="loaded_at",
)
_TRANSACTION_RECORD_SCHEMA = StructType(
    [field for field in TRANSACTIONS.schema if field.name != "loaded_at"]
)
DISTINCT_TRANSACTIONS = Table(
    "distinct_transactions",
    _TRANSACTION_RECORD_SCHEMA,
    key=tuple(_TRANSACTION_RECORD_SCHEMA.names),
    dated_by="operation_time",
)

# Synthetic rows generated for each daily mart on a cold start, tracked until real data or a backfill removes them.
PLACEHOLDER_TABLES = {
    mart.name: replace(mart, name=f"{mart.name}_stand_ins")
    for mart in (DAILY_TURNOVER, DAILY_SERVICE_USAGE, DAILY_FRICTION_STATS)
}

ALL_TABLES = (
    *CORE_TABLES,
    *PLACEHOLDER_TABLES.values(),
    ALERT_HISTORY,
    ALERT_CORRECTIONS,
    BUSINESS_HISTORY,
    COUNTERPARTY_SKETCHES,
    TX_COUNT_MODEL,
    DAILY_UX_TICKETS,
    FRICTION_BURSTS,
    FRICTION_RUNS,
    ACCEPTED_TRANSACTIONS,
    QUARANTINED_TRANSACTIONS,
    DISTINCT_TRANSACTIONS,
)


def get_table(name: str) -> Table:
    """Look up a table definition by name."""
    tables_by_name = {table.name: table for table in ALL_TABLES}
    if name not in tables_by_name:
        raise ValueError(
            f"Unknown table {name!r}; use one of {sorted(tables_by_name)}."
        )
    return tables_by_name[name]
