"""Builders for small raw test tables. All names, ids and amounts are synthetic.

Each row is a dict. The builders supply default values for columns that a test does not specify.
"""

import itertools
import uuid
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallywatch.sources import schemas
from tallywatch.vocabulary import INFLOW, RAGE_CLICK, SESSION_START, SUCCESS

# Extraction time and first activity date of the sample datasets.
RUN_TIME = datetime(2026, 4, 2, 12, tzinfo=UTC)
HISTORY_START = date(2025, 12, 1)

_row_ids = itertools.count(1)


def at(value):
    """Convert an ISO string or a date (at noon) to a UTC datetime. Datetimes are returned unchanged."""
    if isinstance(value, str):
        return datetime.fromisoformat(value).replace(tzinfo=UTC)
    return (
        value
        if isinstance(value, datetime)
        else datetime(value.year, value.month, value.day, 12, tzinfo=UTC)
    )


def days_ending_on(end_date, count):
    """Return ``count`` consecutive dates ending on ``end_date``, inclusive."""
    end_date = date.fromisoformat(end_date) if isinstance(end_date, str) else end_date
    return [end_date - timedelta(days=offset) for offset in reversed(range(count))]


def _make_fact_row(table, time, defaults, overrides):
    row = {
        table.id_column: next(_row_ids),
        table.time_column: at(time),
        **defaults,
        **overrides,
    }
    return row | {"loaded_at": at(overrides.get("loaded_at", time))}


def transaction(time, **values):
    defaults = {
        "business_id": "b1",
        "amount": 10,
        "direction": INFLOW,
        "status": SUCCESS,
        "counterparty_id": "p1",
    }
    return _make_fact_row(
        schemas.TRANSACTIONS,
        time,
        defaults | {"is_cash_withdrawal": 0, "balance_after": 100},
        values,
    )


def service_event(time, **values):
    defaults = {"client_id": "c1", "service_id": "s1", "event_type": SESSION_START}
    return _make_fact_row(schemas.SERVICE_EVENTS, time, defaults, values)


def ux_event(time, **values):
    return _make_fact_row(
        schemas.UX_EVENTS,
        time,
        {"client_id": "c1", "funnel_id": "f1", "event_type": RAGE_CLICK},
        values,
    )


def session(time, **values):
    defaults = {
        "client_id": "c1",
        "funnel_id": "f1",
        "is_completed": 1,
        "duration_sec": 60,
    }
    return _make_fact_row(schemas.SESSIONS, time, defaults, values)


def ticket(time, **values):
    return _make_fact_row(
        schemas.TICKETS, time, {"client_id": "c1", "is_ux_related": 1}, values
    )


def business(business_id, **values):
    return {
        "business_id": business_id,
        "company_name": f"Firm {business_id}",
        "is_active": True,
        **values,
    }


def client(client_id, **values):
    return {
        "client_id": client_id,
        "full_name": f"Person {client_id}",
        "is_active": True,
        **values,
    }


def make_alert(scored_day, **values):
    key_fields = {
        "alert_id": f"a{next(_row_ids)}",
        "entity_type": "business",
        "entity_id": "b1",
        "metric_name": "tx_count",
    }
    detection_fields = {
        "detected_at": at(scored_day) + timedelta(days=1),
        "anomaly_type": "turnover_anomaly",
        "details": "",
    }
    return (
        key_fields
        | detection_fields
        | {"deviation_sigma": 2.0, "severity": "low", "is_resolved": 0}
        | values
    )


def make_arrow_table(table, rows):
    """Build an Arrow table with the schema of ``table``. Missing columns are null."""
    money_columns = [
        field.name for field in table.schema if field.dataType == schemas.MONEY
    ]
    decimal_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in money_columns
            if row.get(name) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(decimal_rows, schema=to_arrow_schema(table.schema))


def make_df(spark, table, rows):
    """Build a DataFrame with the schema of a raw or stored table."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_source_files(folder, **rows_by_table):
    """Append one Parquet file to each given table in a source folder. Other tables are created empty if missing."""
    for table in (
        schemas.FACT_TABLES + schemas.REGISTRY_TABLES + schemas.SNAPSHOT_TABLES
    ):
        table_dir = Path(folder) / f"{table.name}.parquet"
        if table.name in rows_by_table or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(table, rows_by_table.pop(table.name, [])),
                table_dir / f"{uuid.uuid4()}.parquet",
            )
    assert not rows_by_table, f"Unknown tables: {list(rows_by_table)}"
    return str(folder)
