"""Schema definitions and validation for the raw tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
MONEY = DecimalType(18, 2)
TEXT = StringType()
TIMESTAMP = TimestampType()

_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), INT, BIGINT]


class SchemaError(ValueError):
    """Raised when a declared column is missing or cannot be cast losslessly to its declared type."""


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def check_schema(table_name: str, actual: StructType, expected: StructType) -> None:
    """Raise a single ``SchemaError`` listing every missing or incompatible column. Extra columns are allowed."""
    actual_types = {field.name.lower(): field.dataType for field in actual}
    errors = []
    for field in expected:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(actual_type, field.dataType):
            errors.append(
                f"column {field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"Table {table_name}: {'; '.join(errors)}.")


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Return whether the actual type equals the expected type or can be widened to it losslessly."""
    if actual in _INTEGERS_BY_WIDTH and expected in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(actual) <= _INTEGERS_BY_WIDTH.index(expected)
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= expected.precision - expected.scale
        )
        return integer_digits_fit and actual.scale <= expected.scale
    return actual == expected


def conform_to_schema(df: DataFrame, table_name: str, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Raise ``SchemaError`` if any is missing or incompatible."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    check_schema(table_name, df.schema, schema)
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


@dataclass(frozen=True)
class SourceTable:
    """A raw table definition. The first column is the row ID, or the entity ID for a registry table."""

    name: str
    schema: StructType
    time_column: str | None = None

    @property
    def id_column(self) -> str:
        """The name of the first column."""
        return self.schema.names[0]


def _fact_table(
    name: str, id_column: str, time_column: str, **other_columns: DataType
) -> SourceTable:
    schema = columns(
        **{id_column: BIGINT, time_column: TIMESTAMP},
        **other_columns,
        loaded_at=TIMESTAMP,
    )
    return SourceTable(name, schema, time_column)


def _snapshot_table(name: str, registry: SourceTable) -> SourceTable:
    schema = StructType([*registry.schema, StructField("snapshot_at", TIMESTAMP)])
    return SourceTable(name, schema, "snapshot_at")


TRANSACTIONS = _fact_table(
    "bank_transactions",
    "transaction_id",
    "operation_time",
    business_id=TEXT,
    amount=MONEY,
    direction=TEXT,
    status=TEXT,
    counterparty_id=TEXT,
    is_cash_withdrawal=INT,
    balance_after=MONEY,
)
SERVICE_EVENTS = _fact_table(
    "service_events",
    "event_id",
    "event_time",
    client_id=TEXT,
    service_id=TEXT,
    event_type=TEXT,
    amount=MONEY,
)
UX_EVENTS = _fact_table(
    "ux_events",
    "ux_event_id",
    "event_time",
    client_id=TEXT,
    funnel_id=TEXT,
    event_type=TEXT,
)
SESSIONS = _fact_table(
    "ux_sessions",
    "session_id",
    "start_time",
    client_id=TEXT,
    funnel_id=TEXT,
    is_completed=INT,
    duration_sec=BIGINT,
)
TICKETS = _fact_table(
    "support_tickets", "ticket_id", "created_at", client_id=TEXT, is_ux_related=INT
)

BUSINESSES = SourceTable(
    "business_clients",
    columns(
        business_id=TEXT,
        company_name=TEXT,
        inn=TEXT,
        industry=TEXT,
        segment=TEXT,
        region=TEXT,
        tax_regime=TEXT,
        current_tariff=TEXT,
        is_active=BOOLEAN,
    ),
)
CLIENTS = SourceTable(
    "retail_clients",
    columns(
        client_id=TEXT,
        full_name=TEXT,
        segment=TEXT,
        region=TEXT,
        primary_product=TEXT,
        subscription_plan=TEXT,
        is_active=BOOLEAN,
    ),
)
SERVICES = SourceTable(
    "ecosystem_services",
    columns(service_id=TEXT, service_name=TEXT, service_type=TEXT, is_active=BOOLEAN),
)
FUNNELS = SourceTable(
    "funnel_definitions",
    columns(
        funnel_id=TEXT,
        funnel_name=TEXT,
        service_id=TEXT,
        target_event=TEXT,
        benchmark_duration_sec=BIGINT,
        is_active=BOOLEAN,
    ),
)

BUSINESS_SNAPSHOTS = _snapshot_table("business_snapshots", BUSINESSES)
CLIENT_SNAPSHOTS = _snapshot_table("retail_snapshots", CLIENTS)

FACT_TABLES = (TRANSACTIONS, SERVICE_EVENTS, UX_EVENTS, SESSIONS, TICKETS)
REGISTRY_TABLES = (BUSINESSES, CLIENTS, SERVICES, FUNNELS)
SNAPSHOT_TABLES = (BUSINESS_SNAPSHOTS, CLIENT_SNAPSHOTS)
