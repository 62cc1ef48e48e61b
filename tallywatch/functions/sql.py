"""Helpers for building SQL expression strings and using them with the DataFrame API."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

type Value = str | bool | int | float | date | datetime | list | tuple | None


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for ``groupBy`` and ``agg``."""
    return [expr(expression) for expression in expressions]


def to_column_map(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to a column mapping for ``withColumns``."""
    return {name: expr(expression) for name, expression in expressions.items()}


def alias_exprs(
    expressions: Mapping[str, str], names: Iterable[str] | None = None
) -> list[str]:
    """Return ``<expression> AS <name>`` for the given names, or for all expressions by default."""
    return [
        f"{expressions[name]} AS {name}"
        for name in (expressions if names is None else names)
    ]


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so the value is evaluated only once.

    Spark does not apply common subexpression elimination inside higher-order array functions.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def literal(value: Value) -> str:
    """Convert a Python value to a SQL literal of the matching type. Strings are safely escaped."""
    match value:
        case None:
            return "NULL"
        case str():
            # Escape dollar signs to prevent Spark's variable substitution.
            return (
                "'"
                + value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("$", "\\u0024")
                + "'"
            )
        case bool() | int():
            return str(value)
        case float():
            return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
        case datetime():
            return f"TIMESTAMP'{as_utc(value).isoformat()}'"
        case date():
            return f"DATE'{value.isoformat()}'"
        case list() | tuple():
            return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"There is no SQL literal for {value!r}.")
