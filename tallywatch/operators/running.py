"""Ranking and interval aggregation for groups that are too large for a single task.

A regular window function sends a whole group to one task. These operators split each group into ordered
chunks, aggregate the chunks independently, and compute cross-chunk running totals from one row per chunk.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywatch.functions.dates import MICROS_PER_SECOND, SECONDS_PER_HOUR
from tallywatch.functions.sql import to_columns, alias_exprs
from tallywatch.operators.frames import union_by_name

# Ranking uses log-scale chunks: values in the same chunk have a relative difference of about 1 / _RANK_RESOLUTION.
_RANK_RESOLUTION = 256

# Number of salt buckets used to spread tied rows across tasks when joining the ranks back.
_TIE_BUCKETS = 1024

# Sort order at equal timestamps: interval start, events, interval end. This makes both bounds inclusive.
_OPENS, _EVENT, _CLOSES = -1, 0, 1


def rank_descending(
    df: DataFrame, group_columns: Sequence[str], value_column: str, rank_column: str
) -> DataFrame:
    """Add ``rank_column``: 1 plus the number of rows in the group with a greater value, so ties share a rank.

    The value and group columns must not contain nulls. ``df`` is evaluated more than once.
    """

    def build_preceding_count_expr(
        partition_columns: Sequence[str], order_column: str
    ) -> str:
        partition_clause = (
            f"PARTITION BY {', '.join(partition_columns)}" if partition_columns else ""
        )
        return f"sum(ties) OVER ({partition_clause} ORDER BY {order_column} DESC ROWS UNBOUNDED PRECEDING) - ties"

    chunk_expr = f"bigint(signum({value_column}) * floor(log1p(abs(double({value_column}))) * {_RANK_RESOLUTION}))"
    chunk_key = [*group_columns, "chunk"]
    salted = df.selectExpr(
        "*", f"pmod(xxhash64({', '.join(df.columns)}), {_TIE_BUCKETS}) AS salt"
    )
    value_counts = salted.groupBy(*group_columns, value_column).agg(
        *to_columns(
            "count(*) AS ties", f"{chunk_expr} AS chunk", "collect_set(salt) AS salts"
        )
    )
    chunk_offsets = (
        value_counts.groupBy(*chunk_key)
        .agg(*to_columns("sum(ties) AS ties"))
        .selectExpr(
            *chunk_key,
            f"{build_preceding_count_expr(group_columns, 'chunk')} AS in_higher_chunks",
        )
    )
    ranks = value_counts.join(chunk_offsets, chunk_key).selectExpr(
        *group_columns,
        value_column,
        "salts",
        f"1 + in_higher_chunks + {build_preceding_count_expr(chunk_key, value_column)} AS {rank_column}",
    )
    salted_ranks = ranks.selectExpr(
        *group_columns, value_column, rank_column, "explode(salts) AS salt"
    )
    return salted.join(salted_ranks, [*group_columns, value_column, "salt"]).selectExpr(
        *df.columns, rank_column
    )


def aggregate_over_intervals(
    intervals: DataFrame,
    events: DataFrame,
    key: str,
    sums: Sequence[str],
    latest: Sequence[str] = (),
    chunk_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """For each interval, aggregate the events with the same key from ``opens`` to ``closes``, inclusive.

    A range join would pair every interval with every event it contains. This uses a sweep line instead,
    subtracting the running total at the interval's start from the one at its end, so the cost stays
    linear regardless of interval length or overlap.

    ``intervals`` must not contain duplicate rows. ``opens``, ``closes`` and the events' ``moment`` are in
    microseconds. The ``latest`` columns must increase monotonically with time. Each takes its value from
    the interval's last event, and is undefined if the interval has no events.
    """
    aggregates = {name: f"sum({name})" for name in sums} | {
        name: f"max({name})" for name in latest
    }
    chunk_micros = chunk_seconds * MICROS_PER_SECOND
    chunk_expr = f"moment DIV {chunk_micros} AS chunk"

    def unpivot_endpoints(df: DataFrame) -> DataFrame:
        endpoints_expr = (
            f"stack(2, opens, {_OPENS}, closes, {_CLOSES}) AS (moment, edge)"
        )
        return df.selectExpr("*", endpoints_expr).selectExpr("*", chunk_expr)

    def compute_endpoint_totals(
        endpoints: DataFrame, event_values: DataFrame, window: str
    ) -> DataFrame:
        running_totals = (
            f"{expr} OVER ({window} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name, expr in aggregates.items()
        )
        return (
            union_by_name([endpoints, event_values])
            .selectExpr(*intervals.columns, "edge", *running_totals)
            .filter(f"edge != {_EVENT}")
        )

    events = events.selectExpr(
        key, "moment", chunk_expr, f"{_EVENT} AS edge", *aggregates
    )
    within_chunk_totals = compute_endpoint_totals(
        unpivot_endpoints(intervals),
        events,
        f"PARTITION BY {key}, chunk ORDER BY moment, edge",
    )
    # Totals from earlier chunks cancel out for an interval within a single chunk, so most intervals skip this pass.
    prior_chunk_totals = compute_endpoint_totals(
        unpivot_endpoints(
            intervals.filter(f"opens DIV {chunk_micros} != closes DIV {chunk_micros}")
        ),
        events.groupBy(key, "chunk", "edge").agg(*to_columns(*alias_exprs(aggregates))),
        f"PARTITION BY {key} ORDER BY chunk, edge = {_EVENT}",
    )
    interval_aggregates = aggregates | {
        name: f"coalesce(sum(edge * {name}), 0)" for name in sums
    }
    return (
        union_by_name([within_chunk_totals, prior_chunk_totals])
        .groupBy(*intervals.columns)
        .agg(*to_columns(*alias_exprs(interval_aggregates)))
    )
