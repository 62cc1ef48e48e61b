"""Attribute UX events, which have no session or ticket id, to sessions and tickets by client and time."""

from pyspark.sql import DataFrame

from tallywatch.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY
from tallywatch.functions.sql import to_columns
from tallywatch.functions.text import coalesce_id
from tallywatch.operators.friction import IS_COMPLETED, filter_ux_tickets
from tallywatch.operators.running import aggregate_over_intervals

MAX_FRICTION_LEVEL = 5

# Longer than the whole timestamp range, but small enough not to overflow when converted to microseconds.
_UNBOUNDED_SECONDS = 10**12


def aggregate_by_client_timestamp(ux_events: DataFrame, *agg_exprs: str) -> DataFrame:
    """Aggregate events by client and timestamp, so that duplicates cannot skew a task."""
    return ux_events.groupBy(
        *to_columns("client_id", "unix_micros(event_time) AS moment")
    ).agg(*to_columns(*agg_exprs))


def session_friction_attribution(
    sessions: DataFrame, ux_events: DataFrame
) -> DataFrame:
    """Compute completion by funnel and friction level, the number of the client's UX events during a session.

    A session without a valid duration has no friction. An event in overlapping sessions counts towards each.
    """
    # A duration of -1 ends the interval before it starts, so it matches no events.
    duration_micros = f"IF(duration_sec >= 0, least(duration_sec, {_UNBOUNDED_SECONDS}) * {MICROS_PER_SECOND}, -1)"
    bounds = (
        "unix_micros(start_time) AS opens",
        f"unix_micros(start_time) + {duration_micros} AS closes",
    )
    intervals = sessions.groupBy(
        *to_columns("client_id", coalesce_id("funnel_id"), *bounds)
    ).agg(*to_columns("count(*) AS sessions", f"count_if({IS_COMPLETED}) AS completed"))
    events = aggregate_by_client_timestamp(ux_events, "count(*) AS friction")
    aggs = to_columns(
        "sum(sessions) AS session_count",
        "sum(completed) AS completed_sessions",
        "sum(friction * sessions) AS friction_events",
        "sum(completed) / sum(sessions) AS success_rate",
    )
    return (
        aggregate_over_intervals(intervals, events, "client_id", ["friction"])
        .groupBy(
            *to_columns(
                "funnel_id",
                f"int(least(friction, {MAX_FRICTION_LEVEL})) AS friction_level",
            )
        )
        .agg(*aggs)
    )


def ticket_preceding_friction(tickets: DataFrame, ux_events: DataFrame) -> DataFrame:
    """Return each UX ticket with the count and the latest of the client's UX events in the preceding 24 hours.

    Ties on event time are broken by the greatest event id, then the greatest funnel id.
    """
    ticket_columns = ("ticket_id", "client_id", "created_at")
    interval_end = "unix_micros(created_at)"
    lookback_intervals = (
        filter_ux_tickets(tickets)
        .selectExpr(*ticket_columns)
        .distinct()
        .selectExpr(
            "*",
            f"{interval_end} - {SECONDS_PER_DAY * MICROS_PER_SECOND} AS opens",
            f"{interval_end} AS closes",
        )
    )
    latest_event = f"max(struct(event_time, ux_event_id, {coalesce_id('funnel_id')}))"
    events = aggregate_by_client_timestamp(
        ux_events, "count(*) AS events_24h", f"{latest_event} AS event"
    )
    return aggregate_over_intervals(
        lookback_intervals, events, "client_id", ["events_24h"], latest=["event"]
    ).selectExpr(
        *ticket_columns,
        "events_24h",
        *(
            f"IF(events_24h > 0, event.{name}, NULL) AS {name}"
            for name in ("ux_event_id", "event_time", "funnel_id")
        ),
    )
