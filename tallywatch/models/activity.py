"""Daily client activity metrics used as input to the client models."""

from pyspark.sql import DataFrame

from tallywatch.functions.numbers import to_cents
from tallywatch.operators import friction, usage
from tallywatch.operators.frames import union_by_name
from tallywatch.periods import DAY

ACTIVITY_METRICS = (
    "service_events",
    "service_sessions",
    "cancellations",
    "cents_spent",
    "friction_event_count",
    *friction.SESSION_COUNTERS,
    *friction.TICKET_COUNTERS,
)


def aggregate_daily_client_activity(
    events: DataFrame, ux_events: DataFrame, sessions: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Return one row of ``ACTIVITY_METRICS`` per client and day with any service event, UX event, session or UX ticket."""
    service_counters = events.selectExpr(
        DAY.of("event_time"),
        "client_id",
        "1 AS service_events",
        f"int({usage.IS_SESSION_START}) AS service_sessions",
        f"int({usage.IS_CANCEL}) AS cancellations",
        f"IF({usage.IS_PURCHASE}, {to_cents('amount')}, NULL) AS cents_spent",
    )
    ux_counters = [
        friction.build_event_counters(ux_events),
        friction.build_session_counters(sessions),
        friction.build_ticket_counters(tickets),
    ]
    return friction.sum_counters(
        union_by_name([service_counters, *ux_counters]),
        friction.CLIENT_DAY_KEY,
        ACTIVITY_METRICS,
    )
