"""UX friction metrics from UX events, task sessions and support tickets.

Each source row is first mapped to additive counters. Counters from different sources can then be
unioned and summed in one aggregation. This is equivalent to a full outer join, but needs only a
single shuffle and also works on streaming DataFrames.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallywatch.functions.numbers import rounded_ratio
from tallywatch.functions.sql import to_column_map, to_columns, literal
from tallywatch.functions.text import coalesce_id
from tallywatch.operators.clustering import aggregate_clustered
from tallywatch.operators.frames import union_by_name
from tallywatch.periods import DAY
from tallywatch.vocabulary import EXIT_WITHOUT_ACTION, IDLE, RAGE_CLICK, UI_ERROR

CLIENT_DAY_KEY = ["date", "client_id"]
FUNNEL_DAY_KEY = ["date", "client_id", "funnel_id"]

IS_COMPLETED = "is_completed = 1"

EVENT_TYPE_BY_COUNT_COLUMN = {
    f"{event_type}_count": event_type
    for event_type in (RAGE_CLICK, IDLE, UI_ERROR, EXIT_WITHOUT_ACTION)
}
EVENT_COUNTERS = ("friction_event_count", *EVENT_TYPE_BY_COUNT_COLUMN)
SESSION_COUNTERS = (
    "session_count",
    "completed_session_count",
    "timed_sessions",
    "total_duration_sec",
)
TICKET_COUNTERS = ("ux_tickets_count",)


def filter_ux_tickets(tickets: DataFrame) -> DataFrame:
    """Return the tickets that support flagged as UX-related."""
    return tickets.filter("is_ux_related = 1")


def build_event_counters(ux_events: DataFrame) -> DataFrame:
    """Build one row of counters per UX event. Every event counts as friction, regardless of type."""
    return ux_events.selectExpr(
        DAY.of("event_time"),
        "client_id",
        coalesce_id("funnel_id"),
        "1 AS friction_event_count",
        *(
            f"int(event_type = {literal(event_type)}) AS {name}"
            for name, event_type in EVENT_TYPE_BY_COUNT_COLUMN.items()
        ),
    )


def build_session_counters(sessions: DataFrame) -> DataFrame:
    """Build one row of counters per session, attributed to the session's start date."""
    return sessions.selectExpr(
        DAY.of("start_time"),
        "client_id",
        coalesce_id("funnel_id"),
        "1 AS session_count",
        f"int({IS_COMPLETED}) AS completed_session_count",
        "int(duration_sec IS NOT NULL) AS timed_sessions",
        "duration_sec AS total_duration_sec",
    )


def build_ticket_counters(tickets: DataFrame) -> DataFrame:
    """Build one row of counters per UX ticket. Tickets have no funnel id."""
    return filter_ux_tickets(tickets).selectExpr(
        DAY.of("created_at"), "client_id", "1 AS ux_tickets_count"
    )


def sum_counters(
    df: DataFrame, key_columns: Sequence[str], counter_columns: Sequence[str]
) -> DataFrame:
    """Sum each counter by key, replacing null sums with zero."""
    return df.groupBy(*key_columns).agg(
        *to_columns(
            *(f"coalesce(sum({name}), 0) AS {name}" for name in counter_columns)
        )
    )


def with_session_rates(totals_df: DataFrame) -> DataFrame:
    """Derive the mart's success rate and mean duration from the summed session counters."""
    rates = to_column_map(
        funnel_success_rate=rounded_ratio(
            "completed_session_count", "session_count", places=4
        ),
        avg_task_duration_sec=rounded_ratio(
            "total_duration_sec", "timed_sessions", places=2
        ),
    )
    return totals_df.withColumns(rates).drop("timed_sessions", "total_duration_sec")


def daily_ux_events(ux_events: DataFrame) -> DataFrame:
    """Count UX events per day, client and funnel, in total and by tracked event type."""
    return sum_counters(build_event_counters(ux_events), FUNNEL_DAY_KEY, EVENT_COUNTERS)


def daily_sessions(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, completions and mean duration per day, client and funnel."""
    return with_session_rates(
        sum_counters(build_session_counters(sessions), FUNNEL_DAY_KEY, SESSION_COUNTERS)
    )


def daily_ux_tickets(tickets: DataFrame) -> DataFrame:
    """Count UX tickets per day and client."""
    return sum_counters(build_ticket_counters(tickets), CLIENT_DAY_KEY, TICKET_COUNTERS)


def join_ux_sessions(
    ux_events: DataFrame,
    sessions: DataFrame,
    clustered: bool = False,
    enrich: Callable[[DataFrame], DataFrame] = lambda funnel_days: funnel_days,
) -> DataFrame:
    """Combine UX event and session measures for every day, client and funnel present in either source.

    With ``clustered``, rows are partitioned by client, which suits multi-day batches. ``enrich`` is applied
    while Spark still knows the partitioning, so a join on client does not trigger another shuffle.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return enrich(
            with_session_rates(
                sum_counters(df, FUNNEL_DAY_KEY, EVENT_COUNTERS + SESSION_COUNTERS)
            )
        )

    counters_df = union_by_name(
        [build_event_counters(ux_events), build_session_counters(sessions)]
    )
    return (
        aggregate_clustered(counters_df, "client_id", ["funnel_id", "date"], aggregate)
        if clustered
        else aggregate(counters_df)
    )


def attach_tickets(
    funnel_days: DataFrame, daily_tickets_df: DataFrame, clustered: bool = False
) -> DataFrame:
    """Add the client's daily ticket count to the mart rows, repeated for each funnel.

    Tickets without a matching row are dropped, so ticket totals must come from ``daily_ux_tickets``. With
    ``clustered``, client is the only equi-join key, which avoids reshuffling the mart rows. Each row is then
    compared with all of its client's ticket dates.
    """
    derived_columns = to_column_map(
        ux_tickets_count="coalesce(ux_tickets_count, 0)", is_active_day="1"
    )
    if not clustered:
        return funnel_days.join(daily_tickets_df, CLIENT_DAY_KEY, "left").withColumns(
            derived_columns
        )
    tickets = daily_tickets_df.withColumnsRenamed(
        {"date": "ticket_date", "client_id": "ticket_client"}
    )
    join_condition = expr(
        "client_id = ticket_client AND datediff(date, ticket_date) = 0"
    )
    return (
        funnel_days.join(tickets, join_condition, "left")
        .drop("ticket_date", "ticket_client")
        .withColumns(derived_columns)
    )


def daily_friction_stats(
    ux_events: DataFrame,
    sessions: DataFrame,
    tickets: DataFrame,
    clustered: bool = False,
) -> DataFrame:
    """Aggregate friction, task success and tickets per day, client and funnel."""
    daily_tickets_df = daily_ux_tickets(tickets)
    return join_ux_sessions(
        ux_events,
        sessions,
        clustered,
        lambda df: attach_tickets(df, daily_tickets_df, clustered),
    )


def friction_across_funnels(funnel_days: DataFrame) -> DataFrame:
    """Roll up the friction mart to one row per day and client.

    The averages are unweighted, and a funnel without sessions counts as zero.
    """
    measures = to_columns(
        "sum(friction_event_count) AS friction_event_count",
        "avg(funnel_success_rate) AS funnel_success_rate",
        "avg(avg_task_duration_sec) AS avg_task_duration_sec",
    )
    return funnel_days.groupBy(*CLIENT_DAY_KEY).agg(*measures)


def client_daily_friction(funnel_days: DataFrame) -> DataFrame:
    """Return each client's daily friction, success rate and task duration."""
    return friction_across_funnels(funnel_days).selectExpr(
        *CLIENT_DAY_KEY,
        "friction_event_count AS total_friction",
        "funnel_success_rate AS avg_success_rate",
        "avg_task_duration_sec AS avg_duration",
    )


def funnel_daily_health(ux_events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute friction per session and success rate across all clients, for each funnel and day with sessions."""
    return aggregate_friction_across_clients(
        union_by_name(
            [build_event_counters(ux_events), build_session_counters(sessions)]
        )
    )


def aggregate_friction_across_clients(counters_df: DataFrame) -> DataFrame:
    """Compute daily funnel health metrics from friction mart rows or unaggregated counters."""
    totals_df = sum_counters(
        counters_df,
        ["date", "funnel_id"],
        ["friction_event_count", *SESSION_COUNTERS[:2]],
    )
    return totals_df.filter("session_count > 0").selectExpr(
        "date",
        "funnel_id",
        "session_count",
        "try_divide(friction_event_count, session_count) AS friction_per_session",
        "try_divide(completed_session_count, session_count) AS success_rate",
    )


def ux_profile(ux_events: DataFrame) -> DataFrame:
    """Return each client's all-time UX event counts."""
    return sum_counters(
        build_event_counters(ux_events), ["client_id"], EVENT_COUNTERS
    ).selectExpr(
        "client_id",
        "friction_event_count AS friction_count",
        "rage_click_count AS rage_click",
        "idle_count AS idle",
        "ui_error_count AS ui_error",
        "exit_without_action_count AS exit_without",
    )


def session_profile(sessions: DataFrame) -> DataFrame:
    """Return each client's all-time session count, completions and unrounded mean duration."""
    return sum_counters(
        build_session_counters(sessions), ["client_id"], SESSION_COUNTERS
    ).selectExpr(
        "client_id",
        "session_count",
        "completed_session_count AS completed",
        "try_divide(total_duration_sec, timed_sessions) AS avg_duration",
    )


def friction_profile(ux_events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Left join the UX profile to the session profile. Clients with no UX events are excluded."""
    return ux_profile(ux_events).join(session_profile(sessions), "client_id", "left")
