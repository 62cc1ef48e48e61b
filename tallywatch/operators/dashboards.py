"""Dashboard reports that enrich the bank's activity data with names from the registries.

Facts are always aggregated before they are joined to a registry, so hot keys cannot skew the joins.
"""

from pyspark.sql import DataFrame

from tallywatch.functions.dates import utc_date, week_start
from tallywatch.functions.numbers import money_sum
from tallywatch.functions.sql import to_columns, literal, alias_exprs
from tallywatch.functions.text import or_blank, coalesce_id
from tallywatch.operators import friction, turnover, usage
from tallywatch.operators.frames import union_by_name
from tallywatch.operators.running import rank_descending
from tallywatch.periods import MONTH, DateRange
from tallywatch.scratch import materialize

# Placeholder for the rolled-up industry or region in subtotal rows.
ALL_VALUES = "*"


def turnover_by_industry_region(
    transactions: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Aggregate monthly turnover by industry and region, with industry subtotals and an overall total."""
    sum_columns = ("inflow_sum", "outflow_sum", "cash_withdrawal_sum")
    measures = {"business_count": "count(*)", "tx_count": "sum(tx_count)"} | {
        name: money_sum(name) for name in sum_columns
    }
    grouping_sets = [["month", "industry", "region"], ["month", "industry"], ["month"]]
    return (
        turnover.aggregate_turnover(MONTH, transactions, "tx_count", *sum_columns)
        .join(businesses, "business_id", "left")
        .selectExpr(
            "month", or_blank("industry"), or_blank("region"), "tx_count", *sum_columns
        )
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(*to_columns(*alias_exprs(measures)))
        .selectExpr(
            "month",
            "CASE WHEN industry IS NULL THEN 'total' WHEN region IS NULL THEN 'industry' ELSE 'region' END AS grain",
            f"coalesce(industry, {literal(ALL_VALUES)}) AS industry",
            f"coalesce(region, {literal(ALL_VALUES)}) AS region",
            *measures,
        )
    )


def monthly_turnover_growth(
    transactions: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Compute each business's monthly inflow, growth over the previous calendar month and industry rank."""
    window_spec = "PARTITION BY business_id ORDER BY year(month) * 12 + month(month)"
    previous_inflow = f"max(inflow_sum) OVER ({window_spec} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    monthly_df = (
        turnover.aggregate_turnover(MONTH, transactions, "inflow_sum")
        .selectExpr("*", f"{previous_inflow} AS previous_inflow")
        .join(businesses, "business_id", "left")
        .selectExpr(
            "month",
            "business_id",
            "company_name",
            or_blank("industry"),
            "inflow_sum",
            "previous_inflow",
            "IF(previous_inflow > 0, double(inflow_sum - previous_inflow) / previous_inflow, NULL) AS growth",
        )
    )
    # Ranking reads its input several times, so materialize it to scan the transactions only once.
    return rank_descending(
        materialize(monthly_df, "months").rows,
        ["month", "industry"],
        "inflow_sum",
        "industry_rank",
    )


def service_usage_by_segment(
    events: DataFrame, clients: DataFrame, services: DataFrame
) -> DataFrame:
    """Aggregate monthly active clients, purchases and cancellations by service and client segment."""
    count_columns = ("session_count", "tx_count", "cancel_count")
    measures = {
        "active_clients": "count(*)",
        "client_days": "sum(active_days)",
        **{name: f"sum({name})" for name in count_columns},
        "tx_sum": money_sum("purchase_total"),
    }
    return (
        usage.aggregate_usage(
            MONTH, events, "active_days", "purchase_total", *count_columns
        )
        .join(clients, "client_id", "left")
        .groupBy(*to_columns("month", "service_id", or_blank("segment")))
        .agg(*to_columns(*alias_exprs(measures)))
        .join(services, "service_id", "left")
        .selectExpr("month", "service_id", "segment", "service_name", *measures)
    )


def funnel_benchmark_report(
    sessions: DataFrame, ux_events: DataFrame, funnels: DataFrame, services: DataFrame
) -> DataFrame:
    """Report each funnel's monthly success rate, duration and friction alongside its benchmark."""
    measures = to_columns(
        "sum(sessions) AS session_count",
        "sum(completed) / sum(sessions) AS success_rate",
        "sum(duration_sec * sessions) / sum(IF(duration_sec IS NULL, NULL, sessions)) AS avg_duration_sec",
        "sum(IF(duration_sec > benchmark_duration_sec, sessions, 0)) AS slow_sessions",
    )
    session_stats_df = (
        sessions.groupBy(
            *to_columns(
                MONTH.of("start_time"), coalesce_id("funnel_id"), "duration_sec"
            )
        )
        .agg(
            *to_columns(
                "count(*) AS sessions",
                f"count_if({friction.IS_COMPLETED}) AS completed",
            )
        )
        .join(funnels, "funnel_id", "left")
        .groupBy("month", "funnel_id")
        .agg(*measures)
    )
    event_counts_df = ux_events.groupBy(
        *to_columns(MONTH.of("event_time"), coalesce_id("funnel_id"))
    ).agg(*to_columns("count(*) AS events"))
    return (
        session_stats_df.join(event_counts_df, ["month", "funnel_id"], "left")
        .join(funnels, "funnel_id", "left")
        .join(services, "service_id", "left")
        .selectExpr(
            "month",
            "funnel_id",
            "funnel_name",
            "service_name",
            "bigint(benchmark_duration_sec) AS benchmark_duration_sec",
            "session_count",
            "success_rate",
            "avg_duration_sec",
            "IF(benchmark_duration_sec > 0, slow_sessions, NULL) AS slow_sessions",
            "coalesce(events, 0) AS friction_event_count",
        )
    )


def client_overview(
    clients: DataFrame,
    events: DataFrame,
    ux_events: DataFrame,
    sessions: DataFrame,
    tickets: DataFrame,
    date_range: DateRange,
) -> DataFrame:
    """Summarize usage, friction and tickets in the date range for every registered client, even if inactive."""
    # The collected set is bounded by the number of days in the range, regardless of event volume.
    service_aggs = to_columns(
        f"collect_set({utc_date('event_time')}) AS days",
        *alias_exprs(usage.MEASURES, ["event_count", "purchase_total"]),
    )
    client_aggs = to_columns(
        "bigint(size(array_distinct(flatten(collect_list(days))))) AS active_days",
        "count(*) AS services_used",
        f"{money_sum('purchase_total')} AS tx_sum",
        "min(struct(-event_count, service_id)).service_id AS top_service_id",
    )
    usage_df = (
        events.filter(date_range.has_time("event_time"))
        .groupBy("client_id", "service_id")
        .agg(*service_aggs)
        .groupBy("client_id")
        .agg(*client_aggs)
    )
    counters_df = union_by_name(
        [
            friction.build_event_counters(
                ux_events.filter(date_range.has_time("event_time"))
            ),
            friction.build_session_counters(
                sessions.filter(date_range.has_time("start_time"))
            ),
            friction.build_ticket_counters(
                tickets.filter(date_range.has_time("created_at"))
            ),
        ]
    )
    counter_aliases = {
        "friction_event_count": "friction_event_count",
        "session_count": "task_sessions",
        "completed_session_count": "completed_sessions",
        "ux_tickets_count": "ux_tickets_count",
    }
    return (
        clients.join(usage_df, "client_id", "left")
        .join(
            friction.sum_counters(counters_df, ["client_id"], list(counter_aliases)),
            "client_id",
            "left",
        )
        .selectExpr(
            "client_id",
            "full_name",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("active_days", "services_used", "tx_sum")
            ),
            "top_service_id",
            *(
                f"coalesce({counter}, 0) AS {alias}"
                for counter, alias in counter_aliases.items()
            ),
        )
    )


def service_retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention per service, with clients grouped into cohorts by their week of first use."""
    # Every cohort member is active in the first week, so the maximum equals the cohort size.
    cohort_size = "max(active_clients) OVER (PARTITION BY service_id, cohort_week)"
    return (
        events.selectExpr(
            "service_id", "client_id", f"{week_start(utc_date('event_time'))} AS week"
        )
        .distinct()
        .selectExpr(
            "*", "min(week) OVER (PARTITION BY service_id, client_id) AS cohort_week"
        )
        .groupBy(
            *to_columns(
                "service_id",
                "cohort_week",
                "int(datediff(`week`, cohort_week) DIV 7) AS weeks_since",
            )
        )
        .agg(*to_columns("count(*) AS active_clients"))
        .selectExpr("*", f"{cohort_size} AS cohort_size")
        .selectExpr("*", "active_clients / cohort_size AS retention")
    )
