"""Aggregations of retail clients' usage of the bank's ecosystem services."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallywatch.functions.dates import day_mask, days_in_mask, month_start, utc_date
from tallywatch.functions.numbers import money_sum
from tallywatch.functions.sql import to_columns, literal, alias_exprs
from tallywatch.operators.clustering import (
    aggregate_clustered,
    aggregate_with_packed_ids,
)
from tallywatch.operators.days_and_months import (
    PERIOD_KEY,
    build_period_measures,
    explode_periods,
)
from tallywatch.periods import DAY, MONTH, Period
from tallywatch.vocabulary import CANCEL, PURCHASE, SESSION_START

IS_SESSION_START = f"event_type = {literal(SESSION_START)}"
IS_PURCHASE = f"event_type = {literal(PURCHASE)}"
IS_CANCEL = f"event_type = {literal(CANCEL)}"

# Aggregate expressions shared by the daily, monthly, all-time and streaming tables.
MEASURES = {
    "session_count": f"count_if({IS_SESSION_START})",
    "event_count": "count(*)",
    "purchase_total": money_sum("amount", IS_PURCHASE),
    "tx_sum": f"double({money_sum('amount', IS_PURCHASE)})",
    "tx_count": f"count_if({IS_PURCHASE})",
    "cancel_count": f"count_if({IS_CANCEL})",
    "active_days": days_in_mask(day_mask(utc_date("event_time"))),
    # Each mart row covers a single service. See client_daily_usage for the count across services.
    "unique_services_used": "1L",
}
DAILY_MEASURES = ("session_count", "event_count", "tx_sum", "tx_count", "cancel_count")
MONTHLY_MEASURES = ("active_days", "session_count", "tx_sum", "unique_services_used")


def aggregate_usage(
    period: Period, events: DataFrame, *measures: str, clustered: bool = False
) -> DataFrame:
    """Aggregate events into the given measures by period, client and service.

    With ``clustered``, each client's periods are colocated in one partition, which suits batches spanning many days.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(period.column, "client_id", "service_id").agg(
            *to_columns(*alias_exprs(MEASURES, measures))
        )

    dated_events = events.withColumn(period.column, expr(period.of("event_time")))
    if not clustered:
        return aggregate(dated_events)
    return aggregate_clustered(
        dated_events,
        "client_id",
        ["service_id", "event_type", period.column],
        aggregate,
    )


def daily_service_usage(events: DataFrame, clustered: bool = False) -> DataFrame:
    """Aggregate sessions, events, purchases and cancellations by day, client and service."""
    return aggregate_usage(DAY, events, *DAILY_MEASURES, clustered=clustered)


def monthly_service_usage(events: DataFrame) -> DataFrame:
    """Aggregate active days, sessions and spending by month, client and service."""
    return aggregate_with_packed_ids(
        events,
        "client_id",
        lambda packed_df: aggregate_usage(MONTH, packed_df, *MONTHLY_MEASURES),
    )


def daily_and_monthly_service_usage(events: DataFrame) -> DataFrame:
    """Compute the rows of both ``daily_service_usage`` and ``monthly_service_usage`` with a single shuffle."""
    # Derive active days from the date so that event timestamps do not need to be shuffled.
    date_based_measures = {
        **MEASURES,
        "active_days": days_in_mask(day_mask("active_date")),
    }
    measures = to_columns(
        *alias_exprs(
            build_period_measures(date_based_measures, DAILY_MEASURES, MONTHLY_MEASURES)
        )
    )

    def aggregate(df: DataFrame) -> DataFrame:
        df = explode_periods(
            df.selectExpr("*", "date AS active_date", f"{month_start('date')} AS month")
        )
        return df.groupBy(*PERIOD_KEY, "client_id", "service_id").agg(*measures)

    dated_events = events.selectExpr(
        DAY.of("event_time"), "amount", "client_id", "service_id", "event_type"
    )
    return aggregate_clustered(
        dated_events, "client_id", ["service_id", "event_type", "date"], aggregate
    )


def usage_across_services(daily_usage: DataFrame) -> DataFrame:
    """Roll up the daily usage mart to one row per day and client."""
    measures = to_columns(
        "sum(session_count) AS session_count",
        "count(*) AS unique_services_used",
        "sum(event_count) AS event_count",
        # Sum in whole cents so that the result is exact regardless of summation order.
        "sum(rint(tx_sum * 100)) / 100 AS tx_sum",
        "sum(cancel_count) AS cancel_count",
    )
    return daily_usage.groupBy("date", "client_id").agg(*measures)


def client_daily_usage(daily_usage: DataFrame) -> DataFrame:
    """Count each client's daily sessions and distinct services, including services used without a session."""
    return usage_across_services(daily_usage).selectExpr(
        "date",
        "client_id",
        "session_count AS total_sessions",
        "unique_services_used AS unique_services",
    )


def usage_profile(events: DataFrame) -> DataFrame:
    """Aggregate all-time activity by client and service."""
    measures = alias_exprs(
        MEASURES, ["session_count", "event_count", "tx_count", "cancel_count"]
    )
    return events.groupBy("client_id", "service_id").agg(*to_columns(*measures))
