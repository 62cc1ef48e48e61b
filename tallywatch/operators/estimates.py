"""Approximate distinct counts and quantiles from bounded-size sketches, for groups too large to aggregate exactly."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, GroupedData

from tallywatch.functions.dates import month_start, utc_date, week_start
from tallywatch.functions.sql import to_columns, literal
from tallywatch.functions.text import coalesce_id
from tallywatch.operators.turnover import IS_INFLOW, IS_OUTFLOW, successful_transactions
from tallywatch.periods import DAY, DateRange

# Each HyperLogLog (HLL) sketch has at most 2**14 one-byte registers and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 1_000

_DISTINCT_ESTIMATE_EXPR = "hll_sketch_estimate(hll_union_agg(sketch))"


def _hll_sketch_expr(id_column: str) -> str:
    # HLL sketches ignore empty strings, so add a prefix to count empty ids too.
    return f"hll_sketch_agg(concat('#', {id_column}), {HLL_LG_CONFIG_K}) AS sketch"


def build_daily_counterparty_sketches(transactions: DataFrame) -> DataFrame:
    """Count successful transactions and build an HLL sketch of their counterparties per day and business."""
    grouped = successful_transactions(transactions).groupBy(
        *to_columns(DAY.of("operation_time"), "business_id")
    )
    return grouped.agg(
        *to_columns("count(*) AS tx_count", _hll_sketch_expr("counterparty_id"))
    )


def estimate_monthly_counterparties(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counterparties per month and business by merging the daily sketches."""
    grouped = sketches.groupBy(
        *to_columns(f"{month_start('date')} AS month", "business_id")
    )
    return grouped.agg(
        *to_columns(
            "sum(tx_count) AS tx_count",
            f"{_DISTINCT_ESTIMATE_EXPR} AS unique_counterparties",
        )
    )


def estimate_rolling_active_clients(
    events: DataFrame, date_range: DateRange, window_days: int
) -> DataFrame:
    """Count events and estimate distinct clients per service over the rolling window ending on each date."""
    return (
        events.filter(date_range.with_history(window_days - 1).has_time("event_time"))
        .groupBy(*to_columns(f"{utc_date('event_time')} AS event_date", "service_id"))
        .agg(*to_columns("count(*) AS event_count", _hll_sketch_expr("client_id")))
        .selectExpr(
            "*",
            f"explode(sequence(event_date, date_add(event_date, {window_days - 1}))) AS date",
        )
        .filter(date_range.has_date())
        .groupBy("date", "service_id")
        .agg(
            *to_columns(
                "sum(event_count) AS event_count",
                f"{_DISTINCT_ESTIMATE_EXPR} AS active_clients",
            )
        )
    )


def estimate_amount_quartiles(transactions: DataFrame) -> DataFrame:
    """Estimate the quartiles of each business's incoming and outgoing amounts."""
    payments_df = successful_transactions(transactions).filter(
        f"({IS_INFLOW} OR {IS_OUTFLOW}) AND amount IS NOT NULL"
    )
    grouped = payments_df.groupBy("business_id", "direction")
    return _estimate_quantiles(
        grouped, "amount", "amount_count", {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    )


def estimate_funnel_duration_percentiles(sessions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p95 task durations per week and funnel, excluding negative durations."""
    week_expr = f"{week_start(utc_date('start_time'))} AS week"
    grouped = sessions.filter("duration_sec >= 0").groupBy(
        *to_columns(week_expr, coalesce_id("funnel_id"))
    )
    return _estimate_quantiles(
        grouped, "duration_sec", "session_count", {"p50": 0.5, "p90": 0.9, "p95": 0.95}
    )


def _estimate_quantiles(
    grouped: GroupedData,
    value_column: str,
    count_alias: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    percentile_expr = f"percentile_approx({value_column}, {literal(list(quantiles.values()))}, {QUANTILE_ACCURACY})"
    return (
        grouped.agg(
            *to_columns(f"count(*) AS {count_alias}", f"{percentile_expr} AS estimates")
        )
        .selectExpr(
            "*",
            *(f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)),
        )
        .drop("estimates")
    )
