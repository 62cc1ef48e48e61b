"""Group, prioritize and explain alerts for analyst triage."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallywatch.functions.numbers import money_sum
from tallywatch.functions.sql import to_columns, literal
from tallywatch.functions.text import or_blank, coalesce_id
from tallywatch.operators.dimensions import enrich_with_entity_attributes
from tallywatch.operators.frames import (
    create_literal_df,
    union_by_name,
    top_n_per_group,
)
from tallywatch.operators.rules import Rule
from tallywatch.operators.scoring import SEVERITY_THRESHOLDS
from tallywatch.operators.series import FRICTION_SERIES, USAGE_SERIES
from tallywatch.operators.turnover import IS_INFLOW, successful_transactions
from tallywatch.periods import DateRange, get_scoring_window

# An alert's severity as a number, starting at 1 for the lowest.
SEVERITY_POINTS = f"array_position({literal(list(SEVERITY_THRESHOLDS))}, severity)"

# Number of salt buckets used to avoid skew when joining a business's counterparties to its alert.
_COUNTERPARTY_SALTS = 64


def build_alert_episodes(alerts: DataFrame, last_scored_day: date) -> DataFrame:
    """Collapse alerts for the same entity and metric on consecutive dates into one row per episode."""
    group_key = ("entity_type", "entity_id", "metric_name")
    # Gaps and islands: the date minus the row number is constant within a run of consecutive dates.
    run_id = f"unix_date(date) - row_number() OVER (PARTITION BY {', '.join(group_key)} ORDER BY date)"
    measures = to_columns(
        "min(date) AS start_date",
        "max(date) AS end_date",
        "count(*) AS alert_days",
        "max(abs(deviation_sigma)) AS peak_sigma",
        f"element_at({literal(list(SEVERITY_THRESHOLDS))}, int(max({SEVERITY_POINTS}))) AS severity",
        f"max(date) = {literal(last_scored_day)} AS is_open",
    )
    return (
        alerts.selectExpr("*", f"{run_id} AS run")
        .groupBy(*group_key, "run")
        .agg(*measures)
        .drop("run")
    )


def build_triage_queue(
    alerts: DataFrame, businesses: DataFrame, clients: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` entities by total severity points for each entity type and region."""
    entity_scores = alerts.groupBy("entity_type", "entity_id").agg(
        *to_columns(
            f"sum({SEVERITY_POINTS}) AS score",
            "count(*) AS alert_count",
            "max(date) AS last_alert_date",
        )
    )
    scores_with_region = enrich_with_entity_attributes(
        entity_scores, businesses, clients
    ).selectExpr(*entity_scores.columns, or_blank("region"))
    priority_order = "score DESC, last_alert_date DESC, entity_id"
    return top_n_per_group(
        scores_with_region, ["entity_type", "region"], priority_order, top_n
    ).selectExpr(
        "entity_type",
        "region",
        "position",
        "entity_id",
        "score",
        "alert_count",
        "last_alert_date",
    )


def sweep_thresholds(
    scores: DataFrame, rules: Sequence[Rule], thresholds: Sequence[float]
) -> DataFrame:
    """Count the alerts and alerted entities each rule would produce at each threshold, including zero counts."""
    if any(
        round(threshold, 1) != threshold or not 0 < threshold < 10
        for threshold in thresholds
    ):
        raise ValueError(
            f"Thresholds must be tenths from 0.1 to 9.9, not {thresholds}."
        )
    rule_key = ("metric_name", "window_days")
    is_monitored_direction = (
        f"abs(IF(deviation_sigma < 0, lower_limit, upper_limit)) < {literal(math.inf)}"
    )
    alert_count_exprs = (
        f"count_if({is_monitored_direction} AND abs(deviation_sigma) >= {literal(threshold)})"
        for threshold in thresholds
    )
    entity_counts = scores.groupBy(*rule_key, "entity_id").agg(
        *to_columns(
            "count(deviation_sigma) AS scored_days",
            f"array({', '.join(alert_count_exprs)}) AS alerts",
        )
    )
    zero_counts = create_literal_df(
        scores.sparkSession,
        [(rule.metric, rule.window_days, 0, [0] * len(thresholds)) for rule in rules],
        "metric_name string, window_days int, scored_days bigint, alerts array<bigint>",
    )
    alerts_by_threshold = f"map_from_arrays(CAST({literal(list(thresholds))} AS array<decimal(2, 1)>), alerts)"
    totals = to_columns(
        "sum(scored_days) AS scored_days",
        "sum(alerts) AS alert_count",
        "count_if(alerts > 0) AS entity_count",
    )
    return (
        union_by_name([entity_counts, zero_counts])
        .selectExpr(
            *rule_key,
            "scored_days",
            f"explode({alerts_by_threshold}) AS (threshold, alerts)",
        )
        .groupBy(*rule_key, "threshold")
        .agg(*totals)
    )


def friction_before_usage_drops(
    alerts: DataFrame, daily_tickets: DataFrame, lookback_days: int
) -> DataFrame:
    """Count a client's friction alerts and UX tickets on each usage alert day and the preceding ``lookback_days``."""
    alert_dates = alerts.selectExpr(
        "date",
        "entity_id AS client_id",
        f"IF(anomaly_type = {literal(USAGE_SERIES.anomaly_type)}, date, NULL) AS usage_date",
        f"IF(anomaly_type = {literal(FRICTION_SERIES.anomaly_type)}, date, NULL) AS friction_date",
    )

    def build_trailing_window(days: int) -> str:
        return f"OVER (PARTITION BY client_id ORDER BY day_number RANGE BETWEEN {days:d} PRECEDING AND CURRENT ROW)"

    return (
        union_by_name([alert_dates, daily_tickets])
        .selectExpr("*", "unix_date(date) AS day_number")
        .selectExpr(
            "client_id",
            "date AS drop_date",
            f"count(usage_date) {build_trailing_window(0)} AS usage_alerts",
            f"count(friction_date) {build_trailing_window(lookback_days)} AS friction_alerts",
            f"max(friction_date) {build_trailing_window(lookback_days)} AS last_friction_date",
            f"coalesce(sum(ux_tickets_count) {build_trailing_window(lookback_days)}, 0) AS ux_tickets_count",
        )
        .filter("usage_alerts > 0")
        .distinct()
    )


def find_top_inflow_contributors(
    alerts: DataFrame, transactions: DataFrame, day: date, window_days: int, top_n: int
) -> DataFrame:
    """For each inflow alert, return the ``top_n`` counterparties that contributed most in the alert's direction.

    A counterparty's contribution is its inflow on ``day`` minus its mean inflow over the baseline days.
    """
    is_alert_day = DateRange(day, day).has_time("operation_time")
    inflow_measures = to_columns(
        f"{money_sum('amount', is_alert_day)} AS day_inflow",
        f"{money_sum('amount', f'NOT {is_alert_day}')} AS baseline_inflow",
    )
    counterparty_inflows = (
        successful_transactions(transactions)
        .filter(
            f"{IS_INFLOW} AND {get_scoring_window(day, window_days).has_time('operation_time')}"
        )
        .groupBy(*to_columns("business_id", coalesce_id("counterparty_id")))
        .agg(*inflow_measures)
        .selectExpr("*", f"pmod(hash(counterparty_id), {_COUNTERPARTY_SALTS}) AS salt")
    )
    explode_salts_expr = f"explode(sequence(0, {_COUNTERPARTY_SALTS - 1})) AS salt"
    salted_alerts = alerts.selectExpr(
        "entity_id AS business_id", "days_count", "deviation_sigma", explode_salts_expr
    )
    # Rank by the contribution times the day count, which is exact, so rounding cannot create or break ties.
    scaled_contribution = "(day_inflow * int(days_count) - baseline_inflow)"
    contributors = counterparty_inflows.join(
        salted_alerts, ["business_id", "salt"]
    ).filter(f"signum({scaled_contribution}) = signum(deviation_sigma)")
    return top_n_per_group(
        contributors,
        ["business_id"],
        f"abs({scaled_contribution}) DESC, counterparty_id",
        top_n,
    ).selectExpr(
        "business_id",
        "position",
        "counterparty_id",
        "day_inflow",
        "baseline_inflow",
        f"double({scaled_contribution}) / days_count AS contribution",
    )
