"""Build, summarize, resolve and reconcile the alert records that analysts read."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tallywatch.functions.dates import SECONDS_PER_DAY, utc_date
from tallywatch.functions.numbers import round_half_up
from tallywatch.functions.sql import to_column_map, to_columns, literal
from tallywatch.functions.text import render_template, stable_uuid
from tallywatch.operators.rules import MESSAGE_FIELDS, Rule
from tallywatch.operators.scoring import filter_breaches

ALERT_NUMERIC_COLUMNS = (
    "metric_value",
    "baseline_mean",
    "baseline_std",
    "deviation_sigma",
)
ALERT_DECIMALS = 4

# An alert always refers to the day before it was detected.
SCORED_DATE = f"date_sub({utc_date('detected_at')}, 1)"

_ENTITY_METRIC_KEY = ("entity_type", "entity_id", "metric_name")


def build_alerts(
    scores: DataFrame, rules: Sequence[Rule], detected_at: datetime
) -> DataFrame:
    """Build an alert for each score that breaches its rule.

    The id is derived only from the anomaly type, entity, metric and date. Every cycle of a day therefore gives
    an anomaly the same id, so the alert log can deduplicate it. Messages are rendered from unrounded values.
    """
    return _build_alert_records(scores, rules, literal(detected_at))


def build_backdated_alerts(
    scores: DataFrame, rules: Sequence[Rule], run_time: datetime
) -> DataFrame:
    """Like ``build_alerts``, for many days. ``detected_at`` is the day after each score, at the run's time of day."""
    time_of_day = f"pmod(unix_seconds({literal(run_time)}), {SECONDS_PER_DAY})"
    return _build_alert_records(
        scores,
        rules,
        f"timestamp_seconds((unix_date(date) + 1L) * {SECONDS_PER_DAY} + {time_of_day})",
    )


def _build_alert_records(
    scores: DataFrame, rules: Sequence[Rule], detected_at_expr: str
) -> DataFrame:
    message_cases = (
        f"WHEN {literal(rule.metric)} THEN {render_template(rule.message, MESSAGE_FIELDS)}"
        for rule in rules
    )
    return filter_breaches(scores).selectExpr(
        f"{stable_uuid('anomaly_type', 'entity_id', 'metric_name', 'date')} AS alert_id",
        f"{detected_at_expr} AS detected_at",
        "anomaly_type",
        "entity_type",
        "entity_id",
        "metric_name",
        *(
            f"{round_half_up(name, ALERT_DECIMALS)} AS {name}"
            for name in ALERT_NUMERIC_COLUMNS
        ),
        "severity",
        f"CASE metric_name {' '.join(message_cases)} END AS details",
        "0 AS is_resolved",
    )


def summarize_alerts(alerts: DataFrame) -> DataFrame:
    """Count alerts by anomaly type and, separately, by severity."""
    unpivoted = alerts.unpivot([], ["anomaly_type", "severity"], "breakdown", "label")
    return unpivoted.groupBy("breakdown", "label").agg(
        *to_columns("count(*) AS alert_count")
    )


def get_alert_states(logged_alerts: DataFrame) -> DataFrame:
    """Return the key columns, scored date, severity and resolution status of each logged alert."""
    return logged_alerts.selectExpr(
        "alert_id",
        f"{SCORED_DATE} AS scored_date",
        "detected_at",
        *_ENTITY_METRIC_KEY,
        "deviation_sigma",
        "severity",
        "is_resolved",
    )


def resolve_ended_alerts(logged_alerts: DataFrame, last_scored_day: date) -> DataFrame:
    """Return the open alerts whose episode ended before the last scored day, marked as resolved.

    An episode is a sequence of alerts for one entity and metric on consecutive dates, including alerts that
    are already resolved. No alert may have a scored date after ``last_scored_day``.
    """
    later_alert_days = f"dense_rank() OVER (PARTITION BY {', '.join(_ENTITY_METRIC_KEY)} ORDER BY {SCORED_DATE} DESC) - 1"
    has_ended = (
        f"{later_alert_days} < datediff({literal(last_scored_day)}, {SCORED_DATE})"
    )
    ended_alerts = logged_alerts.selectExpr("*", f"{has_ended} AS has_ended").filter(
        "has_ended AND is_resolved = 0"
    )
    return ended_alerts.drop("has_ended").withColumns(to_column_map(is_resolved="1"))


def reconcile_alerts(
    logged_alerts: DataFrame, expected_breaches: DataFrame
) -> DataFrame:
    """Return the differences between logged alerts and the expected breaches for the same days.

    ``change_kind`` is ``missed`` if an alert is only expected, ``unfounded`` if it is only logged, and ``regraded``
    if its severity has changed. A deviation that changes within the same severity is not reported.
    """
    old = logged_alerts.selectExpr(
        f"{SCORED_DATE} AS scored_date",
        *_ENTITY_METRIC_KEY,
        "severity AS old_severity",
        "deviation_sigma AS old_sigma",
    )
    new_sigma = f"{round_half_up('deviation_sigma', ALERT_DECIMALS)} AS new_sigma"
    new = expected_breaches.selectExpr(
        "date AS scored_date",
        *_ENTITY_METRIC_KEY,
        "severity AS new_severity",
        new_sigma,
    )
    change_kind = """CASE WHEN old_severity IS NULL THEN 'missed'
                   WHEN new_severity IS NULL THEN 'unfounded'
                   ELSE 'regraded' END AS change_kind"""
    changed = old.join(new, ["scored_date", *_ENTITY_METRIC_KEY], "full").filter(
        "NOT old_severity <=> new_severity"
    )
    return changed.selectExpr(
        "scored_date",
        *_ENTITY_METRIC_KEY,
        change_kind,
        "old_severity",
        "new_severity",
        "old_sigma",
        "new_sigma",
    )
