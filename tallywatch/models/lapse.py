"""Churn prediction: identify active clients who are about to stop using the services.

Features cover the four weeks before a cutoff date, and a client is labelled as lapsed if they have no
service events in the two weeks starting on it. The model is trained on earlier cutoffs whose labels were known
by the scoring cutoff, so no future data leaks into a score.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tallywatch.defaults import MIN_HISTORY_DAYS
from tallywatch.functions.sql import to_columns, literal
from tallywatch.models.classifier import fit_classifier, with_probability
from tallywatch.periods import DateRange
from tallywatch.scratch import materialize

LOOKBACK_DAYS = 28
HORIZON_DAYS = 14
TRAINING_CUTOFFS = 5

# Negative log-probability of the current inactivity streak, given the client's activity rate before it.
_INACTIVITY_SURPRISAL_EXPR = (
    f"-silent_days * log(1 - active_days / ({LOOKBACK_DAYS + 1} - silent_days))"
)

FEATURES = {
    "active days": "log(active_days)",
    "active days in the last week": "log1p(active_in_week)",
    "active days in the last fortnight": "log1p(active_in_fortnight)",
    "days of silence": "log1p(silent_days)",
    "surprise of the silence": f"log1p({_INACTIVITY_SURPRISAL_EXPR})",
    "events per active day": "log(service_events / active_days)",
    "friction per session": "log1p(friction_event_count / (session_count + 1))",
    "share of failed sessions": "(session_count - completed_session_count) / (session_count + 1)",
    "UX tickets": "log1p(ux_tickets_count)",
}
_SUM_COLUMNS = (
    "service_events",
    "friction_event_count",
    "session_count",
    "completed_session_count",
    "ux_tickets_count",
)


def get_required_date_range(
    cutoff: date, training_cutoffs: int = TRAINING_CUTOFFS
) -> DateRange:
    """Return the date range needed for training, scoring and labelling at a cutoff."""
    earliest_cutoff = min(_get_cutoff_dates(cutoff, training_cutoffs))
    return DateRange(
        earliest_cutoff, DateRange.starting(cutoff, HORIZON_DAYS).last
    ).with_history(LOOKBACK_DAYS)


def train_and_score_lapse(
    daily_activity: DataFrame,
    cutoff: date,
    model_path: str,
    training_cutoffs: int = TRAINING_CUTOFFS,
) -> DataFrame:
    """Fit and save the model, then return the score and actual label of each client active before the cutoff."""
    examples = materialize(
        _build_examples(daily_activity, _get_cutoff_dates(cutoff, training_cutoffs)),
        "lapse-examples",
    ).rows
    fit_classifier(
        examples.filter(f"cutoff < {literal(cutoff)}"), FEATURES, "lapsed", model_path
    )
    scoring_df = examples.filter(f"cutoff = {literal(cutoff)}")
    return with_probability(
        scoring_df, FEATURES, model_path, "lapse_probability"
    ).selectExpr("client_id", "active_days", "lapsed", "lapse_probability")


def _get_cutoff_dates(scoring_cutoff: date, training_cutoffs: int) -> list[date]:
    return [
        scoring_cutoff - timedelta(days=HORIZON_DAYS * i)
        for i in range(training_cutoffs + 1)
    ]


def _build_examples(daily_activity: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build one example per cutoff and client active before it. ``age`` is 1 on the day before the cutoff."""
    was_active = "age > 0 AND service_events > 0"
    aggregations = to_columns(
        f"count_if({was_active}) AS active_days",
        f"count_if({was_active} AND age <= 7) AS active_in_week",
        f"count_if({was_active} AND age <= 14) AS active_in_fortnight",
        f"min(IF({was_active}, age - 1, NULL)) AS silent_days",
        *(f"sum(IF(age > 0, {name}, 0)) AS {name}" for name in _SUM_COLUMNS),
        "int(count_if(age <= 0 AND service_events > 0) = 0) AS lapsed",
    )
    return (
        daily_activity.selectExpr("*", f"explode({literal(list(cutoffs))}) AS cutoff")
        .selectExpr("*", "datediff(cutoff, date) AS age")
        .filter(f"age > -{HORIZON_DAYS} AND age <= {LOOKBACK_DAYS}")
        .groupBy("cutoff", "client_id")
        .agg(*aggregations)
        .filter(f"active_days >= {MIN_HISTORY_DAYS}")
    )
