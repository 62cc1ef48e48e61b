"""Predict whether a client will complete a task, one minute into the session.

The model has two parts: the completion history of each client and funnel, and a classifier that
combines that history with friction in the first minute. The classifier is trained on the last ``training_days``
using only history from before that window, so a session's label never leaks into its own features.
"""

from pyspark.sql import DataFrame

from tallywatch.functions.dates import MICROS_PER_SECOND
from tallywatch.functions.sql import to_columns, literal
from tallywatch.functions.text import coalesce_id
from tallywatch.models.classifier import fit_classifier, with_probability
from tallywatch.operators.attribution import aggregate_by_client_timestamp
from tallywatch.operators.frames import join_salted
from tallywatch.operators.running import aggregate_over_intervals
from tallywatch.periods import ONE_DAY, DateRange, get_baseline_window
from tallywatch.scratch import materialize
from tallywatch.vocabulary import RAGE_CLICK, UI_ERROR

OBSERVED_SECONDS = 60
TRAINING_DAYS = 28

_HISTORY_KEYS = ("client_id", "funnel_id")

FEATURES = {
    "any early friction": "int(friction > 0)",
    "early friction": "log1p(friction)",
    "early errors and rage clicks": "log1p(severe_friction)",
    "log odds of the client": "log((client_id_completed + 2) / (client_id_failed + 2))",
    "log odds of the funnel": "log((funnel_id_completed + 2) / (funnel_id_failed + 2))",
    "novelty of the client": "10 / (client_id_completed + client_id_failed + 10)",
    "novelty of the funnel": "10 / (funnel_id_completed + funnel_id_failed + 10)",
}


def train_and_score_completion(
    sessions: DataFrame,
    ux_events: DataFrame,
    scoring_range: DateRange,
    model_path: str,
    training_days: int = TRAINING_DAYS,
) -> DataFrame:
    """Fit and save the model on sessions before ``scoring_range``, then score the sessions within it."""
    training_range = get_baseline_window(scoring_range.first, training_days)
    labelled_sessions = (
        sessions.filter("is_completed IN (0, 1)")
        .selectExpr(
            "session_id",
            "start_time",
            "client_id",
            coalesce_id("funnel_id"),
            "is_completed",
        )
        .distinct()
    )
    recent_sessions = _with_early_friction(
        labelled_sessions,
        ux_events,
        DateRange(training_range.first, scoring_range.last),
    )
    recent_sessions = materialize(recent_sessions, "sessions").rows

    history_path = f"{model_path}/records"
    classifier_path = f"{model_path}/classifier"
    history = _build_completion_history(labelled_sessions, training_range)
    history.write.partitionBy("holder").parquet(history_path)
    history = sessions.sparkSession.read.schema(history.schema).parquet(history_path)
    training_df = _join_completion_history(
        recent_sessions.filter(training_range.has_time("start_time")),
        history,
        "earlier",
    )
    fit_classifier(training_df, FEATURES, "is_completed", classifier_path)

    scoring_df = _join_completion_history(
        recent_sessions.filter(scoring_range.has_time("start_time")), history, "latest"
    )
    return with_probability(
        scoring_df, FEATURES, classifier_path, "completion_probability"
    ).selectExpr(*labelled_sessions.columns, "completion_probability")


def _with_early_friction(
    sessions: DataFrame, ux_events: DataFrame, date_range: DateRange
) -> DataFrame:
    observation_windows = sessions.filter(date_range.has_time("start_time")).selectExpr(
        "*",
        "unix_micros(start_time) AS opens",
        f"unix_micros(start_time) + {OBSERVED_SECONDS * MICROS_PER_SECOND - 1} AS closes",
    )
    is_severe = f"event_type IN ({literal(UI_ERROR)}, {literal(RAGE_CLICK)})"
    events_in_range = ux_events.filter(
        DateRange(date_range.first, date_range.last + ONE_DAY).has_time("event_time")
    )
    event_counts = aggregate_by_client_timestamp(
        events_in_range,
        "count(*) AS friction",
        f"count_if({is_severe}) AS severe_friction",
    )
    return aggregate_over_intervals(
        observation_windows, event_counts, "client_id", ["friction", "severe_friction"]
    )


def _build_completion_history(
    sessions: DataFrame, training_range: DateRange
) -> DataFrame:
    """Count completed and failed sessions per client and per funnel, as of the start and end of ``training_range``."""

    def outcome_counts_expr(condition: str) -> str:
        completed, failed = (
            f"count_if({condition} AND is_completed = {flag})" for flag in (1, 0)
        )
        return f"struct({completed} AS completed, {failed} AS failed)"

    map_entries = ", ".join(f"{literal(key)}, {key}" for key in _HISTORY_KEYS)
    before_training = f"NOT {training_range.has_time('start_time')}"
    return (
        sessions.filter(DateRange(last=training_range.last).has_time("start_time"))
        .selectExpr("*", f"explode(map({map_entries})) AS (holder, id)")
        .groupBy("holder", "id")
        .agg(
            *to_columns(
                f"{outcome_counts_expr(before_training)} AS earlier",
                f"{outcome_counts_expr('true')} AS latest",
            )
        )
    )


def _join_completion_history(
    sessions: DataFrame, history: DataFrame, snapshot_col: str
) -> DataFrame:
    for key in _HISTORY_KEYS:
        key_history = history.filter(f"holder = {literal(key)}").selectExpr(
            f"id AS {key}", f"{snapshot_col} AS record"
        )
        count_exprs = (
            f"coalesce(record.{outcome}, 0) AS {key}_{outcome}"
            for outcome in ("completed", "failed")
        )
        sessions = join_salted(sessions, key_history, [key], "left").selectExpr(
            *sessions.columns, *count_exprs
        )
    return sessions
