"""Train the ML models, save them to the store and run batch scoring.

The predictive jobs hold out the most recent two weeks and return actuals alongside the
predictions, so that every run also evaluates the model.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallywatch.defaults import EARLIEST_PLAUSIBLE_DAY, SEED, default_run_time
from tallywatch.models import completion, forecast, lapse, peers, unusual_days
from tallywatch.models.activity import aggregate_daily_client_activity
from tallywatch.operators.running import rank_descending
from tallywatch.operators.turnover import aggregate_turnover
from tallywatch.periods import (
    DAY,
    DateRange,
    get_baseline_window,
    get_complete_days,
    get_scored_day,
)
from tallywatch.scratch import materialize
from tallywatch.sources.readers import Source, Sources, open_sources
from tallywatch.sources.schemas import (
    SERVICE_EVENTS,
    SESSIONS,
    TICKETS,
    TRANSACTIONS,
    UX_EVENTS,
)
from tallywatch.sources.store import Target, open_store
from tallywatch.sources.tables import TX_COUNT_MODEL

HOLDOUT_DAYS = 14

# Names under which the fitted models are saved in the store.
LAPSE_MODEL = "client_lapse"
COMPLETION_MODEL = "session_completion"
PEER_MODEL = "business_peers"
UNUSUAL_DAY_MODEL = "unusual_client_days"


def _get_default_cutoff(run_time: datetime) -> date:
    """Return the first day of the holdout period, which excludes yesterday because many of its rows arrive late."""
    return get_baseline_window(get_scored_day(run_time), HOLDOUT_DAYS).first


def _load_client_days(sources: Sources, date_range: DateRange) -> DataFrame:
    return aggregate_daily_client_activity(
        *sources.read_all([SERVICE_EVENTS, UX_EVENTS, SESSIONS, TICKETS], date_range)
    )


def tx_count_forecast(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    cutoff: date | None = None,
    run_time: datetime | None = None,
    spike_cap: float = forecast.SPIKE_CAP_MULTIPLIER,
) -> DataFrame:
    """Forecast each business's daily transaction count for two weeks from the cutoff, training on all earlier days.

    Training counts are capped at ``spike_cap`` times the business's typical daily count. Pass ``inf`` to disable the cap.
    """
    run_time = run_time or default_run_time()
    sources = open_sources(spark, source)
    cutoff = cutoff or _get_default_cutoff(run_time)

    def load_daily_counts(date_range: DateRange) -> DataFrame:
        return aggregate_turnover(
            DAY, sources.read(TRANSACTIONS, date_range), "tx_count"
        )

    model_table = open_store(spark, store)[TX_COUNT_MODEL]
    model_table.replace(
        forecast.fit_forecast(
            load_daily_counts(get_complete_days(cutoff, EARLIEST_PLAUSIBLE_DAY)),
            cutoff,
            spike_cap,
        )
    )
    forecast_range = DateRange.starting(cutoff, forecast.HORIZON_DAYS)
    return forecast.predict_daily_counts(
        model_table.read(), load_daily_counts(forecast_range), forecast_range
    )


def client_lapse_scores(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    cutoff: date | None = None,
    run_time: datetime | None = None,
    training_cutoffs: int = lapse.TRAINING_CUTOFFS,
) -> DataFrame:
    """Predict the probability that each active client uses no service in the two weeks from the cutoff.

    The classifier is trained on all clients at ``training_cutoffs`` earlier cutoffs, two weeks apart.
    """
    run_time = run_time or default_run_time()
    cutoff = cutoff or _get_default_cutoff(run_time)
    client_days_df = _load_client_days(
        open_sources(spark, source),
        lapse.get_required_date_range(cutoff, training_cutoffs),
    )
    return lapse.train_and_score_lapse(
        client_days_df,
        cutoff,
        open_store(spark, store).new_model_folder(LAPSE_MODEL),
        training_cutoffs,
    )


def session_completion_model(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    cutoff: date | None = None,
    run_time: datetime | None = None,
    training_days: int = completion.TRAINING_DAYS,
) -> DataFrame:
    """Predict completion probability after the first minute of each session from the cutoff through yesterday.

    The client and funnel history features cover all earlier sessions. The classifier itself is trained
    on sessions from the last ``training_days``.
    """
    run_time = run_time or default_run_time()
    sources = open_sources(spark, source)
    scoring_range = get_complete_days(run_time, cutoff or _get_default_cutoff(run_time))
    model_dir = open_store(spark, store).new_model_folder(COMPLETION_MODEL)
    return completion.train_and_score_completion(
        sources.read(SESSIONS),
        sources.read(UX_EVENTS),
        scoring_range,
        model_dir,
        training_days,
    )


def business_peer_clusters(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    groups: int = 5,
    seed: int = SEED,
    most_iterations: int = peers.MAX_ITERATIONS,
) -> DataFrame:
    """Cluster businesses into peer groups by cash flow features, as a baseline for those with little history.

    A model that has not converged after ``most_iterations`` is logged and saved as not converged.
    """
    features_df = materialize(
        peers.build_cash_flow_features(open_sources(spark, source).read(TRANSACTIONS)),
        "habits",
    ).rows
    store = open_store(spark, store)
    store.save_parameters(
        PEER_MODEL, peers.fit_peer_groups(features_df, groups, seed, most_iterations)
    )
    return store.load_parameters(PEER_MODEL, peers.PeerGroupModel).assign(features_df)


def learned_client_anomaly_ranking(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rank all complete client-days by a joint anomaly score over usage, friction and tickets.

    Implausibly early dates, which come from unset clocks, are excluded.
    """
    run_time = run_time or default_run_time()
    client_days_df = _load_client_days(
        open_sources(spark, source), get_complete_days(run_time, EARLIEST_PLAUSIBLE_DAY)
    )
    residuals_df = materialize(
        unusual_days.compute_baseline_residuals(
            materialize(client_days_df, "days").rows
        ),
        "departures",
    ).rows
    model = unusual_days.fit_day_anomaly_model(residuals_df)
    open_store(spark, store).save_parameters(UNUSUAL_DAY_MODEL, model)
    return rank_descending(
        materialize(model.score(residuals_df), "scores").rows,
        [],
        "anomaly_score",
        "anomaly_rank",
    )
