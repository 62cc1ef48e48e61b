"""Tests for the ML models: holdout accuracy, absence of data leakage, and reproducible scores."""

import random

import numpy as np
import pandas as pd
import pytest

from tallywatch.models import peers
from tallywatch.plans import learning
from tallywatch.plans.definitions import load_sql_definition
from tallywatch.sources.schemas import FACT_TABLES
from tallywatch.sources.tables import TX_COUNT_MODEL
from tallywatch.vocabulary import INFLOW, NIL_UUID
from tests.builders import (
    at,
    days_ending_on,
    write_source_files,
    service_event,
    session,
    ticket,
    transaction,
    ux_event,
)
from tests.comparing import assert_matches_sql, collect_tuples
from tests.odd_data import make_edge_case_tables

CUTOFF = at("2026-03-18")

ACTUAL_COUNTS_SQL = f"""
    WITH days AS ({load_sql_definition("daily_turnover")})
    SELECT business_id, date, coalesce(tx_count, 0) AS actual, flat_mean
    FROM (
        SELECT business_id, sum(tx_count) / 28 AS flat_mean, DATE '2026-03-18' + unnest(range(14))::INTEGER AS date
        FROM days
        WHERE days.date BETWEEN '2026-02-18' AND '2026-03-17'
        GROUP BY business_id
        HAVING count(*) >= 5
    ) LEFT JOIN days USING (business_id, date)
"""
CHURN_SQL = f"""
    SELECT client_id,
           count(*) FILTER (date BETWEEN '2026-02-18' AND '2026-03-17') AS active_days,
           (count(*) FILTER (date BETWEEN '2026-03-18' AND '2026-03-31') = 0)::INTEGER AS lapsed
    FROM ({load_sql_definition("client_daily_usage")})
    GROUP BY client_id
    HAVING active_days >= 5
"""
LABELLED_SESSIONS_SQL = f"""
    SELECT DISTINCT session_id, start_time, client_id, coalesce(funnel_id, '{NIL_UUID}') AS funnel_id, is_completed
    FROM ux_sessions
    WHERE start_time::DATE BETWEEN '2026-03-18' AND '2026-04-01' AND is_completed IN (0, 1)
"""
BUSINESS_FEATURES_SQL = f"""
    SELECT business_id,
           ln(1 + count(*)) AS log_count,
           coalesce(ln(1 + avg(abs(amount))), 0) AS log_amount,
           count(*) FILTER (direction = '{INFLOW}') / count(*) AS inflow_share,
           count(*) FILTER (is_cash_withdrawal = 1) / count(*) AS cash_share,
           count(*) FILTER (isodow(date) > 5) / count(*) AS weekend_share
    FROM ({load_sql_definition("successful_transactions")})
    GROUP BY business_id
    HAVING count(DISTINCT date) >= 5
"""


@pytest.fixture(scope="module")
def large(data_dir):
    return str(data_dir / "sf0.1")


def assert_auc_and_calibration(labels, probabilities, least_area):
    num_positives = labels.sum()
    u_statistic = (
        probabilities.rank()[labels == 1].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert u_statistic / (num_positives * (len(labels) - num_positives)) >= least_area
    assert probabilities.between(0, 1).all()
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.02)


def shuffle_rows(tables):
    return {
        name: random.Random(3).sample(rows, len(rows)) for name, rows in tables.items()
    }


def test_forecast_outperforms_mean_baseline(spark, large):
    forecast_df = learning.tx_count_forecast(spark, large)
    assert_matches_sql(forecast_df.drop("predicted"), ACTUAL_COUNTS_SQL, large)
    pdf = forecast_df.toPandas()
    assert (pdf.predicted >= 0).all()
    assert (pdf.predicted - pdf.actual).abs().sum() <= 0.8 * (
        pdf.flat_mean - pdf.actual
    ).abs().sum()


def test_forecast_ignores_rows_after_cutoff(spark, odd, inbox):
    tables = shuffle_rows(make_edge_case_tables())
    tables["bank_transactions"] = [
        row for row in tables["bank_transactions"] if row["operation_time"] < CUTOFF
    ]
    full_df, truncated_df = (
        learning.tx_count_forecast(spark, source)
        for source in (odd, write_source_files(inbox, **tables))
    )
    assert assert_matches_sql(full_df.drop("predicted"), ACTUAL_COUNTS_SQL, odd)
    assert collect_tuples(full_df.drop("actual")) == collect_tuples(
        truncated_df.drop("actual")
    )


def test_churn_model_meets_auc_and_calibration_targets(spark, large):
    scores_df = learning.client_lapse_scores(spark, large)
    assert_matches_sql(scores_df.drop("lapse_probability"), CHURN_SQL, large)
    pdf = scores_df.toPandas()
    assert_auc_and_calibration(pdf.lapsed, pdf.lapse_probability, least_area=0.85)


def test_churn_scores_ignore_rows_after_cutoff(spark, odd, inbox):
    time_columns = {table.name: table.time_column for table in FACT_TABLES}
    tables = shuffle_rows(make_edge_case_tables())
    pre_cutoff_tables = {
        name: [row for row in tables[name] if row[time_column] < CUTOFF]
        for name, time_column in time_columns.items()
    }
    full_df, truncated_df = (
        learning.client_lapse_scores(spark, source)
        for source in (odd, write_source_files(inbox, **pre_cutoff_tables))
    )
    assert assert_matches_sql(full_df.drop("lapse_probability"), CHURN_SQL, odd)
    assert collect_tuples(full_df.drop("lapsed")) == collect_tuples(
        truncated_df.drop("lapsed")
    )


def test_completion_model_meets_auc_and_calibration_targets(spark, large):
    scores_df = learning.session_completion_model(spark, large)
    assert_matches_sql(
        scores_df.drop("completion_probability"), LABELLED_SESSIONS_SQL, large
    )
    pdf = scores_df.toPandas()
    assert_auc_and_calibration(
        pdf.is_completed, pdf.completion_probability, least_area=0.74
    )


def test_completion_scores_have_no_target_leakage(spark, odd, inbox):
    tables = shuffle_rows(make_edge_case_tables())
    tables["ux_sessions"] = [
        (
            row | {"is_completed": 1 - row["is_completed"], "duration_sec": 1}
            if row["start_time"] >= CUTOFF and row["is_completed"] in (0, 1)
            else row
        )
        for row in tables["ux_sessions"]
    ]
    # Three unseen clients: an error just inside the feature window, one just outside it, and no error in the session.
    error_time_by_client = {
        "in time": "2026-03-20 10:00:59.999",
        "too late": "2026-03-20 10:01:00",
        "untroubled": "2026-05-01",
    }
    tables["ux_sessions"] += [
        session("2026-03-20 10:00", client_id=client_id, funnel_id="new")
        for client_id in error_time_by_client
    ]
    tables["ux_events"] += [
        ux_event(error_time, client_id=client_id)
        for client_id, error_time in error_time_by_client.items()
    ]

    original_df, modified_df = (
        learning.session_completion_model(spark, source)
        for source in (odd, write_source_files(inbox, **tables))
    )
    assert assert_matches_sql(
        original_df.drop("completion_probability"), LABELLED_SESSIONS_SQL, odd
    )
    compared_columns = (
        "client_id",
        "start_time",
        "funnel_id",
        "completion_probability",
    )
    assert collect_tuples(original_df, *compared_columns) == collect_tuples(
        modified_df.where("funnel_id != 'new'"), *compared_columns
    )
    probabilities = dict(
        collect_tuples(
            modified_df.where("funnel_id = 'new'"),
            "client_id",
            "completion_probability",
        )
    )
    assert (
        probabilities["in time"]
        != probabilities["too late"]
        == probabilities["untroubled"]
    )


def test_peer_clusters_are_compact_and_reproducible_from_saved_centroids(
    spark, sample, store
):
    clustered_df = learning.business_peer_clusters(spark, sample, store)
    assert_matches_sql(clustered_df.drop("cluster_id"), BUSINESS_FEATURES_SQL, sample)

    pdf = clustered_df.toPandas()
    features = pdf[list(peers.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(pdf.cluster_id).mean()
    squared_distances = np.square(
        scaled.to_numpy()[:, None] - centroids.to_numpy()
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == pdf.cluster_id).mean() >= 0.99
    assert (
        squared_distances.min(axis=1).sum() <= 0.45 * np.square(scaled.to_numpy()).sum()
    )

    saved_model = store.load_parameters(learning.PEER_MODEL, peers.PeerGroupModel)
    assert saved_model.settled and collect_tuples(
        saved_model.assign(clustered_df.drop("cluster_id"))
    ) == collect_tuples(clustered_df)
    refitted_model = peers.fit_peer_groups(
        clustered_df.drop("cluster_id").repartition(7), groups=5
    )
    assert np.allclose(refitted_model.centres, saved_model.centres)


def test_identical_businesses_form_one_peer_cluster(spark, inbox):
    rows = [
        transaction(day, business_id=business_id, amount=None)
        for day in days_ending_on("2026-03-06", 5)
        for business_id in "abc"
    ]
    clustered_df = learning.business_peer_clusters(
        spark, write_source_files(inbox, bank_transactions=rows)
    )
    assert collect_tuples(clustered_df, "business_id", "log_amount", "cluster_id") == [
        (business_id, 0, 0) for business_id in "abc"
    ]


def test_fit_stopped_at_max_iterations_is_marked_not_converged(spark, sample, store):
    learning.business_peer_clusters(spark, sample, store, most_iterations=1)
    assert not store.load_parameters(learning.PEER_MODEL, peers.PeerGroupModel).settled


def test_forecast_trains_on_full_history(spark, inbox, store):
    recent_rows = [transaction(day) for day in days_ending_on("2026-03-17", 7)]
    old_monday_rows = [
        transaction(day)
        for day in days_ending_on("2025-11-24", 29)[::7]
        for _ in range(50)
    ]
    write_source_files(inbox, bank_transactions=recent_rows + old_monday_rows)
    monday_factors = []
    for spike_cap in (3, float("inf")):
        learning.tx_count_forecast(spark, inbox, store, spike_cap=spike_cap)
        monday_factors.append(store[TX_COUNT_MODEL].read().first().weekday_factors[0])
    assert 1 < monday_factors[0] < monday_factors[1]


def test_injected_anomaly_ranks_first_unless_new_client_has_a_larger_one(spark, inbox):
    rng = random.Random(4)
    days = days_ending_on("2026-04-01", 40)

    def make_normal_rows(make_row, max_count):
        scale_by_client = {f"c{scale}": scale for scale in (1, 2, 3, 20)}
        return [
            make_row(day, client_id=client_id)
            for day in days
            for client_id, scale in scale_by_client.items()
            for _ in range(scale * rng.randint(1, max_count))
        ]

    source = write_source_files(
        inbox,
        service_events=make_normal_rows(service_event, 3),
        ux_sessions=[
            *make_normal_rows(session, 2),
            session(days[3], duration_sec=None, is_completed=None),
        ],
        ux_events=make_normal_rows(ux_event, 2)
        + [ux_event(days[9]) for _ in range(20)],
        support_tickets=[ticket(days[9]), ticket(days[20], client_id="only a ticket")],
    )
    pdf = (
        learning.learned_client_anomaly_ranking(spark, source)
        .toPandas()
        .sort_values("anomaly_rank")
    )
    assert len(pdf) == 4 * len(days) + 1
    assert pdf.iloc[0][["date", "client_id", "main_signal"]].tolist() == [
        days[9],
        "c1",
        "friction_events",
    ]
    expected_ranks = pdf.anomaly_score.rank(method="min", ascending=False).astype(
        "int64"
    )
    pd.testing.assert_series_equal(pdf.anomaly_rank, expected_ranks, check_names=False)

    scores = collect_tuples(learning.learned_client_anomaly_ranking(spark, source))
    write_source_files(inbox, ux_events=[ux_event("1970-01-01")] * 900)
    assert (
        collect_tuples(learning.learned_client_anomaly_ranking(spark, source)) == scores
    )

    new_client_fields = {"time": days[-1], "client_id": "new"}
    write_source_files(
        inbox,
        ux_events=[ux_event(**new_client_fields)] * 500,
        support_tickets=[ticket(**new_client_fields)] * 20,
    )
    top_anomalies_df = learning.learned_client_anomaly_ranking(spark, source).where(
        "anomaly_rank <= 2"
    )
    assert collect_tuples(top_anomalies_df, "anomaly_rank", "client_id", "date") == [
        (1, "new", days[-1]),
        (2, "c1", days[9]),
    ]
