"""Tests that approximate aggregations stay within their documented error bounds of the exact results."""

from datetime import date

import pytest

from tallywatch.operators import estimates as operators
from tallywatch.plans import estimates
from tallywatch.plans.definitions import load_sql_definition
from tallywatch.vocabulary import INFLOW, NIL_UUID, OUTFLOW, SUCCESS
from tests.builders import write_source_files, transaction
from tests.comparing import run_sql, collect_tuples

ROLLING_CLIENTS_SQL = """
    SELECT event_time::DATE + ahead::INTEGER AS date, service_id, count(*), count(DISTINCT client_id)
    FROM (SELECT *, unnest(range(30)) AS ahead FROM service_events)
    WHERE date BETWEEN '2025-12-01' AND '2026-04-01'
    GROUP BY ALL
"""
AMOUNTS_SQL = f"""
    SELECT business_id, direction, count(*), list(amount)
    FROM ({load_sql_definition("successful_transactions")})
    WHERE date BETWEEN '2026-01-01' AND '2026-03-31' AND direction IN ('{INFLOW}', '{OUTFLOW}') AND amount IS NOT NULL
    GROUP BY ALL
"""
DURATIONS_SQL = f"""
    SELECT date_trunc('week', start_time)::DATE, coalesce(funnel_id, '{NIL_UUID}'), count(*), list(duration_sec)
    FROM ux_sessions
    WHERE duration_sec >= 0
    GROUP BY ALL
"""


def pair_with_exact(estimated_df, query, source_dir):
    """Pair each estimate with its exact result, asserting that the first three columns (key and count) match."""
    actual = collect_tuples(estimated_df)
    exact = sorted(
        tuple(row.values()) for row in run_sql(query, source_dir).to_pylist()
    )
    assert exact and [row[:3] for row in actual] == [row[:3] for row in exact]
    return [
        (actual_row[3:], exact_row[3])
        for actual_row, exact_row in zip(actual, exact, strict=True)
    ]


def assert_close_counts(pairs):
    assert all(abs(estimate - exact) <= 0.03 * exact for (estimate,), exact in pairs)


def assert_close_quantiles(pairs, probabilities):
    for quantiles, values in pairs:
        for quantile, probability in zip(quantiles, probabilities, strict=True):
            assert quantile in values
            assert sum(value < quantile for value in values) <= (
                probability + 0.01
            ) * len(values)
            assert sum(value <= quantile for value in values) >= (
                probability - 0.01
            ) * len(values)


def test_monthly_counterparties(spark, any_data):
    exact_sql = f"SELECT month, business_id, tx_count, unique_counterparties FROM ({load_sql_definition('monthly_turnover')})"
    assert_close_counts(
        pair_with_exact(
            estimates.approx_monthly_counterparties(spark, any_data),
            exact_sql,
            any_data,
        )
    )


def test_rolling_active_clients(spark, any_data):
    estimated_df = estimates.approx_rolling_active_clients(spark, any_data)
    assert_close_counts(pair_with_exact(estimated_df, ROLLING_CLIENTS_SQL, any_data))


def test_amount_quartiles(spark, any_data):
    pairs = pair_with_exact(
        estimates.approx_amount_quartiles(spark, any_data), AMOUNTS_SQL, any_data
    )
    assert_close_quantiles(pairs, (0.25, 0.5, 0.75))


def test_funnel_duration_percentiles(spark, any_data):
    pairs = pair_with_exact(
        estimates.approx_funnel_duration_percentiles(spark, any_data),
        DURATIONS_SQL,
        any_data,
    )
    assert_close_quantiles(pairs, (0.5, 0.9, 0.95))


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    transactions_df = spark.range(400_000).selectExpr(
        "timestamp_seconds(id) AS operation_time",
        "'b1' AS business_id",
        f"'{SUCCESS}' AS status",
        "string(id % 150000) AS counterparty_id",
    )
    sketches_df = operators.build_daily_counterparty_sketches(transactions_df)
    assert sketches_df.selectExpr("max(length(sketch))").first()[0] < 20_000
    assert operators.estimate_monthly_counterparties(
        sketches_df
    ).first().unique_counterparties == pytest.approx(150_000, rel=0.03)


def test_incremental_run_merges_stored_sketches_for_earlier_days(
    spark, tmp_path, store
):
    earlier_rows = [
        transaction("2026-03-01", counterparty_id=counterparty_id)
        for counterparty_id in ("p1", "p2")
    ]
    later_rows = [
        transaction("2026-03-02", counterparty_id=counterparty_id)
        for counterparty_id in ("p2", "p3")
    ]
    estimates.approx_monthly_counterparties(
        spark,
        write_source_files(tmp_path / "earlier", bank_transactions=earlier_rows),
        store,
    )
    incremental_source = write_source_files(
        tmp_path / "later", bank_transactions=later_rows
    )
    monthly_df = estimates.approx_monthly_counterparties(
        spark, incremental_source, store, first_date=date(2026, 3, 2)
    )
    assert collect_tuples(monthly_df) == [(date(2026, 3, 1), "b1", 4, 3)]
