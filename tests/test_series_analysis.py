"""Tests for iterative daily time series analyses against plain Python reference implementations."""

import statistics
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction

import numpy as np

from tallywatch.operators.baselines import compute_clipped_baselines
from tallywatch.operators.changes import detect_level_shifts
from tallywatch.operators.frames import create_literal_df
from tallywatch.periods import ALL_TIME, DateRange
from tallywatch.plans import baselines, investigations
from tallywatch.plans.definitions import load_sql_definition
from tests.builders import days_ending_on
from tests.comparing import assert_same_rows, collect_rows, run_sql, collect_tuples

SCORED_DATE = date(2026, 4, 1)
NINETY_DAYS = days_ending_on("2026-03-31", 90)


def load_metric_series(metric, source_dir):
    """Return the daily values of a metric as ``{entity: {date: value}}``."""
    series = defaultdict(dict)
    for row in run_sql(
        f"FROM ({load_sql_definition('daily_metrics')}) WHERE metric_name = '{metric}'",
        source_dir,
    ).to_pylist():
        series[row["entity_id"]][row["date"]] = row["metric_value"]
    return series


def make_daily_counts(spark, **counts_by_business):
    rows = [
        (day, name, count)
        for name, counts in counts_by_business.items()
        for day, count in zip(
            days_ending_on(SCORED_DATE, len(counts)), counts, strict=True
        )
        if count
    ]
    return create_literal_df(
        spark, rows, "date date, business_id string, tx_count bigint"
    )


def clip(values):
    remaining, iterations = values, 0
    while True:
        mean, stddev = statistics.fmean(remaining), statistics.pstdev(remaining)
        inliers = (
            remaining
            if stddev < 1e-9
            else [
                value for value in remaining if round(abs(value - mean) / stddev, 9) < 3
            ]
        )
        if len(inliers) == len(remaining):
            counts = {
                "days_count": len(values),
                "days_kept": len(remaining),
                "rounds": iterations,
            }
            return counts | {"mean_value": mean, "std_deviation": stddev}
        remaining, iterations = inliers, iterations + 1


def reference_change_points(counts, start_date, depth=1):
    def mean(values):
        return Fraction(sum(values), len(values))

    def gain(split):
        return (
            Fraction(split * (len(counts) - split), len(counts))
            * (mean(counts[:split]) - mean(counts[split:])) ** 2
        )

    split = max(range(14, len(counts) - 13), key=gain, default=None)
    if (
        split is None
        or gain(split) == 0
        or gain(split) < sum((count - mean(counts)) ** 2 for count in counts) / 4
    ):
        return []
    shift_date = start_date + timedelta(days=split)
    before = counts[:split]
    after = counts[split:]
    shift = {
        "shift_date": shift_date,
        "depth": depth,
        "mean_before": float(mean(before)),
        "mean_after": float(mean(after)),
    }
    return [
        shift,
        *reference_change_points(before, start_date, depth + 1),
        *reference_change_points(after, shift_date, depth + 1),
    ]


def test_clipped_baselines(spark, any_data):
    expected = [
        {"business_id": business, "metric_name": metric} | clip(values)
        for metric in ("inflow_sum", "tx_count")
        for business, series in load_metric_series(metric, any_data).items()
        if len(values := [series[day] for day in NINETY_DAYS if day in series]) >= 5
    ]
    assert any(row["rounds"] for row in expected)
    assert_same_rows(
        collect_rows(baselines.clipped_baselines(spark, any_data)), expected
    )


def test_clipping_has_no_iteration_limit_and_drops_values_at_exactly_three_sigma(spark):
    daily_df = make_daily_counts(
        spark,
        ladder=[1] * 20 + [4**power for power in range(1, 26)],
        edge=[1] * 9 + [11],
    )
    clipped_df = compute_clipped_baselines(
        daily_df, "business_id", ["tx_count"], DateRange.ending(SCORED_DATE, 90)
    )
    assert collect_tuples(
        clipped_df, "business_id", "days_kept", "rounds", "std_deviation"
    ) == [
        ("edge", 9, 1, 0),
        ("ladder", 20, 25, 0),
    ]


def test_cumulative_usage_drift(spark, any_data):
    expected = []
    for client, series in load_metric_series("session_count", any_data).items():
        baseline = [series.get(day, 0) for day in NINETY_DAYS[:30]]
        mean = statistics.fmean(baseline)
        stddev = statistics.pstdev(baseline)
        if sum(value > 0 for value in baseline) < 5 or stddev < 1e-9:
            continue
        drift, alarm_count = 0, 0
        for day in [*NINETY_DAYS[30:], SCORED_DATE]:
            drift = max(0, drift + (mean - series.get(day, 0)) / stddev - 0.5)
            if round(drift, 9) >= 5:
                alarm = {
                    "client_id": client,
                    "date": day,
                    "alarm_number": alarm_count + 1,
                    "drift": drift,
                }
                expected.append(alarm | {"baseline_mean": mean, "baseline_std": stddev})
                drift, alarm_count = 0, alarm_count + 1
    assert_same_rows(
        collect_rows(investigations.cumulative_usage_drift(spark, any_data)), expected
    )


def test_turnover_level_shifts(spark, any_data):
    expected = []
    for business, series in load_metric_series("tx_count", any_data).items():
        if active_days := [
            day for day in series if date(2025, 12, 1) <= day <= SCORED_DATE
        ]:
            calendar = days_ending_on(
                max(active_days), (max(active_days) - min(active_days)).days + 1
            )
            shifts = reference_change_points(
                [int(series.get(day, 0)) for day in calendar], calendar[0]
            )
            expected += [{"business_id": business} | shift for shift in shifts]
    assert expected
    assert_same_rows(
        collect_rows(investigations.turnover_level_shifts(spark, any_data)), expected
    )


def test_level_shifts_with_ties_gaps_deep_splits_and_huge_counts(spark):
    cases = {
        "tie": [3] * 14 + [9] * 14 + [3] * 14,
        "gap": [5] * 20 + [0] * 20 + [7] * 20,
        "deep": [10**step for step in range(8) for _ in range(14)],
        "huge": [6 * 10**9] * 14
        + [9 * 10**9] * 14
        + [6 * 10**9] * 13
        + [6 * 10**9 - 1],
        "constant": [4] * 40,
        "too_short": [1] * 14 + [50] * 13,
    }
    expected = [
        {"business_id": name} | shift
        for name, counts in cases.items()
        for shift in reference_change_points(
            counts, days_ending_on(SCORED_DATE, len(counts))[0]
        )
    ]
    assert max(shift["depth"] for shift in expected) == 7
    assert_same_rows(
        collect_rows(
            detect_level_shifts(
                make_daily_counts(spark, **cases), "business_id", "tx_count", ALL_TIME
            )
        ),
        expected,
    )


def test_joint_turnover_outliers(spark, any_data):
    metrics = [
        load_metric_series(metric, any_data) for metric in baselines.BUSINESS_METRICS
    ]
    expected = []
    for business, series in metrics[0].items():
        vectors = {
            day: np.log1p([max(metric[business][day], 0) for metric in metrics])
            for day in series
        }
        history = np.array([vectors[day] for day in NINETY_DAYS if day in series])
        if SCORED_DATE in series and len(history) >= 5:
            delta = vectors[SCORED_DATE] - history.mean(axis=0)
            covariance = np.cov(history.T, bias=True) + 0.01 * np.eye(3)
            distance = float(np.sqrt(delta @ np.linalg.solve(covariance, delta)))
            row = {
                "business_id": business,
                "days_count": len(history),
                "distance": distance,
            }
            expected.append(row | {"is_outlier": distance >= 3})
    assert expected
    assert_same_rows(
        collect_rows(investigations.joint_turnover_outliers(spark, any_data)), expected
    )
