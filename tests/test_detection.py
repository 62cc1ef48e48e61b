"""Tests for anomaly detection thresholds, baseline windows and rules."""

import json
from dataclasses import replace
from datetime import date

import pytest

from tallywatch.operators.alerts import build_alerts
from tallywatch.operators.frames import create_literal_df, union_by_name
from tallywatch.operators.rules import (
    FRICTION_RULES,
    STANDARD_RULES,
    Rule,
    Direction,
    load_rules,
    get_standard_rule,
)
from tallywatch.operators.scoring import filter_breaches, score_day, score_days
from tallywatch.operators.series import FRICTION_SERIES
from tallywatch.periods import DateRange
from tallywatch.plans import alert_history, baselines, detection, investigations
from tallywatch.plans.subjects import build_series_from_raw
from tallywatch.sources.readers import ParquetSources
from tallywatch.sources.tables import ALERT_HISTORY
from tests.builders import at, days_ending_on, write_source_files, transaction
from tests.comparing import assert_same_rows, collect_rows, collect_tuples

RUN = at("2024-02-15 12:00")
SCORED = date(2024, 2, 14)
RULE = get_standard_rule("tx_count")

# Mean 10, population standard deviation 2.
HISTORY = [8, 12, 8, 12, 8, 12]


def series_ending_yesterday(*values):
    return dict(zip(days_ending_on(SCORED, len(values)), values, strict=True))


def series(spark, **counts_by_business):
    rows = [
        (day, business_id, count)
        for business_id, counts in counts_by_business.items()
        for day, count in counts.items()
    ]
    return create_literal_df(
        spark, rows, "date date, business_id string, tx_count bigint"
    )


def make_inflows(amounts_by_day, **overrides):
    return [
        transaction(day, amount=amount, **overrides)
        for day, amount in amounts_by_day.items()
    ]


@pytest.fixture(params=["one day", "range of days"])
def score(request):
    if request.param == "one day":
        return lambda daily_df, rule: score_day(daily_df, [rule], SCORED)
    return lambda daily_df, rule: score_days(
        daily_df, [rule], DateRange(SCORED, SCORED)
    )


@pytest.mark.parametrize("side", Direction)
def test_thresholds_and_severities_are_inclusive(spark, score, side):
    daily_df = series(
        spark,
        **{
            f"b{value}": series_ending_yesterday(*HISTORY, value)
            for value in (2, 6, 7, 13, 14, 15, 16, 18)
        },
    )
    drops = [(2, -4, "critical"), (6, -2, "low")]
    spikes = [(14, 2, "low"), (15, 2.5, "medium"), (16, 3, "high"), (18, 4, "critical")]
    breaches_df = filter_breaches(score(daily_df, replace(RULE, side=side)))
    expected = {
        Direction.DROP: drops,
        Direction.SPIKE: spikes,
        Direction.BOTH: drops + spikes,
    }[side]
    assert (
        collect_tuples(breaches_df, "metric_value", "deviation_sigma", "severity")
        == expected
    )


def test_scoring_requires_min_baseline_days_and_a_value_on_the_scored_day(spark, score):
    four_days = series_ending_yesterday(8, 12, 8, 12, 99)
    daily_df = series(
        spark,
        four_days=four_days,
        fifth_day_just_inside=four_days | {date(2024, 1, 15): 10},
        fifth_day_just_outside=four_days | {date(2024, 1, 14): 10},
        fifth_day_is_today=four_days | {date(2024, 2, 15): 10},
        constant=series_ending_yesterday(5, 5, 5, 5, 5, 99),
        absent_yesterday=dict(
            zip(days_ending_on("2024-02-13", 6), HISTORY, strict=True)
        ),
    )
    assert collect_tuples(
        score(daily_df, RULE), "entity_id", "days_count", "severity"
    ) == [
        ("constant", 5, None),
        ("fifth_day_just_inside", 5, "critical"),
    ]


def test_alert_has_expected_fields_and_deterministic_id(spark):
    scores_df = score_day(
        series(spark, b1=series_ending_yesterday(*HISTORY, 14)), [RULE], SCORED
    )
    (alert,), (rerun_alert,) = (
        collect_tuples(build_alerts(scores_df, [RULE], run_time))
        for run_time in (RUN, at("2024-02-15 23:55"))
    )
    message = "всплеск числа транзакций: 14 (норма 10.0 ± 2.0)"
    assert alert[1:] == (
        RUN,
        "turnover_anomaly",
        "business",
        "b1",
        "tx_count",
        14,
        10,
        2,
        2,
        "low",
        message,
        0,
    )
    assert rerun_alert[0] == alert[0]


def test_scoring_a_range_equals_scoring_each_day(spark, odd):
    daily_df = build_series_from_raw(ParquetSources(spark, odd), FRICTION_SERIES)
    days = days_ending_on("2026-04-01", 3)
    per_day_scores = collect_rows(
        union_by_name(score_day(daily_df, FRICTION_RULES, day) for day in days)
    )
    assert per_day_scores
    assert_same_rows(
        collect_rows(
            score_days(daily_df, FRICTION_RULES, DateRange(days[0], days[-1]))
        ),
        per_day_scores,
    )


def test_detector_applies_custom_threshold_and_can_rerun_from_store(
    spark, inbox, store
):
    source = write_source_files(
        inbox, bank_transactions=make_inflows(series_ending_yesterday(*HISTORY, 15))
    )
    assert detection.turnover_detector(
        spark, source, store, RUN, threshold=2.6
    ).isEmpty()
    assert collect_tuples(
        detection.detect(spark, store.root, RUN), "metric_name", "severity"
    ) == [("inflow_sum", "medium")]


def test_alert_history_overwrites_only_the_requested_date_range(spark, inbox, store):
    source = write_source_files(
        inbox, bank_transactions=make_inflows(series_ending_yesterday(*HISTORY, 20, 0))
    )
    assert (
        alert_history.rolling_anomalies(spark, source, store, run_time=RUN).count() == 2
    )

    write_source_files(inbox, bank_transactions=make_inflows({SCORED: 10}))
    assert alert_history.rolling_anomalies(
        spark, source, store, SCORED, SCORED
    ).isEmpty()
    assert collect_tuples(store[ALERT_HISTORY].read(), "date") == [(date(2024, 2, 13),)]


def test_baseline_keeps_row_with_latest_calculated_at(spark, inbox, store):
    source = write_source_files(
        inbox,
        bank_transactions=make_inflows(series_ending_yesterday(1, 2, 3, 4, 10, 16, 99)),
    )
    baselines.business_baseline(spark, source, store, RUN)
    stored_df = baselines.business_baseline(
        spark, source, store, at("2024-02-14 12:00")
    )
    inflow_df = stored_df.filter("metric = 'inflow_sum' AND baseline_period = '30d'")
    assert collect_tuples(inflow_df, "mean_value", "p25", "p75", "calculated_at") == [
        (6, 2.25, 8.5, RUN)
    ]


def test_value_on_iqr_bound_is_not_an_outlier(spark, inbox):
    # Q1 is 0.20 and Q3 is 0.60, so the upper IQR bound is 1.20. Floating-point arithmetic gives slightly less.
    history = ["0.10", "0.20", "0.40", "0.60", "0.70"]
    rows = make_inflows(
        series_ending_yesterday(*history, "1.20"), business_id="on"
    ) + make_inflows(series_ending_yesterday(*history, "1.21"), business_id="beyond")
    outliers_df = investigations.quartile_fence_anomalies(
        spark, write_source_files(inbox, bank_transactions=rows), run_time=RUN
    )
    assert collect_tuples(outliers_df, "business_id", "side") == [("beyond", "high")]


def test_custom_rules_are_loaded_from_file(spark, inbox, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps(
            [{"metric": "inflow_sum", "side": "spike", "window_days": 2, "min_days": 2}]
        )
    )
    source = write_source_files(
        inbox, bank_transactions=make_inflows(series_ending_yesterday(500, 8, 12, 14))
    )
    alerts_df = alert_history.custom_rule_alerts(spark, source, rules_path, RUN)
    assert collect_tuples(alerts_df, "date", "baseline_mean") == [(SCORED, 10)]


@pytest.mark.parametrize(
    ("fields", "complaint"),
    [
        ({"metric": "profit"}, "Unknown metric"),
        ({"side": "up"}, "Unknown side"),
        ({"threshold": 0}, "must be positive"),
        ({"window_days": 3}, "min_days"),
        ({"message": "{median}"}, "Unknown field"),
        ({"message": "{value:,d}"}, "Unknown format"),
        ({"treshold": 3}, "not a list of rules"),
    ],
)
def test_invalid_rule_is_rejected(tmp_path, fields, complaint):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps([{"metric": "tx_sum", "side": "both"} | fields]))
    with pytest.raises(ValueError, match=complaint):
        load_rules(rules_path)


def test_rules_file_can_extend_standard_rules(tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps(["standard", {"metric": "tx_sum", "side": "drop"}])
    )
    assert load_rules(rules_path) == (*STANDARD_RULES, Rule("tx_sum", Direction.DROP))


def test_multiple_rules_for_one_metric_are_rejected():
    with pytest.raises(ValueError, match="at most one per metric"):
        load_rules([Rule("tx_sum", Direction.DROP), Rule("tx_sum", Direction.SPIKE)])
