"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from tallywatch.operators import turnover
from tallywatch.periods import DateRange
from tallywatch.plans import alert_history, dashboards, detection, investigations
from tallywatch.plans.quality import recompute_late_periods
from tallywatch.plans.subjects import MARTS, USAGE
from tallywatch.scratch import MAX_BROADCAST_KEYS, Saved
from tallywatch.sources.readers import ParquetSources
from tallywatch.sources.schemas import TRANSACTIONS
from tests.builders import RUN_TIME, write_source_files, transaction
from tests.comparing import collect_tuples


@pytest.fixture(scope="module")
def at_scale(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.table.name)
def test_refresh_pushes_start_date_filter_down_to_every_scan(
    at_scale, odd, plan_of, mart
):
    plan = plan_of(
        mart.compute(ParquetSources(at_scale, odd), mart.period.open_at(RUN_TIME))
    )
    pushed_columns = re.findall(r"PushedFilters: .*GreaterThanOrEqual\((\w+),", plan)
    assert pushed_columns == [table.time_column for table in mart.inputs]
    assert "loaded_at" not in plan


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.table.name)
def test_repair_reads_only_late_periods_and_aggregates_before_shuffle(
    at_scale, sample, plan_of, mart
):
    df, days = recompute_late_periods(
        mart,
        ParquetSources(at_scale, sample),
        DateRange(RUN_TIME.date().replace(month=3)),
    )
    plan = plan_of(df)
    pushed_columns = re.findall(r"PushedFilters: .*?GreaterThanOrEqual\((\w+),", plan)
    assert days and pushed_columns == [table.time_column for table in mart.inputs]
    post_scan_operators = re.findall(
        r"Scan(?: (?:Scan|Filter|Project|Union))* (\w+)",
        " ".join(parse_plan_operators(plan)),
    )
    assert set(post_scan_operators[:-1]) == {"HashAggregate"}


def test_repair_does_not_encode_ids_for_null_checks(at_scale, odd, plan_of):
    df, _ = recompute_late_periods(
        USAGE.monthly, ParquetSources(at_scale, odd), DateRange()
    )
    plan = plan_of(df)
    assert "unhex" in plan and not re.search(
        r"^Condition : .*unhex", plan, flags=re.MULTILINE
    )


def test_turnover_shuffles_once_and_avoids_collect_set_for_large_businesses(
    at_scale, inbox, plan_of, monkeypatch
):
    counterparties = {
        "large": ["p1", "p2", "p2", "p3", None],
        "small": ["p1", "p1", None],
        "cash": [None],
    }
    rows = [
        transaction(RUN_TIME, business_id=business, counterparty_id=party)
        for business in counterparties
        for party in counterparties[business]
    ]
    transactions_df = ParquetSources(
        at_scale, write_source_files(inbox, bank_transactions=rows)
    ).read(TRANSACTIONS)
    default_df = turnover.daily_turnover(transactions_df)
    monkeypatch.setattr(turnover, "MAX_SET_ROWS", 3)
    split_df = turnover.daily_turnover(transactions_df)
    assert [
        parse_plan_operators(plan_of(df)).count("Exchange")
        for df in (default_df, split_df)
    ] == [1, 3]
    assert collect_tuples(default_df, "business_id", "unique_counterparties") == [
        ("cash", 0),
        ("large", 3),
        ("small", 1),
    ]
    assert collect_tuples(split_df) == collect_tuples(default_df)


def test_stored_rows_are_shuffled_only_when_batch_is_too_large_to_broadcast(
    at_scale, plan_of
):
    stored_df = at_scale.range(1000)
    batch_df = at_scale.range(995, 1005)
    broadcast_df, shuffled_df = (
        Saved(batch_df, size).narrow(stored_df, ["id"])
        for size in (10, MAX_BROADCAST_KEYS + 1)
    )
    assert "Exchange" not in parse_plan_operators(
        plan_of(broadcast_df)
    ) and "Broadcast" not in plan_of(shuffled_df)
    assert broadcast_df.count() == shuffled_df.count() == 5


def test_daily_scoring_avoids_joins_and_prunes_columns(at_scale, odd, plan_of):
    plan = plan_of(detection.tx_count_anomalies(at_scale, odd))
    assert (
        "ReadSchema: struct<operation_time:timestamp,business_id:string,status:string>"
        in plan
    )
    assert parse_plan_operators(plan).count("Exchange") == 2 and "Join" not in plan


def test_rules_and_windows_share_one_scan_and_sort_per_series(at_scale, odd, plan_of):
    operators = parse_plan_operators(
        plan_of(alert_history.alert_threshold_sweep(at_scale, odd))
    )
    assert (operators.count("Window"), operators.count("Sort")) == (3, 3)


def test_top_n_per_group_is_applied_before_shuffle(at_scale, odd, plan_of):
    for job in (alert_history.alert_triage_queue, investigations.inflow_alert_drivers):
        assert re.search(r"row_number\(\), \d+, Partial", plan_of(job(at_scale, odd)))


@pytest.mark.parametrize(
    "job",
    [
        detection.alerts_with_names,
        alert_history.friction_then_usage_drop,
        dashboards.monthly_turnover_growth,
        dashboards.session_friction_attribution,
        dashboards.ticket_preceding_friction,
        dashboards.turnover_by_tariff_at_the_time,
        dashboards.funnel_benchmark_report,
        investigations.turnover_level_shifts,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_python_udf_forced_broadcast_cross_join_or_single_partition(
    at_scale, odd, plan_of, job
):
    assert not re.search(
        "Python|Pandas|Broadcast|Cartesian|SinglePartition", plan_of(job(at_scale, odd))
    )
