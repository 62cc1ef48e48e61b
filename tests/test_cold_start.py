"""Test that placeholder history stays close to the profiles, is deterministic, and never modifies real rows."""

import math
from collections import Counter

import pytest

from tallywatch.operators import cold_start as operators
from tallywatch.periods import DateRange
from tallywatch.plans import cold_start, marts, summaries
from tallywatch.plans.definitions import load_sql_definition
from tallywatch.plans.subjects import TURNOVER
from tallywatch.sources.tables import (
    DAILY_SERVICE_USAGE,
    DAILY_TURNOVER,
    PLACEHOLDER_TABLES,
)
from tallywatch.vocabulary import NIL_UUID
from tests.builders import RUN_TIME, days_ending_on, write_source_files, transaction
from tests.comparing import collect_rows, run_sql, collect_tuples

DAYS = days_ending_on("2026-04-01", 30)
DAY_FACTORS = {"ordinary": (1, 1), "slump": (0.05, 0.15), "spike": (3, 5)}


def near(value, baseline, day_factor=(1, 1), at_least=0):
    """Return whether a truncated count or rounded amount is within 25% of the baseline scaled by the day factor."""
    low = max(float(baseline) * 0.75 * day_factor[0], at_least)
    high = max(float(baseline) * 1.25 * day_factor[1], at_least)
    return (
        math.floor(low) <= value <= high
        if isinstance(value, int)
        else low - 0.01 <= value <= high + 0.01
    )


def pair_with_profiles(placeholder_df, profile_name, key_columns, source_dir):
    """Pair each placeholder row with its profile, asserting exactly one row per profile per day."""
    profiles = {
        tuple(row[name] for name in key_columns): row
        for row in run_sql(load_sql_definition(profile_name), source_dir).to_pylist()
    }
    assert collect_tuples(placeholder_df, *key_columns, "date") == [
        (*entity_key, day) for entity_key in sorted(profiles) for day in DAYS
    ]
    return [
        (row, profiles[tuple(row[name] for name in key_columns)])
        for row in collect_rows(placeholder_df)
    ]


def test_bootstrapped_turnover_matches_profile(spark, any_data):
    placeholder_df = cold_start.bootstrap_turnover(spark, any_data)
    for row, profile in pair_with_profiles(
        placeholder_df, "business_profile", ["business_id"], any_data
    ):
        tx_count, balance = row["tx_count"], float(row["balance_avg"])
        assert any(
            near(row["inflow_sum"], profile["inflow_sum"], factor)
            and near(row["outflow_sum"], profile["outflow_sum"], factor)
            and near(
                tx_count,
                profile["inflow_count"] + profile["outflow_count"],
                factor,
                at_least=1,
            )
            for factor in DAY_FACTORS.values()
        )
        assert (row["inflow_count"], row["outflow_count"]) == (
            tx_count * 55 // 100,
            tx_count * 45 // 100,
        )
        assert row["active_day"] == 1
        assert abs(row["avg_tx_amount"] - row["inflow_sum"] / tx_count) <= 0.005
        assert near(
            row["unique_counterparties"],
            profile["unique_counterparties"] or 1,
            at_least=1,
        )
        assert near(row["cash_withdrawal_sum"], profile["cash_withdrawal_sum"])
        assert near(balance, profile["balance_avg"] or 10_000)
        assert balance * 0.5 - 0.01 <= row["balance_min"] <= balance * 0.9 + 0.01
        assert (
            balance * 0.01 - 0.01 <= row["balance_volatility"] <= balance * 0.1 + 0.01
        )


def test_bootstrapped_usage_matches_profile(spark, any_data):
    placeholder_df = cold_start.bootstrap_usage(spark, any_data)
    for row, profile in pair_with_profiles(
        placeholder_df, "usage_profile", ["client_id", "service_id"], any_data
    ):
        assert any(
            near(row["session_count"], profile["session_count"] or 1, factor)
            and near(
                row["event_count"],
                profile["event_count"],
                factor,
                at_least=row["session_count"],
            )
            and near(row["tx_count"], profile["tx_count"], factor)
            and 0 <= row["tx_sum"] == round(row["tx_sum"], 2) <= 50_000 * factor[1]
            for factor in DAY_FACTORS.values()
        )
        assert near(row["cancel_count"], profile["cancel_count"])


def test_bootstrapped_friction_matches_profile(spark, any_data):
    pairs = pair_with_profiles(
        cold_start.bootstrap_friction(spark, any_data),
        "friction_profile",
        ["client_id"],
        any_data,
    )
    for row, profile in pairs:
        session_count = row["session_count"]
        completed_count = row["completed_session_count"]
        assert any(
            near(row["friction_event_count"], profile["friction_count"], factor)
            and all(
                near(row[f"{event_type}_count"], profile[event_type], factor)
                for event_type in ("rage_click", "idle", "ui_error")
            )
            for factor in DAY_FACTORS.values()
        )
        assert near(row["exit_without_action_count"], profile["exit_without"])
        assert near(session_count, profile["session_count"] or 1, at_least=1)
        assert (
            math.floor(session_count * 0.7) <= completed_count <= session_count * 0.95
        )
        assert row["funnel_success_rate"] == pytest.approx(
            completed_count / session_count, abs=0.000051
        )
        assert near(row["avg_task_duration_sec"], profile["avg_duration"] or 120)
    assert {
        (row["funnel_id"], row["is_active_day"], row["ux_tickets_count"])
        for row, _ in pairs
    } == {(NIL_UUID, 1, ticket_count) for ticket_count in (0, 1, 2)}


def test_five_percent_of_days_are_slumps_or_spikes(spark):
    count_exprs = (
        f"1000 AS {name}"
        for name in ("session_count", "event_count", "tx_count", "cancel_count")
    )
    profiles_df = spark.range(500).selectExpr(
        "string(id) AS client_id", "'s1' AS service_id", *count_exprs
    )
    session_counts = collect_tuples(
        operators.bootstrap_usage(profiles_df, DateRange(DAYS[0], DAYS[-1])),
        "session_count",
    )
    day_type_counts = Counter(
        day_type
        for (count,) in session_counts
        for day_type, factor in DAY_FACTORS.items()
        if near(count, 1000, factor)
    )
    proportions = {
        day_type: count / len(session_counts)
        for day_type, count in day_type_counts.items()
    }
    assert proportions == pytest.approx(
        {"ordinary": 0.95, "slump": 0.025, "spike": 0.025}, abs=0.005
    )


def test_random_values_depend_on_seed_and_not_on_partitioning(spark, odd):
    profile_df = summaries.business_profile(spark, odd)
    date_range = DateRange(DAYS[0], DAYS[-1])
    default_seed_rows = collect_tuples(
        operators.bootstrap_turnover(profile_df, date_range)
    )
    assert (
        collect_tuples(
            operators.bootstrap_turnover(profile_df.repartition(5), date_range)
        )
        == default_seed_rows
    )
    assert (
        collect_tuples(operators.bootstrap_turnover(profile_df, date_range, seed=7))
        != default_seed_rows
    )


def test_bootstrap_skips_mart_with_existing_history(spark, inbox, store):
    source = write_source_files(inbox, bank_transactions=[transaction("2020-01-01")])
    real_rows = collect_tuples(marts.daily_turnover(spark, source, store))
    assert (
        collect_tuples(cold_start.bootstrap_turnover(spark, source, store)) == real_rows
    )


def test_todays_rows_do_not_count_as_history_and_limit_selects_first_profiles(
    spark, inbox, store
):
    source = write_source_files(
        inbox,
        bank_transactions=[
            transaction("2026-04-02", business_id=business_id) for business_id in "cab"
        ],
    )
    marts.daily_turnover(spark, source, store)
    bootstrapped_df = cold_start.bootstrap_turnover(spark, source, store, limit=2)
    assert collect_tuples(bootstrapped_df.groupBy("business_id").count()) == [
        ("a", 31),
        ("b", 31),
        ("c", 1),
    ]


def test_end_cold_start_reconciles_all_rows_even_when_placeholder_equals_real_row(
    spark, inbox, store
):
    earlier_day = days_ending_on("2026-01-05", 1)[0]
    source = write_source_files(
        inbox,
        bank_transactions=[
            transaction(day) for day in (earlier_day, DAYS[0], DAYS[-1], DAYS[-1])
        ],
    )
    cold_start.bootstrap_turnover(spark, source, store)
    matching_placeholders_df = marts.daily_turnover(spark, source)
    for table in (DAILY_TURNOVER, PLACEHOLDER_TABLES[DAILY_TURNOVER.name]):
        store[table].upsert(matching_placeholders_df, DateRange(DAYS[0]))
    marts.refresh_turnover(spark, source, store, RUN_TIME)
    assert collect_tuples(TURNOVER.daily.stand_ins(store), "date") == [
        (day,) for day in DAYS[:-1]
    ]

    assert collect_tuples(
        cold_start.end_cold_start(spark, source, store.root).drop("mart")
    ) == [
        (earlier_day, 0, 0, 1, 0, 1, 1),
        (DAYS[0], 0, 1, 0, 0, 1, 1),
        *((day, 1, 0, 0, 0, 0, 0) for day in DAYS[1:-1]),
        (DAYS[-1], 0, 0, 0, 1, 1, 2),
    ]
    folders = store[DAILY_TURNOVER].folders()
    assert (
        cold_start.end_cold_start(spark, source, store.root)
        .filter("kept_rows != 1")
        .isEmpty()
    )
    assert store[DAILY_TURNOVER].folders() == folders


def test_end_cold_start_counts_duplicate_rows_and_null_ids(spark, inbox, store):
    rows = [
        transaction(day, business_id=business_id)
        for day in (DAYS[0], DAYS[-1])
        for business_id in ("b1", None)
    ]
    source = write_source_files(inbox, bank_transactions=rows * 2)
    cold_start.bootstrap_turnover(spark, source, store)
    marts.refresh_turnover(spark, source, store, RUN_TIME)
    placeholder_table = store[PLACEHOLDER_TABLES[DAILY_TURNOVER.name]]
    assert collect_tuples(
        placeholder_table.read(DateRange(DAYS[-1])), "business_id"
    ) == [(None,)]
    folders = placeholder_table.folders()
    marts.refresh_turnover(spark, source, store, RUN_TIME)
    assert placeholder_table.folders() == folders

    assert collect_tuples(
        cold_start.end_cold_start(spark, source, store).drop("mart")
    ) == [
        (DAYS[0], 0, 2, 0, 0, 2, 4),
        *((day, 2, 0, 0, 0, 0, 0) for day in DAYS[1:-1]),
        (DAYS[-1], 0, 0, 0, 2, 2, 4),
    ]


def test_real_rows_scans_only_days_that_differ_from_placeholder_table(
    spark, inbox, store, tmp_path
):
    source = write_source_files(inbox, bank_transactions=[transaction(DAYS[0])])
    cold_start.bootstrap_turnover(spark, source, store)
    other_source = write_source_files(
        tmp_path / "elsewhere", bank_transactions=[transaction(DAYS[-1])]
    )
    store[DAILY_TURNOVER].upsert(marts.daily_turnover(spark, other_source))

    real_df = TURNOVER.daily.real_rows(store)
    assert collect_tuples(real_df, "date") == [(DAYS[-1],)]
    assert all("year_month=202604" in file for file in real_df.inputFiles())
    assert collect_tuples(marts.daily_turnover(spark, source, store), "date") == [
        (DAYS[0],),
        (DAYS[-1],),
    ]
