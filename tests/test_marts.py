"""Tests for mart aggregations on small hand-computed cases, and for which rows a refresh or repair rewrites."""

from datetime import date
from decimal import Decimal

import pytest

from tallywatch.operators.friction import client_daily_friction
from tallywatch.operators.usage import client_daily_usage
from tallywatch.plans import marts, quality
from tallywatch.plans.definitions import load_sql_definition
from tallywatch.plans.quality import (
    repair_late_rows,
    repair_late_turnover,
    transaction_quarantine,
)
from tallywatch.plans.subjects import MARTS
from tallywatch.sources import tables
from tallywatch.vocabulary import NIL_UUID, OUTFLOW
from tests.builders import (
    at,
    write_source_files,
    service_event,
    session,
    ticket,
    transaction,
    ux_event,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_tuples,
)

MART_RUN_TIME = at("2024-02-15 12:00")
FEBRUARY = date(2024, 2, 1)
THE_13TH = date(2024, 2, 13)
THE_14TH = date(2024, 2, 14)


def test_turnover(spark, inbox, store):
    rows = [
        transaction("2024-02-14 09:00", amount=100, balance_after=1100),
        transaction(
            "2024-02-14 10:00", amount=50, counterparty_id="p2", balance_after=1150
        ),
        transaction(
            THE_14TH,
            amount=30,
            direction=OUTFLOW,
            counterparty_id=None,
            is_cash_withdrawal=1,
            balance_after=1120,
        ),
        transaction(
            "2024-02-14 12:00", amount=20, direction="other", balance_after=1100
        ),
        transaction(
            "2024-02-14 13:00", amount=999, status="failed", counterparty_id="p9"
        ),
        transaction(
            "2024-02-13 00:00",
            amount=10,
            direction=OUTFLOW,
            counterparty_id="p3",
            balance_after=1000,
        ),
        transaction("2024-02-12 23:59:59", amount=40, balance_after=1010),
        transaction("2023-12-31 23:59:59", amount=70),
    ]
    assert collect_tuples(
        marts.refresh_turnover(
            spark,
            write_source_files(inbox, bank_transactions=rows),
            store,
            MART_RUN_TIME,
        )
    ) == [
        (THE_13TH, "b1", 0, 10, 0, 1, 1, 10, 1, 1, 0, 1000, 1000, 0),
        (
            THE_14TH,
            "b1",
            150,
            30,
            2,
            1,
            4,
            50,
            2,
            1,
            30,
            Decimal("1117.50"),
            1100,
            Decimal("20.46"),
        ),
    ]
    assert collect_tuples(store[tables.MONTHLY_TURNOVER].read()) == [
        (FEBRUARY, "b1", 190, 40, 6, 1080, 3)
    ]


def test_service_usage(spark, inbox, store):
    rows = [
        service_event("2024-02-14 09:00"),
        service_event("2024-02-14 09:01", event_type="purchase", amount="12.50"),
        service_event("2024-02-14 09:02", event_type="purchase"),
        service_event("2024-02-14 09:03", event_type="cancel", amount="12.50"),
        service_event("2024-02-14 10:00", event_type="click", service_id="s2"),
        service_event("2024-02-01 08:00"),
    ]
    daily_df = marts.refresh_service_usage(
        spark, write_source_files(inbox, service_events=rows), store, MART_RUN_TIME
    )
    assert collect_tuples(daily_df) == [
        (THE_14TH, "c1", "s1", 1, 4, 12.5, 2, 1),
        (THE_14TH, "c1", "s2", 0, 1, 0.0, 0, 0),
    ]
    assert collect_tuples(client_daily_usage(daily_df)) == [(THE_14TH, "c1", 1, 2)]
    assert collect_tuples(store[tables.MONTHLY_SERVICE_USAGE].read()) == [
        (FEBRUARY, "c1", "s1", 2, 2, 12.5, 1),
        (FEBRUARY, "c1", "s2", 1, 0, 0.0, 1),
    ]


def test_friction(spark, inbox, store):
    source = write_source_files(
        inbox,
        ux_events=[
            ux_event(THE_14TH),
            ux_event(THE_14TH, event_type="other"),
            ux_event(THE_14TH, event_type="idle", funnel_id=None),
        ],
        ux_sessions=[
            session(THE_14TH, duration_sec=10),
            session(THE_14TH, duration_sec=20),
            session(THE_14TH, duration_sec=40, is_completed=0),
            session(THE_14TH, duration_sec=None, funnel_id="f2"),
        ],
        support_tickets=[
            ticket(THE_14TH),
            ticket(THE_14TH, is_ux_related=0),
            ticket(THE_14TH, client_id="c2"),
        ],
    )
    friction_df = marts.refresh_friction(spark, source, store, MART_RUN_TIME)
    assert collect_tuples(friction_df) == [
        (THE_14TH, "c1", NIL_UUID, 1, 0, 1, 0, 0, 0, 0, 0.0, 0.0, 1, 1),
        (THE_14TH, "c1", "f1", 2, 1, 0, 0, 0, 3, 2, 0.6667, 23.33, 1, 1),
        (THE_14TH, "c1", "f2", 0, 0, 0, 0, 0, 1, 1, 1.0, 0.0, 1, 1),
    ]
    assert collect_tuples(client_daily_friction(friction_df))[0][2:] == pytest.approx(
        (3, 1.6667 / 3, 23.33 / 3)
    )


def test_refresh_includes_late_rows_for_open_periods_only(spark, inbox, store):
    days = ["2023-12-20", "2024-02-01", "2024-02-13"]
    marts.backfill(
        spark,
        write_source_files(inbox, bank_transactions=[transaction(day) for day in days]),
        store,
    )
    source = write_source_files(
        inbox,
        bank_transactions=[
            transaction(day, loaded_at=MART_RUN_TIME) for day in [*days, "2025-01-01"]
        ],
    )

    for _ in range(2):
        daily_df = marts.refresh_turnover(spark, source, store, MART_RUN_TIME)
        assert [count for _, count in collect_tuples(daily_df, "date", "tx_count")] == [
            1,
            1,
            2,
            1,
        ]
        monthly_df = store[tables.MONTHLY_TURNOVER].read()
        assert [
            count for _, count in collect_tuples(monthly_df, "month", "tx_count")
        ] == [1, 4, 1]


def test_date_range_backfill_recomputes_whole_months(spark, inbox, store):
    rows = [
        transaction(day)
        for day in ("2024-01-31", "2024-02-01", "2024-02-29", "2024-03-01")
    ]
    report_df = marts.backfill(
        spark,
        write_source_files(inbox, bank_transactions=rows),
        store,
        THE_13TH,
        THE_14TH,
    )
    assert collect_tuples(report_df.filter("row_count > 0")) == [
        ("daily_turnover", 2),
        ("monthly_turnover", 1),
    ]
    assert collect_tuples(
        store[tables.MONTHLY_TURNOVER].read(), "month", "tx_count"
    ) == [(FEBRUARY, 2)]


def test_repair_matches_full_recompute_and_is_idempotent(spark, inbox, store):
    on_time_rows = [
        transaction(FEBRUARY),
        transaction(FEBRUARY, business_id="b2", loaded_at="2024-02-03 23:59:59"),
    ]
    marts.daily_turnover(
        spark, write_source_files(inbox, bank_transactions=on_time_rows), store
    )
    late_rows = [
        transaction(
            FEBRUARY,
            amount=5,
            counterparty_id="p2",
            balance_after=7,
            loaded_at="2024-02-04",
        ),
        transaction("2024-01-05", direction=OUTFLOW, loaded_at=MART_RUN_TIME),
        transaction(
            FEBRUARY, business_id="b2", status="failed", loaded_at=MART_RUN_TIME
        ),
    ]
    source = write_source_files(inbox, bank_transactions=late_rows)

    assert collect_tuples(repair_late_turnover(spark, source, store)) == [
        (date(2024, 1, 5), "b1", "insert", None, 1, None, 0, None, 10),
        (FEBRUARY, "b1", "update", 1, 2, 10, 15, 0, 0),
    ]
    repaired_table = store[tables.DAILY_TURNOVER]
    assert collect_tuples(repaired_table.read()) == collect_tuples(
        marts.daily_turnover(spark, source)
    )
    dirs_before_rerun = repaired_table.folders()
    assert repair_late_turnover(spark, source, store).isEmpty()
    assert repaired_table.folders() == dirs_before_rerun


def test_repair_of_all_marts_recomputes_only_keys_with_newly_loaded_late_rows(
    spark, inbox, store
):
    old_date = date(2023, 11, 5)
    earlier_load_time = "2024-02-01"
    initial_rows = {
        "bank_transactions": [
            transaction(old_date),
            transaction(old_date, business_id="b2", loaded_at=earlier_load_time),
        ],
        "service_events": [
            service_event(FEBRUARY),
            service_event(FEBRUARY, client_id="c2"),
        ],
        "ux_events": [ux_event(old_date)],
        "ux_sessions": [session(old_date, funnel_id="f2")],
    }
    marts.backfill(spark, write_source_files(inbox, **initial_rows), store)
    source = write_source_files(
        inbox,
        bank_transactions=[
            transaction(old_date, counterparty_id="p2", loaded_at=MART_RUN_TIME)
        ],
        service_events=[service_event(old_date, loaded_at=MART_RUN_TIME)],
        support_tickets=[ticket(old_date, loaded_at=MART_RUN_TIME)],
    )
    recomputed_counts = dict(
        collect_tuples(repair_late_rows(spark, source, store, loaded_since=THE_14TH))
    )
    assert recomputed_counts == {mart.table.name: 1 for mart in MARTS} | {
        "daily_friction_stats": 2
    }
    for mart in MARTS:
        assert_matches_sql(
            store[mart.table].read(), load_sql_definition(mart.table.name), source
        )


def test_repair_rerun_after_interruption_reports_each_remaining_measure_change(
    spark, inbox, store, stopped_while_writing
):
    initial_rows = {
        "ux_events": [ux_event(FEBRUARY)],
        "ux_sessions": [session(FEBRUARY, funnel_id="f2")],
    }
    marts.daily_friction_stats(spark, write_source_files(inbox, **initial_rows), store)
    source = write_source_files(
        inbox,
        bank_transactions=[transaction("2023-11-05", loaded_at=MART_RUN_TIME)],
        support_tickets=[
            ticket(FEBRUARY, loaded_at=MART_RUN_TIME),
            ticket(FEBRUARY, client_id="c2", loaded_at=MART_RUN_TIME),
        ],
    )
    with stopped_while_writing(tables.DAILY_FRICTION_STATS):
        quality.repair_late_measures(spark, source, store)

    write_source_files(
        inbox, service_events=[service_event(FEBRUARY, loaded_at=MART_RUN_TIME)]
    )
    inserted_measures = {
        "cancel_count": 0,
        "event_count": 1,
        "session_count": 1,
        "tx_count": 0,
        "tx_sum": 0,
    }
    assert collect_tuples(quality.repair_late_measures(spark, source, store.root)) == [
        (
            "daily_friction_stats",
            FEBRUARY,
            "c1",
            "f1",
            "ux_tickets_count",
            "update",
            0,
            1,
        ),
        (
            "daily_friction_stats",
            FEBRUARY,
            "c1",
            "f2",
            "ux_tickets_count",
            "update",
            0,
            1,
        ),
        *(
            (
                "daily_service_usage",
                FEBRUARY,
                "c1",
                "s1",
                measure,
                "insert",
                None,
                value,
            )
            for measure, value in inserted_measures.items()
        ),
    ]
    assert quality.repair_late_measures(spark, source, store).isEmpty()
    # The service event is not late at the monthly grain, so the regular refresh handles that month.
    assert store[tables.MONTHLY_SERVICE_USAGE].read().isEmpty()
    marts.refresh_monthly_service_usage(spark, source, store, MART_RUN_TIME)
    for mart in MARTS:
        assert assert_matches_sql(
            store[mart.table].read(), load_sql_definition(mart.table.name), source
        )


def test_repair_counts_duplicate_rows_and_skips_null_entity_ids(spark, inbox, store):
    late_fields = {"time": "2023-11-05", "loaded_at": MART_RUN_TIME}
    source = write_source_files(
        inbox,
        bank_transactions=[
            transaction(**late_fields),
            transaction(**late_fields, business_id=None),
        ]
        * 2,
        service_events=[
            service_event(**late_fields),
            service_event(**late_fields, client_id=None),
        ]
        * 2,
    )
    report_df = quality.repair_late_measures(spark, source, store)
    counts_df = report_df.filter(
        "measure IN ('tx_count', 'session_count') AND new_value > 0"
    )
    assert collect_tuples(counts_df, "entity_id", "new_value") == [
        ("b1", 2),
        ("b1", 2),
        ("c1", 2),
        ("c1", 2),
    ]


def test_repair_corrects_balance_volatility_without_reporting_it(spark, inbox, store):
    source = write_source_files(
        inbox, bank_transactions=[transaction(FEBRUARY, loaded_at=MART_RUN_TIME)]
    )
    expected_df = marts.daily_turnover(spark, source)
    mart = store[tables.DAILY_TURNOVER]
    mart.append(expected_df.withColumn("balance_volatility", expected_df.balance_avg))
    assert quality.repair_late_measures(spark, source, store).isEmpty()
    assert collect_tuples(mart.read()) == collect_tuples(expected_df)


def test_accepted_and_quarantined_rows_reconcile_with_input_after_rerun(
    spark, odd, store
):
    for _ in range(2):
        transaction_quarantine(spark, odd, store)
    accepted_df = store[tables.ACCEPTED_TRANSACTIONS].read()
    quarantined_df = store[tables.QUARANTINED_TRANSACTIONS].read()
    input_rows = run_sql("SELECT * FROM bank_transactions", odd).to_pylist()
    assert_same_rows(
        collect_rows(accepted_df) + collect_rows(quarantined_df.drop("reason")),
        input_rows,
    )


def test_repair_compares_stored_rows_only_for_keys_with_late_data(
    spark, inbox, store, monkeypatch
):
    source = write_source_files(
        inbox,
        bank_transactions=[
            transaction(THE_13TH, business_id=business_id) for business_id in "abcdefgh"
        ],
    )
    marts.daily_turnover(spark, source, store)
    write_source_files(
        inbox,
        bank_transactions=[
            transaction(THE_13TH, business_id="c", loaded_at="2024-03-01")
        ],
    )
    original_fn = quality.quality.turnover_corrections
    captured_args = []
    monkeypatch.setattr(
        quality.quality,
        "turnover_corrections",
        lambda *args: captured_args.extend(args) or original_fn(*args),
    )
    report_df = repair_late_turnover(spark, source, store)
    assert collect_tuples(report_df, "business_id", "old_tx_count", "new_tx_count") == [
        ("c", 1, 2)
    ]
    assert collect_tuples(captured_args[0], "business_id") == [("c",)]
