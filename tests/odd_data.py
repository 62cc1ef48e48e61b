"""A small synthetic banking dataset with the data quality issues that the raw schemas allow.

It includes nulls, duplicates, late-arriving rows, bad timestamps, timestamps on day boundaries, orphaned
foreign keys, deliberately misspelt values, and key skew (one business and one client have over a third of
the rows). A few entities deviate from a stable baseline on the scored day, so that every rule is triggered.
"""

import random
from datetime import timedelta

from tallywatch.vocabulary import INFLOW, NIL_UUID, OUTFLOW, SUCCESS
from tests import builders
from tests.builders import at

_LAST_DAY = at("2026-04-02")
_SNAPSHOT_TIMES = [
    at("2026-02-02 03:00") + timedelta(days=7 * week) for week in range(9)
] + [at("2026-03-30 12:00")]


def _make_anomalous_entities():
    """Return rows for a client with an anomalous last day and a business whose constant activity stops that day."""
    *baseline_days, scored_day = builders.days_ending_on("2026-04-01", 31)
    client_fields = {"client_id": "regular"}
    return {
        "bank_transactions": [
            builders.transaction(day, business_id="constant") for day in baseline_days
        ],
        "service_events": [
            builders.service_event(scored_day, event_type="view", **client_fields),
            *(
                builders.service_event(day, service_id=f"s{number}", **client_fields)
                for day in baseline_days
                for number in range(3 + day.day % 2)
            ),
        ],
        "ux_sessions": [
            builders.session(
                scored_day, is_completed=0, duration_sec=900, **client_fields
            ),
            *(
                builders.session(day, duration_sec=day.day, **client_fields)
                for day in baseline_days
            ),
            builders.session(baseline_days[0], is_completed=0, **client_fields),
        ],
    }


def make_edge_case_tables(seed=1):
    """Return the rows of every raw table, keyed by table name."""
    rng = random.Random(seed)
    business_ids, client_ids = (
        [f"{prefix}{number}" for number in range(9)] for prefix in "bc"
    )
    funnel_ids = ["f1", "f1", "f2", "f3", "unlisted", NIL_UUID, None]

    def one_of(*values):
        return rng.choice(values)

    def choose_skewed_id(ids):
        return ids[0] if rng.random() < 1 / 3 else rng.choice(ids)

    def make_fact_rows(count, make_row):
        rows = []
        for _ in range(count):
            days_back = one_of(1, *[rng.randrange(33)] * 9, *[rng.randrange(125)] * 3)
            seconds = one_of(
                0, 86_399, 10_800, 43_200, 43_260, 43_320, rng.uniform(0, 86_400)
            )
            event_time = (
                _LAST_DAY - timedelta(days=days_back) + timedelta(seconds=seconds)
            )
            loaded_at = event_time + timedelta(
                hours=one_of(0, 0, 0, 1, 1, 12, 47, 48, 72, 24 * 40)
            )
            bad_timestamp = one_of(
                at("1970-01-01"),
                at("1969-12-31 23:59:59"),
                event_time + timedelta(days=200),
            )
            row = make_row(bad_timestamp if rng.random() < 0.01 else event_time) | {
                "loaded_at": loaded_at
            }
            rows += [
                row,
                *one_of(
                    *[[]] * 12,
                    [row],
                    [row | {"loaded_at": loaded_at + timedelta(days=3)}],
                ),
            ]
        return rows

    def random_amount():
        return one_of(
            None, 0, "-25.50", "0.01", "100.00", *[f"{rng.uniform(1, 900):.2f}"] * 6
        )

    def random_label():
        return one_of(None, "", "north", "north", "North ", "юг", "*")

    def make_transaction(event_time):
        return builders.transaction(
            event_time,
            business_id=choose_skewed_id(business_ids),
            amount=random_amount(),
            direction=one_of(
                INFLOW, INFLOW, INFLOW, OUTFLOW, OUTFLOW, INFLOW.upper(), "other", None
            ),
            status=one_of(*[SUCCESS] * 8, f"{SUCCESS} ", "failed", None),
            counterparty_id=one_of(
                None, "", NIL_UUID, "p1", "p2", rng.choice(business_ids)
            ),
            is_cash_withdrawal=one_of(0, 0, 0, 1, 2, None),
            balance_after=one_of(
                None, "-0.01", "-0.02", "7000000000.00", random_amount()
            ),
        )

    def make_service_event(event_time):
        event_type = one_of(
            "session_start",
            "session_start",
            "purchase",
            "cancel",
            "view",
            "Purchase",
            None,
        )
        service_id = one_of("s1", "s1", "s2", "s3", "unlisted")
        return builders.service_event(
            event_time,
            client_id=choose_skewed_id(client_ids),
            service_id=service_id,
            event_type=event_type,
            amount=random_amount(),
        )

    def make_ux_event(event_time):
        event_type = one_of(
            "rage_click",
            "idle",
            "ui_error",
            "exit_without_action",
            "back_step",
            "IDLE",
            None,
        )
        return builders.ux_event(
            event_time,
            client_id=choose_skewed_id(client_ids),
            funnel_id=one_of(*funnel_ids),
            event_type=event_type,
        )

    def make_session(event_time):
        return builders.session(
            event_time,
            client_id=choose_skewed_id(client_ids),
            funnel_id=one_of(*funnel_ids),
            is_completed=one_of(1, 1, 1, 0, 2, None),
            duration_sec=one_of(
                None, 0, -7, 60, 120, 86_400 * 3, *[rng.randrange(400)] * 4
            ),
        )

    def make_ticket(event_time):
        client_id = choose_skewed_id([*client_ids, "silent"])
        return builders.ticket(
            event_time, client_id=client_id, is_ux_related=one_of(1, 1, 0, 2, None)
        )

    def make_dimension_and_snapshots(make_row, ids, attributes):
        def make_version(entity_id):
            return make_row(
                entity_id,
                is_active=one_of(True, False, None),
                **{name: random_label() for name in attributes},
            )

        versions_by_id = {
            entity_id: [make_version(entity_id), make_version(entity_id)]
            for entity_id in [*ids[1:], "idle"]
        }
        snapshots = [
            one_of(primary, primary, alternate) | {"snapshot_at": snapshot_at}
            for snapshot_at in _SNAPSHOT_TIMES
            for primary, alternate in versions_by_id.values()
            if rng.random() < 0.8
        ]
        return [
            rng.choice(versions) for versions in list(versions_by_id.values())[1:]
        ], snapshots + snapshots[::5]

    business_rows = make_dimension_and_snapshots(
        builders.business, business_ids, ["industry", "region", "current_tariff"]
    )
    client_rows = make_dimension_and_snapshots(
        builders.client, client_ids, ["segment", "region"]
    )
    anomalous_rows = _make_anomalous_entities()
    return {
        "bank_transactions": make_fact_rows(2_000, make_transaction)
        + anomalous_rows["bank_transactions"],
        "service_events": make_fact_rows(2_000, make_service_event)
        + anomalous_rows["service_events"],
        "ux_events": make_fact_rows(1_500, make_ux_event),
        "ux_sessions": make_fact_rows(1_500, make_session)
        + anomalous_rows["ux_sessions"],
        "support_tickets": make_fact_rows(200, make_ticket),
        "business_clients": business_rows[0],
        "business_snapshots": business_rows[1],
        "retail_clients": client_rows[0],
        "retail_snapshots": client_rows[1],
        "ecosystem_services": [
            {
                "service_id": "s1",
                "service_name": "Same name",
                "service_type": "bank",
                "is_active": True,
            },
            {"service_id": "s2", "service_name": "Same name"},
            {"service_id": "s3", "service_name": " 'Quoted'\n🙂", "is_active": False},
        ],
        "funnel_definitions": [
            {
                "funnel_id": "f1",
                "funnel_name": "Pay",
                "service_id": "s1",
                "benchmark_duration_sec": 60,
            },
            {
                "funnel_id": "f2",
                "funnel_name": "Open",
                "service_id": "gone",
                "benchmark_duration_sec": 0,
            },
            {"funnel_id": "f3", "funnel_name": "Close"},
        ],
    }
