"""Tests for chunked ranking and interval aggregation against brute-force results."""

import random

import pytest

from tallywatch.operators.attribution import session_friction_attribution
from tallywatch.operators.frames import create_literal_df
from tallywatch.operators.running import rank_descending, aggregate_over_intervals
from tallywatch.sources.schemas import SESSIONS, UX_EVENTS
from tests.builders import make_df, session, ux_event
from tests.comparing import collect_tuples


@pytest.mark.parametrize("group", [["kind"], []])
def test_rank_handles_ties_and_mixed_signs(spark, group):
    rng = random.Random(1)
    values = (
        [0.0] * 40
        + [round(rng.uniform(-3, 3), 2) for _ in range(200)]
        + [1e15, 1e15 + 1, -1e15]
    )
    rows = [(rng.choice("aab"), value) for value in values]
    ranked_df = rank_descending(
        create_literal_df(spark, rows, "kind string, value double"),
        group,
        "value",
        "rank",
    )
    expected = [
        (
            kind,
            value,
            1
            + sum(
                other > value
                for other_kind, other in rows
                if not group or other_kind == kind
            ),
        )
        for kind, value in rows
    ]
    assert collect_tuples(ranked_df) == sorted(expected)


@pytest.mark.parametrize("chunk_seconds", [1, 7, 3600])
def test_interval_totals_are_independent_of_chunk_size(spark, chunk_seconds):
    rng = random.Random(2)
    timestamps = [half_seconds * 500_000 for half_seconds in range(-40, 40)]
    events = [
        (rng.choice("aab"), rng.choice(timestamps), rng.randrange(1, 4))
        for _ in range(100)
    ]
    intervals = {
        (rng.choice("abc"), *sorted(rng.choices(timestamps, k=2))) for _ in range(150)
    }
    intervals |= {("a", ts, ts) for ts in timestamps}

    totals_df = aggregate_over_intervals(
        create_literal_df(spark, intervals, "key string, opens bigint, closes bigint"),
        create_literal_df(
            spark, events, "key string, moment bigint, weight bigint"
        ).selectExpr("*", "moment AS seen"),
        "key",
        sums=["weight"],
        latest=["seen"],
        chunk_seconds=chunk_seconds,
    )
    expected = []
    for key, start, end in sorted(intervals):
        matches = [
            (ts, weight)
            for event_key, ts, weight in events
            if event_key == key and start <= ts <= end
        ]
        expected.append(
            (
                key,
                start,
                end,
                sum(weight for _, weight in matches),
                max(matches, default=[None])[0],
            )
        )
    assert (
        collect_tuples(
            totals_df.selectExpr(
                "key", "opens", "closes", "weight", "IF(weight > 0, seen, NULL)"
            )
        )
        == expected
    )


def test_max_duration_session_matches_all_later_events(spark):
    sessions_df = make_df(
        spark, SESSIONS, [session("2026-01-01", duration_sec=2**63 - 1)]
    )
    events_df = make_df(
        spark,
        UX_EVENTS,
        map(ux_event, ["2025-12-31 23:59:59", "2026-01-01", "2030-01-01"]),
    )
    assert collect_tuples(session_friction_attribution(sessions_df, events_df)) == [
        ("f1", 2, 1, 1, 2, 1.0)
    ]
