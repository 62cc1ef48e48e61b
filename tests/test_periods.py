"""Tests for the date ranges used for refreshes, scoring and baselines."""

from datetime import date, datetime, timedelta, timezone

import pytest

from tallywatch.periods import (
    ALL_TIME,
    DateRange,
    get_baseline_window,
    recent_days,
    recent_months,
    get_scored_day,
)


def test_daily_refresh_window_covers_last_three_days_and_is_open_ended():
    assert recent_days(date(2024, 2, 15)) == DateRange(date(2024, 2, 13), None)


@pytest.mark.parametrize(
    ("run", "first"),
    [
        ("2024-02-15", "2024-01-01"),
        ("2026-04-02", "2026-03-01"),
        ("2026-04-01", "2026-02-01"),
    ],
)
def test_monthly_refresh_window_truncates_32_day_lookback_to_month_start(run, first):
    assert recent_months(date.fromisoformat(run)) == DateRange(
        date.fromisoformat(first), None
    )


def test_baseline_window_covers_30_days_before_scored_day():
    assert get_baseline_window(get_scored_day(date(2024, 2, 15))) == DateRange(
        date(2024, 1, 15), date(2024, 2, 13)
    )


def test_scored_day_uses_utc():
    moscow_time = datetime(2026, 4, 2, 1, tzinfo=timezone(timedelta(hours=3)))
    assert get_scored_day(moscow_time) == date(2026, 3, 31)
    assert get_scored_day(datetime(2026, 4, 2, 1)) == date(2026, 4, 1)


def test_expanding_a_range_preserves_unbounded_ends():
    assert ALL_TIME.with_history(30).whole_months() == ALL_TIME
    expanded = DateRange(date(2024, 1, 9), date(2024, 2, 3)).whole_months()
    assert expanded == DateRange(date(2024, 1, 1), date(2024, 2, 29))


def test_split_returns_contiguous_non_empty_ranges():
    week = DateRange.starting(date(2026, 3, 2), 7)
    assert week.split(2) == (
        DateRange(date(2026, 3, 2), date(2026, 3, 3)),
        DateRange(date(2026, 3, 4), week.last),
    )
    with pytest.raises(ValueError, match="cannot be split"):
        week.split(7)
