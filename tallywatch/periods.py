"""UTC date ranges and time grains that define a run's refresh, scoring and baseline windows."""

from __future__ import annotations

import calendar
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from itertools import groupby

from tallywatch import defaults
from tallywatch.functions.dates import month_start, utc_date
from tallywatch.functions.sql import as_utc, literal

ONE_DAY = timedelta(days=1)


def midnight(day: date) -> datetime:
    """Return the timestamp at the start of a UTC day."""
    return datetime.combine(day, time.min, UTC)


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates from ``first`` to ``last``. ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def ending(cls, last: date, days: int) -> DateRange:
        """Create a range of ``days`` days that ends on ``last``."""
        return cls(last - timedelta(days=days - 1), last)

    @classmethod
    def starting(cls, first: date, days: int) -> DateRange:
        """Create a range of ``days`` days that starts on ``first``."""
        return cls(first, first + timedelta(days=days - 1))

    @property
    def days(self) -> int:
        """The number of days in the range, which must be bounded."""
        return (self.last - self.first).days + 1

    def __contains__(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (self.last or date.max)

    def with_history(self, days: int) -> DateRange:
        """Return the range extended backward by ``days`` days."""
        return DateRange(self.first and self.first - timedelta(days=days), self.last)

    def shifted(self, days: int) -> DateRange:
        """Return the range shifted forward by ``days`` days."""
        return DateRange(
            *(
                bound and bound + timedelta(days=days)
                for bound in (self.first, self.last)
            )
        )

    def whole_months(self) -> DateRange:
        """Return the range expanded to calendar month boundaries."""
        first = self.first and self.first.replace(day=1)
        last = self.last and self.last.replace(
            day=calendar.monthrange(self.last.year, self.last.month)[1]
        )
        return DateRange(first, last)

    def split(self, days: int) -> tuple[DateRange, DateRange]:
        """Split a bounded range into its first ``days`` days and the remainder. Both must be non-empty."""
        if not 0 < days < self.days:
            raise ValueError(
                f"A range of {self.days} days cannot be split after {days}."
            )
        return DateRange.starting(self.first, days), DateRange.ending(
            self.last, self.days - days
        )

    def has_date(self, column: str = "date") -> str:
        """Return a SQL predicate that filters a date column to the range."""
        return self._condition(column, lambda day: day)

    def has_time(self, column: str) -> str:
        """Return a SQL predicate that filters a timestamp column to the range and supports pushdown."""
        return self._condition(column, midnight)

    def dates(self) -> str:
        """Return a SQL expression for an array of all dates in the range, which must be bounded."""
        return f"sequence({literal(self.first)}, {literal(self.last)})"

    def _condition(
        self, column: str, to_bound: Callable[[date], date | datetime]
    ) -> str:
        predicates = []
        if self.first is not None:
            predicates.append(f"{column} >= {literal(to_bound(self.first))}")
        if self.last not in (None, date.max):
            predicates.append(f"{column} < {literal(to_bound(self.last + ONE_DAY))}")
        return f"({' AND '.join(predicates) or 'true'})"


ALL_TIME = DateRange()


class DaySet(frozenset[date]):
    """A set of UTC dates, such as those with late-arriving rows, with the same filter methods as ``DateRange``."""

    @property
    def first(self) -> date | None:
        """The earliest date, or ``None`` if the set is empty."""
        return min(self, default=None)

    @property
    def last(self) -> date | None:
        """The latest date, or ``None`` if the set is empty."""
        return max(self, default=None)

    def has_date(self, column: str = "date") -> str:
        """Return a SQL predicate that filters a date column to these dates."""
        return _or_conditions(
            date_range.has_date(column) for date_range in self._runs()
        )

    def has_time(self, column: str) -> str:
        """Return a SQL predicate that filters a timestamp column to these dates and supports pushdown."""
        return _or_conditions(
            date_range.has_time(column) for date_range in self._runs()
        )

    def whole_months(self) -> DaySet:
        """Return the set expanded to full calendar months."""
        month_lengths = {
            day.replace(day=1): calendar.monthrange(day.year, day.month)[1]
            for day in self
        }
        return DaySet(
            start + ONE_DAY * offset
            for start, length in month_lengths.items()
            for offset in range(length)
        )

    def _runs(self) -> list[DateRange]:
        groups = (
            list(group)
            for _, group in groupby(
                enumerate(sorted(self)), lambda pair: pair[1].toordinal() - pair[0]
            )
        )
        return [DateRange(group[0][1], group[-1][1]) for group in groups]


type Days = DateRange | DaySet


def _or_conditions(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions) or 'false'})"


def get_run_date(run_time: datetime | date) -> date:
    """Return the UTC date of a run."""
    return as_utc(run_time).date() if isinstance(run_time, datetime) else run_time


def get_scored_day(run_time: datetime | date) -> date:
    """Return the day that detectors score: the last complete day before the run."""
    return get_run_date(run_time) - ONE_DAY


def get_complete_days(
    run_time: datetime | date, since: date | None = None
) -> DateRange:
    """Return the range of days that are complete as of ``run_time``."""
    return DateRange(since, get_scored_day(run_time))


def get_baseline_window(day: date, days: int = defaults.BASELINE_DAYS) -> DateRange:
    """Return the trailing baseline window for ``day``, excluding ``day`` itself."""
    return DateRange.ending(day - ONE_DAY, days)


def get_scoring_window(day: date, days: int = defaults.BASELINE_DAYS) -> DateRange:
    """Return the range needed to score ``day``: its baseline window plus the day itself."""
    return DateRange.ending(day, days + 1)


def recent_days(
    run_time: datetime | date, lookback_days: int = defaults.DAILY_LOOKBACK_DAYS
) -> DateRange:
    """Return the range that a daily refresh recomputes. It has no upper bound, so future dates are included."""
    return DateRange(get_run_date(run_time) - timedelta(days=lookback_days))


def recent_months(
    run_time: datetime | date, lookback_days: int = defaults.MONTHLY_LOOKBACK_DAYS
) -> DateRange:
    """Return the range of full months that a monthly refresh recomputes, including future months."""
    return recent_days(run_time, lookback_days).whole_months()


@dataclass(frozen=True)
class Period:
    """A mart's time grain and its lookback window for late-arriving rows."""

    column: str
    first_day: Callable[[str], str]
    longest_days: int
    lookback_days: int
    open_at: Callable[[datetime | date], DateRange]

    def of(self, time_column: str) -> str:
        """Return a SQL expression that truncates a timestamp to its period start date, aliased to ``column``."""
        return f"{self.first_day(utc_date(time_column))} AS {self.column}"

    def all_days(self, start_dates: Iterable[date]) -> DaySet:
        """Expand period start dates to all dates in those periods."""
        return (
            DaySet(start_dates)
            if self.longest_days == 1
            else DaySet(start_dates).whole_months()
        )

    def loaded_while_open(self, time_column: str) -> str:
        """Return a SQL predicate matching rows loaded in time to be included in a regular refresh."""
        lookback_start = self.first_day(
            f"date_sub({utc_date('loaded_at')}, {self.lookback_days})"
        )
        return f"({utc_date(time_column)} >= {lookback_start})"


DAY = Period("date", lambda day: day, 1, defaults.DAILY_LOOKBACK_DAYS, recent_days)
MONTH = Period("month", month_start, 31, defaults.MONTHLY_LOOKBACK_DAYS, recent_months)
