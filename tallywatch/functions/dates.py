"""UTC day, week and month expressions that are independent of the session time zone."""

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Maximum number of consecutive days that a day bitmask can represent without collisions.
DAY_MASK_DAYS = 64


def time_slot(timestamp: str, seconds: int) -> str:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return f"floor(unix_seconds({timestamp}) / {seconds})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({time_slot(timestamp, SECONDS_PER_DAY)}))"


def utc_midnight(day: str) -> str:
    """Return the timestamp of midnight UTC at the start of a date."""
    return f"timestamp_seconds(unix_date({day}) * {SECONDS_PER_DAY}L)"


def seconds_before(timestamp: str, seconds: int) -> str:
    """Subtract seconds from a timestamp. Interval arithmetic would be affected by the session time zone's DST."""
    return (
        f"timestamp_micros(unix_micros({timestamp}) - {seconds * MICROS_PER_SECOND}L)"
    )


def week_start(day: str) -> str:
    """Truncate a date to the Monday of its week."""
    return f"trunc({day}, 'week')"


def month_start(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'month')"


def day_mask(day: str) -> str:
    """Aggregate a group's distinct dates into a bitmask with one bit per date, ignoring nulls.

    The result is exact for groups spanning at most ``DAY_MASK_DAYS`` days, such as a month. Unlike a
    distinct count, it needs no second shuffle and can be stored as streaming state.
    """
    return f"bit_or(shiftleft(1L, pmod(unix_date({day}), {DAY_MASK_DAYS})))"


def days_in_mask(mask: str) -> str:
    """Count the dates in a day bitmask."""
    return f"bigint(coalesce(bit_count({mask}), 0))"
