"""Monetary arithmetic, exact rounding and statistics that are independent of partitioning.

Monetary amounts are summed as integer cents. Decimal sums are equally exact, but Spark widens their
precision beyond what fits in a machine word, which makes aggregation much slower.
"""

MONEY_TYPE = "decimal(18, 2)"

# Differences beyond this decimal place are treated as floating-point error.
FLOAT_PRECISION_PLACES = 9
EPSILON = 1e-9

_LOW_BITS = 20


def to_money(value: str) -> str:
    """Cast a number to ``MONEY_TYPE``, rounding half cents away from zero."""
    return f"CAST({value} AS {MONEY_TYPE})"


def to_wide_decimal(int_expr: str) -> str:
    """Cast an integer to a 38-digit decimal so it can be squared without overflow."""
    return f"CAST({int_expr} AS decimal(38, 0))"


def to_cents(amount: str) -> str:
    """Convert a monetary amount to integer cents."""
    return f"bigint({amount} * 100)"


def from_cents(value: str) -> str:
    """Convert integer cents to a monetary amount."""
    return to_money(f"CAST({value} AS decimal(19, 0)) * 0.01")


def money_sum(amount: str, condition: str = "true") -> str:
    """Aggregate: the exact sum of the amounts matching a condition, or zero if there are none."""
    return from_cents(f"coalesce(sum(IF({condition}, {to_cents(amount)}, NULL)), 0)")


def money_mean(amount: str) -> str:
    """Aggregate: the exact mean, rounding half cents away from zero, or zero if there are no amounts.

    ``avg`` would round to six decimal places first, which can push a large group's mean across a half-cent
    boundary. This uses long division on the high-bit and low-bit sums instead.
    """
    high_sum, low_sum, count = *_sum_high_low_bits(amount), f"count({amount})"
    remainder = f"pmod({high_sum}, {count})"
    is_negative = f"{high_sum} + shiftright({low_sum}, {_LOW_BITS}) < 0"
    low_quotient = _rounded_quotient(
        f"shiftleft({remainder}, {_LOW_BITS}) + {low_sum}", count, half_down=is_negative
    )
    mean_cents = f"shiftleft(({high_sum} - {remainder}) DIV {count}, {_LOW_BITS}) + {low_quotient}"
    return from_cents(f"IF({count} > 0, {mean_cents}, 0)")


def unrounded_money_mean(amount: str) -> str:
    """Aggregate: the mean as a double, or null if there are no amounts."""
    high_sum, low_sum = _sum_high_low_bits(amount)
    return (
        f"try_divide({high_sum} * {2**_LOW_BITS}D + {low_sum}, count({amount}) * 100)"
    )


def _sum_high_low_bits(amount: str) -> tuple[str, str]:
    """Sum the high and low bits of the amount in cents separately.

    A single sum over all post-transaction balances of a large business would overflow 64 bits.
    """
    return (
        f"sum(shiftright({to_cents(amount)}, {_LOW_BITS}))",
        f"sum({to_cents(amount)} & {2**_LOW_BITS - 1})",
    )


def rounded_ratio(numerator: str, denominator: str, places: int) -> str:
    """Divide two integers, rounding half away from zero. Return zero if the denominator is zero."""
    magnitude = _rounded_quotient(f"abs({numerator}) * {10**places}L", denominator)
    return f"(IF({denominator} > 0, IF({numerator} < 0, -1, 1) * {magnitude}, 0) / {10**places})"


def _rounded_quotient(
    numerator: str, denominator: str, half_down: str = "false"
) -> str:
    """Round a non-negative quotient to the nearest integer."""
    return f"((({numerator}) * 2 + {denominator} - int({half_down})) DIV ({denominator} * 2))"


def round_float_error(value: str) -> str:
    """Round off floating-point error, so that 1.9999999999999998 meets a threshold of 2."""
    return f"(rint(({value}) * 1e{FLOAT_PRECISION_PLACES}) / 1e{FLOAT_PRECISION_PLACES} + 0D)"


def round_half_up(value: str, places: int) -> str:
    """Round half away from zero, even if floating-point error left the value just short of the midpoint."""
    return f"round(round({value}, {FLOAT_PRECISION_PLACES}), {places})"


def zero_if_negligible(stddev: str) -> str:
    """Return the standard deviation, or zero if it is below ``EPSILON``."""
    return f"IF({stddev} < {EPSILON}, 0D, {stddev})"


def deviation(value: str) -> str:
    """Aggregate: the population standard deviation, exactly zero if all values are equal.

    Merging partial aggregates of a large constant introduces floating-point error that would look like variance.
    """
    return f"IF(min({value}) = max({value}), 0D, {zero_if_negligible(f'stddev_pop({value})')})"


def zero_filled_stddev(count: str, num_days: int) -> str:
    """Aggregate: the population standard deviation of a daily count over ``num_days``, zero-filling missing days."""
    total = f"sum({to_wide_decimal(count)})"
    sum_of_squares = f"sum({to_wide_decimal(count)} * {count})"
    return f"(sqrt({sum_of_squares} * {num_days} - {total} * {total}) / {num_days})"


def z_score(value: str, mean: str, stddev: str) -> str:
    """Return the z-score of a value, or null if the standard deviation is negligible."""
    return f"nanvl(IF({stddev} >= {EPSILON}, {round_float_error(f'({value} - {mean}) / {stddev}')}, NULL), NULL)"
