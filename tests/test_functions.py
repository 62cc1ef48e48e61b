"""Tests for the column expressions, checked against exact arithmetic in Python."""

import math
import uuid
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallywatch.functions import dates, numbers, text
from tallywatch.functions.draws import RandomDraws
from tallywatch.functions.sql import literal
from tests.builders import at, days_ending_on
from tests.comparing import collect_rows, collect_tuples

MAX_CENTS = 10**18 - 1


def evaluate(spark, *expressions):
    return list(
        collect_rows(
            spark.range(1).selectExpr(
                *(f"{e} AS c{i}" for i, e in enumerate(expressions))
            )
        )[0].values()
    )


def round_half_away_from_zero(fraction):
    return math.floor(abs(fraction) + Fraction(1, 2)) * (1 if fraction >= 0 else -1)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(), min_size=1, max_size=20))
@example(
    [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "'); DROP TABLE alerts; --",
        "line\nbreak",
        "{0}",
        "100%_",
    ]
)
def test_string_literals_round_trip(spark, strings):
    assert evaluate(spark, *map(literal, strings)) == strings


def test_non_string_literals_round_trip(spark):
    moscow_time = datetime(2026, 4, 2, 3, tzinfo=timezone(timedelta(hours=3)))
    values = [
        True,
        -3,
        2**40,
        -0.1,
        1e-9,
        -math.inf,
        date(1969, 12, 31),
        moscow_time,
        ["a", None],
    ]
    assert evaluate(spark, *map(literal, values)) == values
    assert evaluate(spark, literal(datetime(2026, 4, 2))) == [moscow_time]


amounts = st.integers(-3, 3) | st.integers(-MAX_CENTS, MAX_CENTS)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(amounts, min_size=1, max_size=12), min_size=1, max_size=20))
@example(
    [
        [1, 2],
        [-1, -2],
        [-1, 0],
        [-1, 0, 0],
        [MAX_CENTS] * 12,
        [-MAX_CENTS] * 12,
        [2**20 - 1, -(2**20)],
    ]
)
def test_money_mean_is_exact_when_sum_exceeds_64_bits(spark, groups):
    amounts_df = (
        spark.range(1)
        .selectExpr(f"posexplode({literal(groups)}) AS (number, cents)")
        .selectExpr("number", "explode(cents) AS cents")
        .selectExpr("number", f"{numbers.from_cents('cents')} AS amount")
    )
    means_df = spark.sql(
        f"SELECT number, {numbers.money_mean('amount')} FROM {{rows}} GROUP BY number",
        rows=amounts_df,
    )
    expected = [
        Decimal(round_half_away_from_zero(Fraction(sum(group), len(group)))) / 100
        for group in groups
    ]
    assert collect_tuples(means_df) == list(enumerate(expected))


def test_money_mean_just_below_half_a_cent_rounds_down(spark):
    df = spark.range(100_001).selectExpr(
        "CAST(IF(id < 50000, 0.01, 0) AS decimal(18, 2)) AS amount"
    )
    assert collect_tuples(df.selectExpr(numbers.money_mean("amount"))) == [
        (Decimal("0.00"),)
    ]


def test_ratios_round_half_away_from_zero(spark):
    cases = {
        (1, 32, 4): 0.0313,
        (107, 40, 2): 2.68,
        (-107, 40, 2): -2.68,
        (2, 3, 4): 0.6667,
        (5, 0, 2): 0.0,
    }
    ratios = (
        numbers.rounded_ratio(f"({total}L)", f"(id + {count})", scale)
        for total, count, scale in cases
    )
    assert evaluate(spark, *ratios) == list(cases.values())


def test_stddev_of_large_constant_is_zero_across_partitions(spark):
    df = spark.range(29, numPartitions=6).selectExpr("6429016488.55D + id * 0 AS value")
    assert collect_tuples(df.selectExpr(numbers.deviation("value"))) == [(0.0,)]


def test_z_score_reaches_threshold_despite_floating_point_error(spark):
    cases = [
        ("0.7D", "0.5D", "0.1D"),
        ("1D", "0D", "1e-10"),
        ("double('NaN')", "0D", "1D"),
    ]
    scores = [numbers.z_score(*case) for case in cases]
    assert evaluate(spark, *scores) == [2.0, None, None]


def test_utc_date_around_midnight_and_unix_epoch(spark):
    timestamps = ["2026-03-31 23:59:59.999999", "2026-04-01", "1969-12-31 23:59:59.5"]
    actual = evaluate(
        spark, *(dates.utc_date(literal(at(timestamp))) for timestamp in timestamps)
    )
    assert actual == [at(timestamp).date() for timestamp in timestamps]


def test_day_bitmask_counts_distinct_days_over_max_span(spark):
    days = days_ending_on("1970-01-20", dates.DAY_MASK_DAYS)
    df = spark.range(1).selectExpr(
        f"explode({literal([*days, *days[:5], None])}) AS day"
    )
    assert collect_tuples(df.selectExpr(dates.days_in_mask(dates.day_mask("day")))) == [
        (len(days),)
    ]


def test_render_template_formats_numbers(spark):
    fields = {
        "half": "2.5D",
        "tiny": "-0.04D",
        "large": "1234567890.5D",
        "share": "0.33335D",
        "word": "'drop'",
    }
    template = (
        "{word}: {half:.0f} {half:.2f} {tiny:.1f} {large:.0f} {share:.2%} it's {{done}}"
    )
    assert evaluate(spark, text.render_template(template, fields)) == [
        "drop: 3 2.50 0.0 1234567891 33.34% it's {done}"
    ]


def test_stable_uuid_is_deterministic_and_avoids_concatenation_collisions(spark):
    cases = [("'a'", "'bc'"), ("'a'", "'bc'"), ("'ab'", "'c'")]
    first_id, repeated_id, other_id = evaluate(
        spark, *(text.stable_uuid(*parts) for parts in cases)
    )
    assert first_id == repeated_id != other_id
    assert (str(uuid.UUID(first_id)), uuid.UUID(first_id).version) == (first_id, 3)


def test_random_draws_are_uniform_and_independent(spark):
    x, y = (
        RandomDraws(["id"], seed=42).uniform(label, 3, 5) for label in ("one", "other")
    )
    summary_df = spark.range(20_000).selectExpr(
        f"min({x})", f"max({x})", f"avg({x})", f"corr({x}, {y})"
    )
    min_value, max_value, mean, correlation = summary_df.first()
    assert 3 <= min_value < 3.01 and 4.99 < max_value < 5
    assert (mean, correlation) == pytest.approx((4, 0), abs=0.02)
