"""Drift and change-point detection for sustained changes in a daily count that single-day checks miss.

Both operators fold over one array per entity. Its length is bounded by the number of days requested,
regardless of the underlying data volume.
"""

from pyspark.sql import DataFrame

from tallywatch import defaults
from tallywatch.functions.numbers import (
    EPSILON,
    zero_filled_stddev,
    to_wide_decimal,
    round_float_error,
)
from tallywatch.functions.sql import to_columns, let, literal
from tallywatch.periods import DateRange

# CUSUM parameters in standard deviations: the tolerated daily shortfall, and the cumulative one that raises an alarm.
DRIFT_ALLOWANCE = 0.5
DRIFT_THRESHOLD = 5.0

# Minimum segment length. A shift must also explain at least 1 / EXPLAINED_VARIANCE_DIVISOR of the variance.
MIN_SEGMENT_DAYS = 14
EXPLAINED_VARIANCE_DIVISOR = 4


def detect_cumulative_drift(
    daily: DataFrame,
    entity: str,
    count_col: str,
    date_range: DateRange,
    baseline_days: int = defaults.BASELINE_DAYS,
    min_days: int = defaults.MIN_HISTORY_DAYS,
) -> DataFrame:
    """Detect downward drift with a one-sided CUSUM that resets after each alarm.

    The first ``baseline_days`` of the range form the baseline, and the rest is monitored. Missing days count as zero.
    """
    baseline, monitored = date_range.split(baseline_days)
    baseline_value = f"IF({baseline.has_date()}, {count_col}, NULL)"
    history_aggs = to_columns(
        f"count({baseline_value}) AS active_days",
        f"sum({baseline_value}) / {baseline.days} AS baseline_mean",
        f"{zero_filled_stddev(baseline_value, baseline.days)} AS baseline_std",
        f"map_from_entries(collect_list(IF({monitored.has_date()}, struct(date, {count_col}), NULL))) AS counts",
    )
    shortfall = (
        "(baseline_mean - coalesce(try_element_at(counts, today), 0)) / baseline_std"
    )
    cusum_step = let(
        "drift",
        f"greatest(state.drift + {shortfall} - {literal(DRIFT_ALLOWANCE)}, 0D)",
        f"""IF({round_float_error("drift")} >= {literal(DRIFT_THRESHOLD)},
               struct(0D AS drift, array_append(state.alarms, struct(today AS date, drift AS drift)) AS alarms),
               struct(drift AS drift, state.alarms AS alarms))""",
    )
    alarms = f"""aggregate(
        {monitored.dates()},
        struct(0D AS drift, CAST(array() AS array<struct<date: date, drift: double>>) AS alarms),
        (state, today) -> {cusum_step}).alarms"""
    return (
        daily.filter(f"{date_range.has_date()} AND {count_col} > 0")
        .groupBy(entity)
        .agg(*history_aggs)
        .filter(f"active_days >= {min_days:d} AND baseline_std >= {EPSILON}")
        .selectExpr("*", f"posexplode({alarms}) AS (earlier_alarms, alarm)")
        .selectExpr(
            entity,
            "alarm.date",
            "earlier_alarms + 1 AS alarm_number",
            "alarm.drift",
            "baseline_mean",
            "baseline_std",
        )
    )


def detect_level_shifts(
    daily: DataFrame,
    entity: str,
    count_col: str,
    date_range: DateRange,
    min_segment_days: int = MIN_SEGMENT_DAYS,
) -> DataFrame:
    """Find the dates on which a count shifted to a new level, using binary segmentation.

    A series runs from the entity's first to its last active day, with gaps zero-filled. It is split at the
    point that explains the most variance, and each side is then split recursively. All comparisons use
    integer arithmetic, so ties are exact and resolve to the earliest date.

    Days are indexed from 0. A segment is the half-open range ``[lo, hi)`` and is split before ``mid``.
    """
    splittable_segments = f"filter(state.segments, segment -> segment.hi - segment.lo >= {2 * min_segment_days})"
    best_splits = f"""transform({splittable_segments}, segment -> struct(
        segment.lo AS lo, {_best_split_expr(min_segment_days)} AS mid, segment.hi AS hi, depth AS depth))"""
    child_segments = "array(struct(cut.lo AS lo, cut.mid AS hi), struct(cut.mid AS lo, cut.hi AS hi))"
    split_step = let(
        "accepted",
        f"filter({best_splits}, cut -> {_has_sufficient_gain_expr()})",
        f"struct(flatten(transform(accepted, cut -> {child_segments})) AS segments, concat(state.cuts, accepted) AS cuts)",
    )
    # Each split shortens a segment by at least min_segment_days, which bounds the depth.
    splits = f"""aggregate(
        sequence(1, int(ceil(size(sums) / {min_segment_days}))),
        struct(array(struct(0 AS lo, size(sums) - 1 AS hi)) AS segments,
               CAST(array() AS array<struct<lo: int, mid: int, hi: int, depth: int>>) AS cuts),
        (state, depth) -> {split_step}).cuts"""
    return (
        _compute_prefix_sums(daily.filter(date_range.has_date()), entity, count_col)
        .selectExpr("*", f"inline({splits})")
        .selectExpr(
            entity,
            "date_add(first_date, mid) AS shift_date",
            "depth",
            f"{_range_sum_expr('lo', 'mid')} / (mid - lo) AS mean_before",
            f"{_range_sum_expr('mid', 'hi')} / (hi - mid) AS mean_after",
        )
    )


def _compute_prefix_sums(daily: DataFrame, entity: str, count_col: str) -> DataFrame:
    """Compute ``sums[n]`` per entity: the ``total`` and sum of ``squares`` over its first ``n`` calendar days."""
    entity_window = f"OVER (PARTITION BY {entity} ORDER BY date)"
    running_sums = f"struct(sum({count_col}) {entity_window} AS total, sum({to_wide_decimal(count_col)} * {count_col}) {entity_window} AS squares)"
    days_to_next_row = f"coalesce(datediff(lead(date) {entity_window}, date), 1)"
    forward_filled = "flatten(transform(sort_array(collect_list(step)), step -> array_repeat(step.sums, step.days)))"
    zero_sums = f"struct(0L AS total, {to_wide_decimal('0')} AS squares)"
    return (
        daily.selectExpr(
            entity,
            "date",
            f"struct(date, {running_sums} AS sums, {days_to_next_row} AS days) AS step",
        )
        .groupBy(entity)
        .agg(
            *to_columns(
                "min(date) AS first_date",
                f"concat(array({zero_sums}), {forward_filled}) AS sums",
            )
        )
    )


def _range_sum_expr(lo: str, hi: str, field: str = "total") -> str:
    return f"(sums[{hi}].{field} - sums[{lo}].{field})"


def _split_gain_expr(lo: str, mid: str, hi: str) -> str:
    """Return SQL for the sum of squares a split explains, times the segment length, as ``contrast / weight``."""
    left_size = f"({mid} - {lo})"
    right_size = f"({hi} - {mid})"
    scaled_mean_diff = f"({_range_sum_expr(lo, mid)} * {right_size} - {_range_sum_expr(mid, hi)} * {left_size})"
    return f"struct({mid} AS mid, {to_wide_decimal(scaled_mean_diff)} * {scaled_mean_diff} AS contrast, {left_size} * {right_size} AS weight)"


def _best_split_expr(min_segment_days: int) -> str:
    candidates = (
        f"sequence(segment.lo + {min_segment_days}, segment.hi - {min_segment_days})"
    )
    gains = f"transform({candidates}, place -> {_split_gain_expr('segment.lo', 'place', 'segment.hi')})"
    higher_gain = (
        "IF(other.contrast * best.weight > best.contrast * other.weight, other, best)"
    )
    return let(
        "gains",
        gains,
        f"aggregate(gains, gains[0], (best, other) -> {higher_gain}).mid",
    )


def _has_sufficient_gain_expr() -> str:
    total = _range_sum_expr("cut.lo", "cut.hi")
    scaled_variance = f"({_range_sum_expr('cut.lo', 'cut.hi', 'squares')} * (cut.hi - cut.lo) - {to_wide_decimal(total)} * {total})"
    is_sufficient = f"gain.contrast > 0 AND gain.contrast * {EXPLAINED_VARIANCE_DIVISOR} >= {scaled_variance} * gain.weight"
    return let("gain", _split_gain_expr("cut.lo", "cut.mid", "cut.hi"), is_sufficient)
