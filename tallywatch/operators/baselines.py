"""Per-entity baseline statistics of daily time series."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tallywatch import defaults
from tallywatch.functions.numbers import (
    deviation,
    round_float_error,
    zero_if_negligible,
)
from tallywatch.functions.sql import to_columns, let, literal
from tallywatch.periods import DateRange, get_baseline_window, get_scored_day

CLIP_SIGMA = 3.0


def format_period_label(days: int) -> str:
    """Return the period label used in stored baselines, such as ``30d``."""
    return f"{days}d"


def compute_baseline_statistics(
    daily: DataFrame,
    entity: str,
    metrics: Mapping[str, str],
    window: DateRange,
    min_days: int = defaults.MIN_HISTORY_DAYS,
) -> DataFrame:
    """Compute ``mean_<label>`` and ``std_<label>`` of each metric, per entity with at least ``min_days`` days."""
    stat_exprs = []
    for label, metric in metrics.items():
        value = f"double({metric})"
        stat_exprs += [
            f"avg({value}) AS mean_{label}",
            f"{deviation(value)} AS std_{label}",
        ]
    return (
        daily.filter(window.has_date())
        .groupBy(entity)
        .agg(*to_columns(*stat_exprs, "count(*) AS days_count"))
        .filter(f"days_count >= {min_days:d}")
    )


def compute_period_baselines(
    daily: DataFrame,
    entity: str,
    metrics: Sequence[str],
    run_time: datetime,
    periods: Sequence[int] = (defaults.BASELINE_DAYS, defaults.LONG_BASELINE_DAYS),
    min_days: int = defaults.MIN_HISTORY_DAYS,
) -> DataFrame:
    """Compute mean, standard deviation and interpolated quartiles per entity, metric and period before the scored day."""
    windows = {
        format_period_label(days): get_baseline_window(get_scored_day(run_time), days)
        for days in periods
    }
    return (
        _collect_sorted_values(daily, entity, metrics, windows, min_days)
        .selectExpr("*", f"{_summary_stats_expr('sorted')} AS norm")
        .selectExpr(
            entity,
            "baseline_period",
            "metric",
            "norm.mean AS mean_value",
            "norm.spread AS std_deviation",
            f"{_quantile_expr('sorted', 0.25)} AS p25",
            f"{_quantile_expr('sorted', 0.75)} AS p75",
            f"{literal(run_time)} AS calculated_at",
        )
    )


def compute_clipped_baselines(
    daily: DataFrame,
    entity: str,
    metrics: Sequence[str],
    window: DateRange,
    clip_sigma: float = CLIP_SIGMA,
    min_days: int = defaults.MIN_HISTORY_DAYS,
) -> DataFrame:
    """Compute mean and standard deviation with iterative sigma clipping, dropping outliers until none remain.

    Without clipping, one huge payment inflates the baseline for months and masks later anomalies.
    """
    if clip_sigma <= 1:
        raise ValueError("clip_sigma must be above 1, or every day could be dropped.")
    abs_z_score = round_float_error("abs(value - state.norm.mean) / state.norm.spread")
    clip_step = let(
        "inliers",
        f"filter(state.norm.kept, value -> {abs_z_score} < {literal(clip_sigma)})",
        f"""IF(size(inliers) = size(state.norm.kept),
               struct(state.norm AS norm, state.clips AS clips, true AS settled),
               struct({_summary_stats_expr("inliers")} AS norm, state.clips + 1 AS clips, false AS settled))""",
    )
    # Each clipping round drops at least one day, so one iteration per day guarantees convergence.
    converged_state = f"""aggregate(
        sorted,
        struct({_summary_stats_expr("sorted")} AS norm, 0 AS clips, false AS settled),
        (state, step) -> IF(state.settled OR state.norm.spread = 0, state, {clip_step}))"""
    return (
        _collect_sorted_values(
            daily, entity, metrics, {format_period_label(window.days): window}, min_days
        )
        .selectExpr("*", f"{converged_state} AS result")
        .selectExpr(
            entity,
            "metric AS metric_name",
            "bigint(size(sorted)) AS days_count",
            "bigint(size(result.norm.kept)) AS days_kept",
            "result.clips AS rounds",
            "result.norm.mean AS mean_value",
            "result.norm.spread AS std_deviation",
        )
    )


def _collect_sorted_values(
    daily: DataFrame,
    entity: str,
    metrics: Sequence[str],
    windows: Mapping[str, DateRange],
    min_days: int,
) -> DataFrame:
    """Collect a ``sorted`` array per entity, metric and labelled window, with at most one value per day."""
    day_struct = f"struct(date, {', '.join(f'double({metric}) AS {metric}' for metric in metrics)})"
    window_structs = (
        f"struct({literal(label)} AS baseline_period, filter(all_days, day -> {window.has_date('day.date')}) AS days)"
        for label, window in windows.items()
    )
    metric_structs = (
        f"struct({literal(metric)} AS metric, sort_array(days.{metric}) AS sorted)"
        for metric in metrics
    )
    return (
        daily.filter(" OR ".join(window.has_date() for window in windows.values()))
        .groupBy(entity)
        .agg(*to_columns(f"collect_list({day_struct}) AS all_days"))
        .selectExpr(entity, f"inline(array({', '.join(window_structs)}))")
        .filter(f"size(days) >= {min_days:d}")
        .selectExpr(
            entity, "baseline_period", f"inline(array({', '.join(metric_structs)}))"
        )
    )


def _summary_stats_expr(values: str) -> str:
    """Return SQL for a struct of sorted values (``kept``), their ``mean`` and population stddev (``spread``)."""
    mean = f"aggregate({values}, 0D, (total, x) -> total + x) / size({values})"
    sum_of_squares = (
        f"aggregate({values}, 0D, (total, x) -> total + (x - centre) * (x - centre))"
    )
    stddev = f"IF({values}[0] = element_at({values}, -1), 0D, sqrt({sum_of_squares} / size({values})))"
    stats_struct = f"struct({values} AS kept, centre AS mean, {zero_if_negligible('raw_spread')} AS spread)"
    return let("centre", mean, let("raw_spread", stddev, stats_struct))


def _quantile_expr(values: str, quantile: float) -> str:
    """Return SQL for a linearly interpolated quantile of a sorted array."""
    position = f"((size({values}) - 1) * {literal(quantile)})"
    lower = f"{values}[int(floor({position}))]"
    upper = f"{values}[int(ceil({position}))]"
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
