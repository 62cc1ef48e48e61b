"""Score daily metrics against their rolling baselines.

Each scoring function takes a daily series and rules on its metrics, and returns one row per entity,
day and rule with enough history. Missing days are not treated as zeros: they are neither scored nor
included in a baseline.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallywatch.functions.numbers import deviation, z_score, zero_if_negligible
from tallywatch.functions.sql import to_column_map, to_columns, literal
from tallywatch.operators.rules import Rule, group_rules_by_series, get_max_window_days
from tallywatch.operators.series import Series
from tallywatch.periods import DateRange, get_baseline_window, get_scoring_window

# Minimum absolute z-score for each severity, in ascending order.
SEVERITY_THRESHOLDS = {"low": 0.0, "medium": 2.5, "high": 3.0, "critical": 4.0}

# Score columns, in output order.
SCORE_COLUMNS = (
    "metric_value",
    "baseline_mean",
    "baseline_std",
    "deviation_sigma",
    "severity",
)

_STATISTICS = ("days", "value", "mean", "spread")


def classify_severity(sigma: str) -> str:
    """Return a SQL expression that maps a z-score of either sign to a severity, or to null if the z-score is null."""
    cases = (
        f"WHEN abs({sigma}) >= {literal(threshold)} THEN {literal(name)}"
        for name, threshold in SEVERITY_THRESHOLDS.items()
    )
    return f"CASE {' '.join(reversed(list(cases)))} END"


def score_day(daily: DataFrame, rules: Sequence[Rule], day: date) -> DataFrame:
    """Score a single day, computing its values and baselines in one aggregation to avoid a join."""
    series = _get_single_series(rules)

    def build_statistics(rule: Rule) -> list[str]:
        baseline_value = f"IF({get_baseline_window(day, rule.window_days).has_date()}, double({rule.metric}), NULL)"
        current_value = f"IF(date = {literal(day)}, double({rule.metric}), NULL)"
        return [
            f"count({baseline_value})",
            f"max({current_value})",
            f"avg({baseline_value})",
            deviation(baseline_value),
        ]

    entity_stats = (
        daily.filter(get_scoring_window(day, get_max_window_days(rules)).has_date())
        .groupBy(series.entity)
        .agg(
            *to_columns(
                *_build_rule_statistic_exprs(rules, build_statistics),
                f"{literal(day)} AS date",
            )
        )
    )
    return _unpivot_rule_scores(entity_stats, series, rules)


def score_days(
    daily: DataFrame,
    rules: Sequence[Rule],
    date_range: DateRange,
    same_weekday: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score every day in ``date_range`` in one pass, equivalent to calling ``score_day`` for each day.

    With ``same_weekday``, the baseline includes only days on the same weekday as the scored day.
    ``keep`` lists the series columns to pass through.
    """
    series = _get_single_series(rules)
    partition_key = (
        f"{series.entity}, pmod(day_number, 7)" if same_weekday else series.entity
    )

    def build_statistics(rule: Rule) -> list[str]:
        # Use a RANGE frame, because a ROWS frame would reach too far back when days are missing.
        frame = f"RANGE BETWEEN {rule.window_days:d} PRECEDING AND 1 PRECEDING"
        baseline_window = (
            f"OVER (PARTITION BY {partition_key} ORDER BY day_number {frame})"
        )
        value = f"double({rule.metric})"
        return [
            f"count(1) {baseline_window}",
            value,
            f"avg({value}) {baseline_window}",
            f"stddev_pop({value}) {baseline_window}",
        ]

    daily_stats = (
        daily.filter(date_range.with_history(get_max_window_days(rules)).has_date())
        .selectExpr("*", "unix_date(date) AS day_number")
        .selectExpr(
            "date",
            series.entity,
            *keep,
            *_build_rule_statistic_exprs(rules, build_statistics),
        )
        .filter(date_range.has_date())
    )
    return _unpivot_rule_scores(daily_stats, series, rules, keep)


def filter_breaches(scores: DataFrame) -> DataFrame:
    """Return the scores that breach their rule's threshold. Thresholds are inclusive."""
    return scores.filter(
        "deviation_sigma <= lower_limit OR deviation_sigma >= upper_limit"
    )


def _get_single_series(rules: Sequence[Rule]) -> Series:
    distinct_series = list(group_rules_by_series(rules))
    if len(distinct_series) != 1:
        raise ValueError(
            f"Rules scored together must watch one series, not {[series.name for series in distinct_series]}."
        )
    return distinct_series[0]


def _build_rule_statistic_exprs(
    rules: Sequence[Rule], build_statistics: Callable[[Rule], list[str]]
) -> list[str]:
    return [
        f"{expression} AS {name}_{index}"
        for index, rule in enumerate(rules)
        for name, expression in zip(_STATISTICS, build_statistics(rule), strict=True)
    ]


def _unpivot_rule_scores(
    statistics: DataFrame,
    series: Series,
    rules: Sequence[Rule],
    keep: Sequence[str] = (),
) -> DataFrame:
    def build_score_struct(index: int, rule: Rule) -> str:
        day_count, value, mean, stddev = (f"{name}_{index}" for name in _STATISTICS)
        return f"""struct(
            {literal(rule.alert_type)} AS anomaly_type,
            {literal(rule.metric)} AS metric_name,
            {literal(rule.window_days)} AS window_days,
            {literal(rule.limits[0])} AS lower_limit,
            {literal(rule.limits[1])} AS upper_limit,
            {value} IS NOT NULL AND {day_count} >= {literal(rule.min_days)} AS is_scored,
            {day_count} AS days_count,
            {value} AS metric_value,
            {mean} AS baseline_mean,
            {zero_if_negligible(stddev)} AS baseline_std,
            {z_score(value, mean, stddev)} AS deviation_sigma)"""

    scores = statistics.selectExpr(
        "date",
        f"{literal(series.entity_type)} AS entity_type",
        f"{series.entity} AS entity_id",
        *keep,
        f"inline(array({', '.join(build_score_struct(index, rule) for index, rule in enumerate(rules))}))",
    )
    severity = to_column_map(severity=classify_severity("deviation_sigma"))
    return scores.filter("is_scored").drop("is_scored").withColumns(severity)
