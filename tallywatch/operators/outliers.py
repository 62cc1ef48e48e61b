"""Detect daily outliers that the z-score rules miss."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallywatch import defaults
from tallywatch.functions.numbers import zero_filled_stddev, round_float_error, z_score
from tallywatch.functions.sql import to_column_map, to_columns, literal
from tallywatch.operators.baselines import format_period_label
from tallywatch.operators.series import Series
from tallywatch.periods import get_scoring_window

# Distance from each quartile to its Tukey fence, in interquartile ranges (IQR).
IQR_MULTIPLIER = 1.5

MAHALANOBIS_THRESHOLD = 3.0

# Added to each variance, so that a constant history still has an invertible covariance matrix.
COVARIANCE_RIDGE = 0.01


def detect_iqr_outliers(
    daily_df: DataFrame,
    baselines_df: DataFrame,
    entity_column: str,
    metrics: Sequence[str],
    day: date,
    period_days: int = defaults.LONG_BASELINE_DAYS,
) -> DataFrame:
    """Return the metric values on ``day`` that fall outside the Tukey fences of the baseline quartiles.

    Unlike the standard deviation, quartiles are robust to a single extreme historical value.
    """
    values_df = (
        daily_df.filter(f"date = {literal(day)}")
        .selectExpr(
            entity_column, *(f"double({metric}) AS {metric}" for metric in metrics)
        )
        .unpivot(entity_column, list(metrics), "metric", "metric_value")
    )
    period_baselines_df = baselines_df.filter(
        f"baseline_period = {literal(format_period_label(period_days))}"
    )
    # Quartiles of amounts and counts have at most four decimal places. Compare them as decimals so that
    # floating-point error cannot flag a value that is exactly on a fence.
    value, q1, q3 = (
        f"CAST({name} AS decimal(24, 4))" for name in ("metric_value", "p25", "p75")
    )
    margin = f"({q3} - {q1}) * {IQR_MULTIPLIER}"
    side_expr = f"CASE WHEN {value} > {q3} + {margin} THEN 'high' WHEN {value} < {q1} - {margin} THEN 'low' END"
    return (
        values_df.join(period_baselines_df, [entity_column, "metric"])
        .selectExpr(
            entity_column,
            "metric AS metric_name",
            "metric_value",
            "p25",
            "p75",
            f"{side_expr} AS side",
        )
        .filter(f"{q3} > {q1} AND side IS NOT NULL")
    )


def detect_multivariate_outliers(
    daily_df: DataFrame,
    entity_column: str,
    metrics: Sequence[str],
    day: date,
    window_days: int = defaults.LONG_BASELINE_DAYS,
    min_days: int = defaults.MIN_HISTORY_DAYS,
) -> DataFrame:
    """Score each entity's log-scaled metrics on ``day`` by Mahalanobis distance from its own history.

    The distance is large for an unusual combination of metrics, even if no single metric is an outlier.
    """
    num_metrics = len(metrics)
    log_exprs = [f"log1p(greatest(double({metric}), 0D))" for metric in metrics]
    history_exprs = [f"IF(date < {literal(day)}, {expr}, NULL)" for expr in log_exprs]
    deviations = (
        f"max(IF(date = {literal(day)}, {log_exprs[i]}, NULL)) - avg({history_exprs[i]}) AS gap_{i}"
        for i in range(num_metrics)
    )
    covariances = (
        f"covar_pop({history_exprs[i]}, {history_exprs[j]}) + {literal(COVARIANCE_RIDGE if i == j else 0.0)} AS cov_{i}_{j}"
        for i in range(num_metrics)
        for j in range(i, num_metrics)
    )
    stats_df = (
        daily_df.filter(get_scoring_window(day, window_days).has_date())
        .groupBy(entity_column)
        .agg(
            *to_columns(
                f"count({history_exprs[0]}) AS days_count", *deviations, *covariances
            )
        )
        .filter(f"gap_0 IS NOT NULL AND days_count >= {min_days:d}")
    )
    # Regress the pivot out of each later metric. The residuals are uncorrelated, so their standardized squares add up.
    for pivot in range(num_metrics - 1):
        residuals = {}
        for i in range(pivot + 1, num_metrics):
            slope = f"cov_{pivot}_{i} / cov_{pivot}_{pivot}"
            residuals[f"gap_{i}"] = f"gap_{i} - {slope} * gap_{pivot}"
            residuals |= {
                f"cov_{i}_{j}": f"cov_{i}_{j} - {slope} * cov_{pivot}_{j}"
                for j in range(i, num_metrics)
            }
        stats_df = stats_df.withColumns(to_column_map(**residuals))
    squared_distance = " + ".join(
        f"gap_{i} * gap_{i} / cov_{i}_{i}" for i in range(num_metrics)
    )
    distances_df = stats_df.selectExpr(
        entity_column,
        "days_count",
        f"{round_float_error(f'sqrt({squared_distance})')} AS distance",
    )
    return distances_df.selectExpr(
        "*", f"distance >= {literal(MAHALANOBIS_THRESHOLD)} AS is_outlier"
    )


def detect_inactive_entities(
    daily_df: DataFrame,
    series: Series,
    activity_column: str,
    day: date,
    window_days: int = defaults.BASELINE_DAYS,
    min_days: int = defaults.MIN_HISTORY_DAYS,
    threshold: float = defaults.THRESHOLD,
) -> DataFrame:
    """Find recently active entities with no activity on ``day``, and score how unusual that is for each.

    This baseline treats missing days as zeros, so inactivity is flagged only for entities that are rarely inactive.
    """
    baseline_aggs = to_columns(
        "count(*) AS active_days",
        "max(date) AS last_active_date",
        f"sum({activity_column}) / {window_days:d} AS baseline_mean",
        f"{zero_filled_stddev(activity_column, window_days)} AS baseline_std",
    )
    return (
        daily_df.filter(get_scoring_window(day, window_days).has_date())
        .groupBy(
            *to_columns(
                f"{literal(series.entity_type)} AS entity_type",
                f"{series.entity} AS entity_id",
            )
        )
        .agg(*baseline_aggs)
        .filter(f"last_active_date < {literal(day)} AND active_days >= {min_days:d}")
        .selectExpr(
            "*", f"{z_score('0D', 'baseline_mean', 'baseline_std')} AS deviation_sigma"
        )
        .selectExpr(
            "*",
            f"coalesce(deviation_sigma <= {literal(-threshold)}, true) AS is_unusual",
        )
    )
