"""Forecast each business's daily transactions as its recent level times its weekly seasonality.

The fitted model is a table with one row per business, so it is built, stored and joined like any other table.
"""

from datetime import date

from pyspark.sql import DataFrame

from tallywatch.defaults import MIN_HISTORY_DAYS
from tallywatch.functions.numbers import round_float_error
from tallywatch.functions.sql import to_columns, literal
from tallywatch.periods import DateRange

HORIZON_DAYS = 14
FLAT_MEAN_DAYS = 28

# Half-lives of the exponential decay weights: short for the level, long for the weekly seasonality.
HALF_LIFE_DAYS = 7
PATTERN_HALF_LIFE_DAYS = 56

# Daily counts are capped at this multiple of the business's median active day, so spikes do not skew the forecast.
SPIKE_CAP_MULTIPLIER = 3.0

# Pseudo-count added to each weekday, which shrinks the weekday factors of low-volume businesses towards 1.
WEEKDAY_PRIOR_WEIGHT = 3


def fit_forecast(
    daily_counts: DataFrame, cutoff: date, spike_cap: float = SPIKE_CAP_MULTIPLIER
) -> DataFrame:
    """Fit the level and weekday factors of each recently active business, using all days before the cutoff.

    An infinite ``spike_cap`` disables capping.
    """
    seasonal_weight = f"pow(0.5D, age / {PATTERN_HALF_LIFE_DAYS})"
    weighted_median = f"percentile(tx_count, 0.5, ceil(1000 * {seasonal_weight})) OVER (PARTITION BY business_id)"
    capped = f"least(tx_count, {literal(float(spike_cap))} * {weighted_median} + 1)"
    decayed = f"capped * {seasonal_weight}"
    weekday_factors = (
        f"(sum(IF(weekday(date) = {day}, {decayed}, 0)) + {WEEKDAY_PRIOR_WEIGHT}) / (sum({decayed}) / 7 + {WEEKDAY_PRIOR_WEIGHT})"
        for day in range(7)
    )
    level_weight = f"pow(0.5D, age / {HALF_LIFE_DAYS})"
    aggregations = to_columns(
        f"count_if(age <= {FLAT_MEAN_DAYS}) AS active_days",
        f"sum(IF(age <= {FLAT_MEAN_DAYS}, tx_count, 0)) / {FLAT_MEAN_DAYS} AS flat_mean",
        f"array({', '.join(weekday_factors)}) AS weekday_factors",
        f"sum(capped * {level_weight}) AS weighted_count",
        "max(age) AS oldest_age",
    )
    # The denominator includes days with no transactions, starting from the business's first active day.
    weekday_factor = f"weekday_factors[weekday(date_sub({literal(cutoff)}, age))]"
    weighted_days = f"aggregate(sequence(1, oldest_age), 0D, (total, age) -> total + {weekday_factor} * {level_weight})"
    return (
        daily_counts.selectExpr("*", f"datediff({literal(cutoff)}, date) AS age")
        .filter("age > 0")
        .selectExpr("*", f"{capped} AS capped")
        .groupBy("business_id")
        .agg(*aggregations)
        .filter(f"active_days >= {MIN_HISTORY_DAYS}")
        .selectExpr(
            "business_id",
            f"weighted_count / {weighted_days} AS level",
            "weekday_factors",
            "flat_mean",
        )
    )


def predict_daily_counts(
    model: DataFrame, daily_counts: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return the predicted and actual counts for each business in the model and each date in the range.

    The prediction is the median of a Poisson distribution with the expected count, which minimizes absolute error.
    """
    expected = "level * weekday_factors[weekday(date)]"
    predicted = f"double(floor({round_float_error(f'{expected} + 1 / 3')}))"
    return (
        model.selectExpr("*", f"explode({date_range.dates()}) AS date")
        .join(
            daily_counts.filter(date_range.has_date()), ["business_id", "date"], "left"
        )
        .selectExpr(
            "business_id",
            "date",
            "coalesce(tx_count, 0) AS actual",
            "flat_mean",
            f"{predicted} AS predicted",
        )
    )
