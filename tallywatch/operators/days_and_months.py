"""Daily and monthly aggregates in one DataFrame. Rows have a ``date`` if ``is_daily`` is true, otherwise a ``month``.

Grouping sets are avoided because Spark would lose the existing partitioning and shuffle the rows again.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallywatch.functions.sql import to_column_map
from tallywatch.periods import DAY, Period

PERIOD_KEY = ("is_daily", "date", "month")


def explode_periods(df: DataFrame) -> DataFrame:
    """Explode each row into a daily row with a null month and a monthly row with a null date."""
    exploded_df = df.withColumn("is_daily", expr("explode(array(true, false))"))
    return exploded_df.withColumns(
        to_column_map(
            date="IF(is_daily, date, NULL)", month="IF(is_daily, NULL, month)"
        )
    )


def build_period_measures(
    measures: Mapping[str, str],
    daily_names: Sequence[str],
    monthly_names: Sequence[str],
) -> dict[str, str]:
    """Build the daily and monthly measure expressions. A measure listed for only one period is null for the other."""
    return {
        **{name: f"IF(is_daily, {measures[name]}, NULL)" for name in daily_names},
        **{name: f"IF(is_daily, NULL, {measures[name]})" for name in monthly_names},
        **{name: measures[name] for name in daily_names if name in monthly_names},
    }


def filter_by_period(period: Period, totals_df: DataFrame) -> DataFrame:
    """Return only the daily or only the monthly rows, depending on ``period``."""
    return totals_df.filter(col("is_daily") == (period == DAY))
