"""Cash flow and balance aggregations over each business's successful transactions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallywatch.functions.numbers import (
    to_cents,
    from_cents,
    money_mean,
    money_sum,
    unrounded_money_mean,
)
from tallywatch.functions.sql import to_column_map, to_columns, literal, alias_exprs
from tallywatch.functions.text import pack_id
from tallywatch.operators.clustering import EntitySizes, aggregate_with_packed_ids
from tallywatch.operators.days_and_months import (
    PERIOD_KEY,
    build_period_measures,
    explode_periods,
)
from tallywatch.periods import DAY, MONTH, DateRange, Period
from tallywatch.vocabulary import INFLOW, OUTFLOW, SUCCESS

IS_SUCCESSFUL = f"status = {literal(SUCCESS)}"
IS_INFLOW = f"direction = {literal(INFLOW)}"
IS_OUTFLOW = f"direction = {literal(OUTFLOW)}"
IS_CASH_WITHDRAWAL = "is_cash_withdrawal = 1"

# Maximum transactions per business for counting counterparties with collect_set, as the set must fit in one task.
MAX_SET_ROWS = 200_000

# Measure definitions shared by the daily, monthly, all-time and streaming tables.
MEASURES = {
    "inflow_sum": money_sum("amount", IS_INFLOW),
    "outflow_sum": money_sum("amount", IS_OUTFLOW),
    "inflow_count": f"count_if({IS_INFLOW})",
    "outflow_count": f"count_if({IS_OUTFLOW})",
    "tx_count": "count(*)",
    "avg_tx_amount": money_mean("amount"),
    "unique_counterparties": "count(DISTINCT counterparty_id)",
    "active_day": "1",
    "cash_withdrawal_sum": money_sum("amount", IS_CASH_WITHDRAWAL),
    "balance_avg": money_mean("balance_after"),
    "balance_min": from_cents(f"coalesce(min({to_cents('balance_after')}), 0)"),
    "balance_volatility": from_cents(
        f"coalesce(floor(stddev_pop({to_cents('balance_after')}) + 0.5), 0)"
    ),
    "avg_balance": money_mean("balance_after"),
}
DAILY_MEASURES = tuple(name for name in MEASURES if name != "avg_balance")
MONTHLY_MEASURES = (
    "inflow_sum",
    "outflow_sum",
    "tx_count",
    "avg_balance",
    "unique_counterparties",
)


def successful_transactions(transactions: DataFrame) -> DataFrame:
    """Filter to transactions with a successful status."""
    return transactions.filter(IS_SUCCESSFUL)


def business_sizes(
    transactions: DataFrame, ranges: Sequence[DateRange]
) -> list[EntitySizes]:
    """For each date range, identify the businesses with too many successful transactions for ``collect_set``."""
    range_predicates = [date_range.has_time("operation_time") for date_range in ranges]
    return EntitySizes.of_parts(
        successful_transactions(transactions),
        "business_id",
        MAX_SET_ROWS,
        range_predicates,
    )


def aggregate_turnover(
    period: Period,
    transactions: DataFrame,
    *measures: str,
    clustered: bool = False,
    sizes: EntitySizes | None = None,
) -> DataFrame:
    """Compute the named measures for each business and period with at least one successful transaction.

    With ``clustered``, a business's periods are co-located, which suits batches that span many days. Pass
    ``sizes`` from ``business_sizes`` to skip the initial pass that counts transactions.
    """
    return _aggregate_by_business(
        transactions,
        [period],
        {name: MEASURES[name] for name in measures},
        clustered,
        sizes,
    )


def _aggregate_by_business(
    transactions: DataFrame,
    periods: Sequence[Period],
    measures: Mapping[str, str],
    clustered: bool = False,
    sizes: EntitySizes | None = None,
) -> DataFrame:
    """Aggregate successful transactions by business and, optionally, by day, month or both.

    ``count(DISTINCT)`` shuffles the partial aggregates of every measure once per counterparty, then shuffles
    again. ``collect_set`` needs one shuffle of one row per group, but the set grows with the business. A first
    pass therefore finds the largest businesses, and only those use ``count(DISTINCT)``. Both methods are exact.
    """
    period_columns = {
        period.column: expr(period.of("operation_time")) for period in periods
    }
    successful_df = successful_transactions(transactions).withColumns(period_columns)

    def aggregate_measures(
        df: DataFrame, measure_exprs: Mapping[str, str] = measures
    ) -> DataFrame:
        df, period_key = (
            (explode_periods(df), PERIOD_KEY)
            if len(periods) > 1
            else (df, period_columns)
        )
        return df.groupBy(*period_key, "business_id").agg(
            *to_columns(*alias_exprs(measure_exprs))
        )

    set_based_measures = dict(measures)
    if "unique_counterparties" in measures:
        successful_df = successful_df.withColumns(
            to_column_map(counterparty_id=pack_id("counterparty_id"))
        )
        set_based_measures["unique_counterparties"] = (
            "bigint(size(collect_set(counterparty_id)))"
        )
    elif not clustered:
        return aggregate_measures(successful_df)
    sizes = sizes or EntitySizes.of(successful_df, "business_id", MAX_SET_ROWS)

    def aggregate_unskewed(df: DataFrame) -> DataFrame:
        if clustered:
            return aggregate_measures(
                sizes.clustered(df, list(period_columns)), set_based_measures
            )
        return aggregate_with_packed_ids(
            df,
            "business_id",
            lambda packed_df: aggregate_measures(packed_df, set_based_measures),
        )

    return sizes.apart(successful_df, aggregate_unskewed, aggregate_measures)


def daily_turnover(
    transactions: DataFrame, clustered: bool = False, sizes: EntitySizes | None = None
) -> DataFrame:
    """Aggregate cash flow, counterparties and balances per day and business."""
    return aggregate_turnover(
        DAY, transactions, *DAILY_MEASURES, clustered=clustered, sizes=sizes
    )


def monthly_turnover(
    transactions: DataFrame, sizes: EntitySizes | None = None
) -> DataFrame:
    """Aggregate cash flow per month and business. Distinct counts and means cannot be rolled up from daily rows."""
    return aggregate_turnover(MONTH, transactions, *MONTHLY_MEASURES, sizes=sizes)


def daily_and_monthly_turnover(transactions: DataFrame) -> DataFrame:
    """Compute the rows of both ``daily_turnover`` and ``monthly_turnover`` with one shuffle of the transactions."""
    measures = build_period_measures(MEASURES, DAILY_MEASURES, MONTHLY_MEASURES)
    return _aggregate_by_business(transactions, [DAY, MONTH], measures, clustered=True)


def business_profile(transactions: DataFrame) -> DataFrame:
    """Aggregate all-time cash flow per business. Both means are unrounded, and null if there are no values."""
    flow_measures = ("inflow_count", "outflow_count", "inflow_sum", "outflow_sum")
    measures = {
        "avg_amount": unrounded_money_mean("amount"),
        **{
            name: MEASURES[name]
            for name in (*flow_measures, "unique_counterparties", "cash_withdrawal_sum")
        },
        "balance_avg": unrounded_money_mean("balance_after"),
    }
    return _aggregate_by_business(transactions, [], measures)
