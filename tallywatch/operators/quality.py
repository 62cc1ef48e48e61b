"""Data quality checks for the raw data and for the impact of late-arriving rows on the marts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallywatch.defaults import EARLIEST_PLAUSIBLE_DAY
from tallywatch.functions.dates import day_mask, days_in_mask, utc_date
from tallywatch.functions.numbers import money_sum
from tallywatch.functions.sql import to_columns, literal
from tallywatch.operators.frames import union_by_name
from tallywatch.operators.turnover import IS_INFLOW, IS_OUTFLOW, IS_SUCCESSFUL
from tallywatch.operators.usage import IS_PURCHASE, IS_SESSION_START
from tallywatch.periods import DAY, MONTH, DateRange, Period, midnight
from tallywatch.vocabulary import NIL_UUID

CORRECTION_REPORT_MEASURES = ("tx_count", "inflow_sum", "outflow_sum")

# Represents the counts, amounts and rates of every mart without loss of precision.
COMMON_MEASURE_TYPE = "decimal(24, 4)"


def audit_loads(
    facts: DataFrame, time_column: str, required: Sequence[str]
) -> DataFrame:
    """Count total, late, future-dated, duplicate and incomplete rows per load date.

    A row is incomplete if any ``required`` column is null. Rows that differ only in ``loaded_at`` are
    the same record, and every delivery after the first is a duplicate. Duplicates are counted as total
    rows minus first deliveries, which avoids sorting each record's copies.
    """
    deliveries = facts.selectExpr(
        f"{utc_date('loaded_at')} AS load_date",
        "true AS is_row",
        f"NOT {DAY.loaded_while_open(time_column)} AS is_late",
        f"{time_column} > loaded_at AS is_future",
        f"{' OR '.join(f'{name} IS NULL' for name in required)} AS is_incomplete",
    )
    first_deliveries = (
        facts.groupBy(*(name for name in facts.columns if name != "loaded_at"))
        .agg(*to_columns(f"{utc_date('min(loaded_at)')} AS load_date"))
        .selectExpr("load_date", "true AS is_first")
    )
    counts = to_columns(
        "count(is_row) AS row_count",
        "count_if(is_late) AS late_rows",
        "count_if(is_future) AS future_rows",
        "count(is_row) - count(is_first) AS repeated_rows",
        "count_if(is_incomplete) AS incomplete_rows",
    )
    return (
        union_by_name([deliveries, first_deliveries]).groupBy("load_date").agg(*counts)
    )


def with_quarantine_reason(transactions: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first validation check the row fails, or null if it is valid.

    The checks catch rows that the marts would miscount or assign to the wrong period.
    """
    reason = f"""CASE WHEN operation_time > loaded_at THEN 'future_time'
                      WHEN operation_time < {literal(midnight(EARLIEST_PLAUSIBLE_DAY))} THEN 'unset_time'
                      WHEN status IS NULL THEN 'missing_status'
                      WHEN NOT {IS_SUCCESSFUL} THEN NULL
                      WHEN ({IS_INFLOW} OR {IS_OUTFLOW}) IS NOT TRUE THEN 'unknown_direction'
                      WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount'
                      WHEN balance_after IS NULL THEN 'missing_balance' END"""
    return transactions.selectExpr("*", f"{reason} AS reason")


def find_unregistered_ids(
    facts: Mapping[str, DataFrame], registries: Sequence[DataFrame]
) -> DataFrame:
    """Return fact table IDs missing from their registry, with row counts and first and last load times.

    Each registry's first column is matched against the fact columns of the same name. Null IDs are
    ignored, as is a nil ``funnel_id``, because a row does not have to belong to a funnel.
    """
    id_columns = [registry.columns[0] for registry in registries]
    registered_ids = union_by_name(
        registry.selectExpr(f"{literal(name)} AS id_column", f"{name} AS id_value")
        for name, registry in zip(id_columns, registries, strict=True)
    )

    def unpivot_ids(table: str) -> DataFrame:
        map_entries = ", ".join(
            f"{literal(name)}, {name}"
            for name in id_columns
            if name in facts[table].columns
        )
        explode_expr = f"explode(map({map_entries})) AS (id_column, id_value)"
        return facts[table].selectExpr(
            f"{literal(table)} AS source_table", explode_expr, "loaded_at"
        )

    id_stats = (
        union_by_name(map(unpivot_ids, facts))
        .filter(
            f"id_value IS NOT NULL AND NOT (id_column = 'funnel_id' AND id_value = {literal(NIL_UUID)})"
        )
        .groupBy("source_table", "id_column", "id_value")
        .agg(
            *to_columns(
                "count(*) AS row_count",
                "min(loaded_at) AS first_loaded",
                "max(loaded_at) AS last_loaded",
            )
        )
    )
    return id_stats.join(
        registered_ids, ["id_column", "id_value"], "left_anti"
    ).selectExpr(*id_stats.columns)


def late_rows(
    facts: DataFrame,
    time_column: str,
    periods: Sequence[Period],
    entity: str,
    load_range: DateRange,
) -> DataFrame:
    """Filter to rows that are late for any of ``periods``, keeping only the columns ``late_periods`` needs."""
    is_on_time = " AND ".join(
        period.loaded_while_open(time_column) for period in periods
    )
    return facts.filter(
        f"{load_range.has_time('loaded_at')} AND NOT ({is_on_time})"
    ).select(time_column, entity, "loaded_at")


def late_periods(
    facts: DataFrame,
    time_column: str,
    period: Period,
    entity: str,
    load_range: DateRange,
) -> DataFrame:
    """Return the period and entity of each row loaded within ``load_range`` after its period's last refresh."""
    late_facts = facts.filter(
        f"{load_range.has_time('loaded_at')} AND NOT {period.loaded_while_open(time_column)}"
    )
    return late_facts.selectExpr(period.of(time_column), entity)


def turnover_corrections(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return recomputed daily turnover rows that are new or whose ``tx_count`` differs from the stored value.

    Each row includes its upsert ``action`` and the main stored measures as ``old_*`` columns.
    """
    join_key = ["date", "business_id"]
    old_values = stored.selectExpr(
        *join_key, *(f"{name} AS old_{name}" for name in CORRECTION_REPORT_MEASURES)
    )
    return (
        recomputed.join(old_values, join_key, "left")
        .filter("NOT old_tx_count <=> tx_count")
        .selectExpr("*", "IF(old_tx_count IS NULL, 'insert', 'update') AS action")
    )


def build_correction_report(corrections: DataFrame) -> DataFrame:
    """Select the old and new values from ``turnover_corrections`` side by side."""
    value_exprs = (
        expr
        for name in CORRECTION_REPORT_MEASURES
        for expr in (f"old_{name}", f"{name} AS new_{name}")
    )
    return corrections.selectExpr("date", "business_id", "action", *value_exprs)


def diff_measures(
    stored: DataFrame,
    recomputed: DataFrame,
    key: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return one row per changed measure of each recomputed mart row, with the old and new values.

    ``key`` lists the entity column, an optional service or funnel column, and the period column. If a key
    is missing from ``stored``, its ``action`` is an insert and all of its old values are null.
    """
    entity, *detail_columns, period = key
    old_values = stored.selectExpr(
        *key, "true AS was_stored", *(f"{name} AS old_{name}" for name in measures)
    )
    measure_structs = (
        f"""struct({literal(name)} AS measure,
                   CAST(old_{name} AS {COMMON_MEASURE_TYPE}) AS old_value,
                   CAST({name} AS {COMMON_MEASURE_TYPE}) AS new_value)"""
        for name in measures
    )
    comparison = recomputed.join(old_values, list(key), "left").selectExpr(
        f"{period} AS period",
        f"{entity} AS entity_id",
        f"{detail_columns[0] if detail_columns else literal('')} AS detail_id",
        "IF(was_stored, 'update', 'insert') AS action",
        f"inline(array({', '.join(measure_structs)}))",
    )
    changes = comparison.filter("NOT old_value <=> new_value")
    return changes.select(
        "period",
        "entity_id",
        "detail_id",
        "measure",
        "action",
        "old_value",
        "new_value",
    )


def reconcile_daily_monthly(events: DataFrame) -> DataFrame:
    """Return the months in which the daily and monthly usage marts disagree, per client and service.

    The marts can diverge because the daily one has an earlier cutoff for late-arriving rows.
    """

    def build_measure_exprs(period: Period) -> dict[str, str]:
        is_on_time = period.loaded_while_open("event_time")
        return {
            "active_days": days_in_mask(
                day_mask(f"IF({is_on_time}, {utc_date('event_time')}, NULL)")
            ),
            "sessions": f"count_if({is_on_time} AND {IS_SESSION_START})",
            "tx_sum": money_sum("amount", f"{is_on_time} AND {IS_PURCHASE}"),
        }

    daily = build_measure_exprs(DAY)
    monthly = build_measure_exprs(MONTH)
    measure_pairs = (
        (f"{daily[name]} AS daily_{name}", f"{monthly[name]} AS monthly_{name}")
        for name in daily
    )
    return (
        events.groupBy(*to_columns(MONTH.of("event_time"), "client_id", "service_id"))
        .agg(*to_columns(*(measure for pair in measure_pairs for measure in pair)))
        .filter(" OR ".join(f"daily_{name} != monthly_{name}" for name in daily))
    )
