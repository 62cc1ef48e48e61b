"""Change detection and point-in-time queries over archived registry snapshots.

An archive holds full snapshots of a registry, each identified by its ``snapshot_at``. Rows with the
same ID and snapshot timestamp are duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallywatch.functions.dates import utc_date, utc_midnight
from tallywatch.functions.numbers import money_sum
from tallywatch.functions.sql import to_columns, literal, alias_exprs
from tallywatch.functions.text import or_blank
from tallywatch.operators import turnover
from tallywatch.operators.frames import union_by_name
from tallywatch.periods import MONTH
from tallywatch.scratch import materialize


def diff_registry(
    registry: DataFrame, archive: DataFrame, entity_type: str
) -> DataFrame:
    """Return one row per added entity, deleted entity or changed column since the latest archived snapshot."""
    id_column, *attributes = registry.columns
    entity_id_expr = f"{id_column} AS entity_id"
    attributes_struct = (
        f"struct({', '.join(f'string({name}) AS {name}' for name in attributes)})"
    )
    latest_snapshot = archive.filter(
        col("snapshot_at") == archive.selectExpr("max(snapshot_at)").scalar()
    )
    old_values = latest_snapshot.distinct().selectExpr(
        entity_id_expr, f"{attributes_struct} AS old"
    )
    joined = old_values.join(
        registry.selectExpr(entity_id_expr, f"{attributes_struct} AS new"),
        "entity_id",
        "full",
    )

    def build_change_struct(kind: str, column: str = "") -> str:
        old, new = (
            f"{side}.{column}" if column else "string(NULL)" for side in ("old", "new")
        )
        metadata_fields = (
            f"{literal(column)} AS column_name, {literal(kind)} AS change_kind"
        )
        return f"struct({metadata_fields}, {old} AS old_value, {new} AS new_value)"

    column_changes = f"array({', '.join(build_change_struct('changed', name) for name in attributes)})"
    changes_expr = f"""CASE WHEN old IS NULL THEN array({build_change_struct("added")})
                       WHEN new IS NULL THEN array({build_change_struct("deleted")})
                       ELSE filter({column_changes}, pair -> NOT pair.old_value <=> pair.new_value) END"""
    changed_entities = joined.filter("NOT old <=> new")
    return changed_entities.selectExpr(
        f"{literal(entity_type)} AS entity_type", "entity_id", f"inline({changes_expr})"
    )


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Collapse a dimension's snapshots into numbered validity periods (SCD Type 2).

    A period ends at the first snapshot in which the entity has different attributes or is missing.
    ``valid_to`` is exclusive, and null for the current version.
    """
    id_column, *attributes = (name for name in versions.columns if name != "synced_at")
    # This window is unpartitioned, but its input has only one row per registry snapshot.
    next_snapshot_expr = "lead(synced_at) OVER (ORDER BY synced_at) AS next_read"
    snapshot_times = (
        versions.select("synced_at").distinct().selectExpr("*", next_snapshot_expr)
    )

    entity_window = f"OVER (PARTITION BY {id_column} ORDER BY synced_at)"
    attributes_struct = f"struct({', '.join(attributes)})"
    is_same_version = f"lag(next_read) {entity_window} = synced_at AND lag({attributes_struct}) {entity_window} = {attributes_struct}"
    return (
        versions.distinct()
        .join(materialize(snapshot_times, "reads").rows, "synced_at")
        .selectExpr("*", f"IF({is_same_version}, 0, 1) AS begins")
        .selectExpr("*", f"int(sum(begins) {entity_window}) AS version")
        .groupBy(id_column, "version", *attributes)
        .agg(
            *to_columns(
                "min(synced_at) AS valid_from",
                "max_by(next_read, synced_at) AS valid_to",
            )
        )
        .selectExpr(id_column, "version", "valid_from", "valid_to", *attributes)
    )


def turnover_by_tariff(transactions: DataFrame, archive: DataFrame) -> DataFrame:
    """Aggregate monthly turnover by tariff, using the business's latest snapshot as of each transaction.

    A tariff can only change at a snapshot, so transactions are pre-aggregated into intervals split at
    every snapshot and midnight. The as-of join then sees only a few rows per day, even for the largest business.
    """
    snapshot_times = (
        archive.selectExpr("snapshot_at", f"{utc_date('snapshot_at')} AS read_date")
        .distinct()
        .selectExpr(
            "*",
            "lead(snapshot_at) OVER (PARTITION BY read_date ORDER BY snapshot_at) AS next_read",
        )
    )
    operation_date = utc_date("operation_time")
    is_latest_same_day_snapshot = f"read_date = {operation_date} AND snapshot_at <= operation_time AND (next_read IS NULL OR operation_time < next_read)"
    interval_totals = (
        turnover.successful_transactions(transactions)
        .join(
            materialize(snapshot_times, "reads").rows,
            expr(is_latest_same_day_snapshot),
            "left",
        )
        .groupBy(
            *to_columns(
                "business_id",
                f"coalesce(snapshot_at, {utc_midnight(operation_date)}) AS since",
            )
        )
        .agg(
            *to_columns(
                *alias_exprs(
                    turnover.MEASURES, ["tx_count", "inflow_sum", "outflow_sum"]
                )
            )
        )
    )
    tariffs = archive.selectExpr(
        "business_id", "snapshot_at AS since", or_blank("current_tariff")
    ).distinct()

    as_of_window = "PARTITION BY business_id ORDER BY since, tx_count NULLS FIRST ROWS UNBOUNDED PRECEDING"
    measures = to_columns(
        "count(DISTINCT business_id) AS business_count",
        "sum(tx_count) AS tx_count",
        f"{money_sum('inflow_sum')} AS inflow_sum",
        f"{money_sum('outflow_sum')} AS outflow_sum",
    )
    return (
        union_by_name([interval_totals, tariffs])
        .selectExpr(
            "*", f"last(current_tariff) IGNORE NULLS OVER ({as_of_window}) AS tariff"
        )
        .filter("tx_count IS NOT NULL")
        .groupBy(*to_columns(MONTH.of("since"), or_blank("tariff")))
        .agg(*measures)
    )
