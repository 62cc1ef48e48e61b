"""Data quality checks on the raw loads, and mart repairs for late-arriving rows."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallywatch.functions.sql import literal
from tallywatch.operators import quality
from tallywatch.operators.frames import create_literal_df, union_by_name
from tallywatch.operators.sieve import Sieve
from tallywatch.periods import DAY, DateRange, DaySet
from tallywatch.plans.subjects import SUBJECT_AREAS, TURNOVER, Mart, SubjectArea
from tallywatch.scratch import materialize
from tallywatch.session import run_concurrently
from tallywatch.sources import schemas, tables
from tallywatch.sources.readers import Source, Sources, open_sources
from tallywatch.sources.store import Target, open_store

# Columns that must be populated for the marts to aggregate a row correctly.
REQUIRED_COLUMNS = {
    schemas.TRANSACTIONS.name: ("amount", "direction", "status"),
    schemas.SERVICE_EVENTS.name: ("event_type",),
    schemas.UX_EVENTS.name: ("event_type",),
    schemas.SESSIONS.name: ("is_completed", "duration_sec"),
    schemas.TICKETS.name: ("is_ux_related",),
}

# Standard deviation is computed in floating point, so it can differ by a cent even when no row has changed.
UNREPORTED_MEASURES = ("balance_volatility",)


def raw_source_audit(
    spark: SparkSession, source: Source, loaded_since: date | None = None
) -> DataFrame:
    """Count late, future-dated, duplicate and incomplete rows per fact table and load date.

    With ``loaded_since``, the duplicate check scans only the event dates present in those loads.
    """
    sources = open_sources(spark, source)
    load_range = DateRange(loaded_since)

    def audit_table(table: schemas.SourceTable) -> DataFrame:
        df = sources.read(table)
        if loaded_since is not None:
            event_dates_df = df.filter(load_range.has_time("loaded_at")).selectExpr(
                DAY.of(table.time_column)
            )
            df = sources.read(
                table, DaySet(event_dates_df.selectExpr("collect_set(date)").first()[0])
            )
        audit_df = quality.audit_loads(
            df, table.time_column, REQUIRED_COLUMNS[table.name]
        )
        return audit_df.filter(load_range.has_date("load_date")).selectExpr(
            f"{literal(table.name)} AS source_table", "*"
        )

    return union_by_name(run_concurrently(spark, audit_table, schemas.FACT_TABLES))


def transaction_quarantine(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    loaded_since: date | None = None,
) -> DataFrame:
    """Write accepted and quarantined transactions to separate tables, and return the quarantined rows with a reason.

    With ``loaded_since``, only loads from that date onward are processed and returned. Earlier loads are left unchanged.
    """
    store, load_range = open_store(spark, store), DateRange(loaded_since)
    checked_df = quality.with_quarantine_reason(
        open_sources(spark, source).read(schemas.TRANSACTIONS)
    )
    outputs = [
        (tables.ACCEPTED_TRANSACTIONS, checked_df.filter("reason IS NULL")),
        (tables.QUARANTINED_TRANSACTIONS, checked_df.filter("reason IS NOT NULL")),
    ]
    run_concurrently(
        spark, lambda output: store[output[0]].replace(output[1], load_range), outputs
    )
    quarantined_df = store[tables.QUARANTINED_TRANSACTIONS].read(load_range)
    return quarantined_df.drop("counterparty_id", "is_cash_withdrawal", "balance_after")


def unregistered_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Find IDs in the fact tables that are missing from the registries, which dashboards would show without a name."""
    sources = open_sources(spark, source)
    fact_dfs = {
        table.name: df
        for table, df in zip(
            schemas.FACT_TABLES, sources.read_all(schemas.FACT_TABLES), strict=True
        )
    }
    return quality.find_unregistered_ids(
        fact_dfs, sources.read_all(schemas.REGISTRY_TABLES)
    )


def recompute_late_periods(
    mart: Mart,
    sources: Sources,
    load_range: DateRange,
    late_dfs: Sequence[DataFrame] = (),
    save_facts: bool = False,
) -> tuple[DataFrame, DaySet]:
    """Recompute the entity-periods with late rows loaded in ``load_range``, and return the mart rows and affected days.

    Only the affected days are read, and an approximate key filter drops nearly all other entities during the scan.
    The remaining rows are aggregated before the exact key join, so no raw row is shuffled on a potentially skewed ID.

    Pass each input's late rows as ``late_dfs`` to avoid scanning the sources for them. ``save_facts`` materializes
    the prefiltered rows, which is worthwhile if the aggregation reads its input several times.
    """
    period = mart.period
    entity_column = mart.table.key[0]
    late_key_dfs = (
        quality.late_periods(
            df, source_table.time_column, period, entity_column, load_range
        )
        for source_table, df in zip(
            mart.inputs, late_dfs or map(sources.read, mart.inputs), strict=True
        )
    )
    late_keys_df = materialize(
        union_by_name(late_key_dfs).distinct(), "late-periods"
    ).rows
    affected_days = period.all_days(
        late_keys_df.selectExpr(f"collect_set({period.column})").first()[0]
    )
    key_filter = Sieve.of(late_keys_df, [period.column, entity_column])
    fact_dfs = (
        key_filter.hits(df.selectExpr("*", period.of(source_table.time_column))).drop(
            period.column, source_table.id_column, "loaded_at"
        )
        for source_table, df in zip(
            mart.inputs, sources.read_all(mart.inputs, affected_days), strict=True
        )
    )
    if save_facts:
        fact_dfs = (
            materialize(df, "late-facts", compression="zstd").rows for df in fact_dfs
        )
    # Use an inner join because Spark would push a semi join below the aggregation. Use null-safe equality because plain
    # equality would push down a null check on the ID, which would pack and unpack the ID of every raw row.
    join_condition = expr(
        f"{period.column} = late_period AND {entity_column} <=> late_entity"
    )
    join_keys_df = late_keys_df.toDF("late_period", "late_entity").filter(
        "late_entity IS NOT NULL"
    )
    return (
        mart.summarise(*fact_dfs)
        .join(join_keys_df, join_condition)
        .drop(*join_keys_df.columns),
        affected_days,
    )


def _repair_marts[Result](
    sources: Sources,
    load_range: DateRange,
    repair_fn: Callable[[Mart, DataFrame, DaySet], Result],
) -> list[Result]:
    """Call ``repair_fn`` with each mart and its ``recompute_late_periods`` result. Scans each raw table for late rows once."""

    def repair_subject_area(subject: SubjectArea) -> list[Result]:
        periods = [mart.period for mart in subject.marts]
        entity_column = subject.daily.table.key[0]
        input_tables = subject.daily.inputs
        late_dfs = [
            quality.late_rows(
                sources.read(table),
                table.time_column,
                periods,
                entity_column,
                load_range,
            )
            for table in input_tables
        ]
        if subject.monthly is not None:
            late_dfs = [materialize(df, "late-rows").rows for df in late_dfs]

        def repair_mart(mart: Mart) -> Result:
            # Materialize the turnover facts: the aggregation takes up to four passes because it handles large businesses separately.
            return repair_fn(
                mart,
                *recompute_late_periods(
                    mart, sources, load_range, late_dfs, save_facts=subject is TURNOVER
                ),
            )

        return run_concurrently(sources.spark, repair_mart, subject.marts)

    return [
        result
        for subject_results in run_concurrently(
            sources.spark, repair_subject_area, SUBJECT_AREAS
        )
        for result in subject_results
    ]


def repair_late_rows(
    spark: SparkSession, source: Source, store: Target, loaded_since: date | None = None
) -> DataFrame:
    """Recompute the entity-periods affected by late rows in all five marts, and return the row count per mart.

    A nightly repair only needs to check for late rows loaded since the previous night.
    """
    sources, store = open_sources(spark, source), open_store(spark, store)

    def upsert_and_count(
        mart: Mart, recomputed_df: DataFrame, affected_days: DaySet
    ) -> tuple[str, int]:
        return mart.table.name, mart.upsert(store, recomputed_df, affected_days)

    row_counts = _repair_marts(sources, DateRange(loaded_since), upsert_and_count)
    return create_literal_df(spark, row_counts, "mart string, row_count bigint")


def repair_late_measures(
    spark: SparkSession, source: Source, store: Target, loaded_since: date | None = None
) -> DataFrame:
    """Repair all five marts as ``repair_late_rows`` does, and report the old and new value of each changed measure.

    Each mart is repaired in a single write. If the job is interrupted, a rerun repairs and reports the remaining marts.
    """
    sources, store = open_sources(spark, source), open_store(spark, store)

    def upsert_and_report(
        mart: Mart, recomputed_df: DataFrame, affected_days: DaySet
    ) -> DataFrame:
        table = mart.table
        recomputed_df = materialize(recomputed_df, "recomputed").rows
        measure_columns = [name for name in table.schema.names if name not in table.key]
        stored_df = Sieve.of(recomputed_df, table.key).hits(
            store[table].read(affected_days)
        )
        changes_df = materialize(
            quality.diff_measures(stored_df, recomputed_df, table.key, measure_columns),
            "changes",
        ).rows
        mart.upsert(
            store,
            recomputed_df,
            affected_days,
            changed=DaySet(changes_df.selectExpr("collect_set(period)").first()[0]),
        )
        report_df = changes_df.filter(~col("measure").isin(*UNREPORTED_MEASURES))
        return report_df.selectExpr(f"{literal(table.name)} AS mart", "*")

    return union_by_name(
        _repair_marts(sources, DateRange(loaded_since), upsert_and_report)
    )


def repair_late_turnover(
    spark: SparkSession, source: Source, store: Target, loaded_since: date | None = None
) -> DataFrame:
    """Repair only the daily turnover mart, and report the old and new values of each changed day."""
    mart_table = open_store(spark, store)[tables.DAILY_TURNOVER]
    recomputed_df, affected_days = recompute_late_periods(
        TURNOVER.daily, open_sources(spark, source), DateRange(loaded_since)
    )
    recomputed_df = materialize(recomputed_df, "recomputed").rows
    stored_df = Sieve.of(recomputed_df, tables.DAILY_TURNOVER.key).hits(
        mart_table.read(affected_days)
    )
    corrections_df = materialize(
        quality.turnover_corrections(stored_df, recomputed_df), "corrections"
    ).rows
    mart_table.upsert(corrections_df)
    return quality.build_correction_report(corrections_df)


def daily_monthly_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Report mismatches between the daily and monthly usage marts caused by late events that only the monthly mart includes."""
    return quality.reconcile_daily_monthly(
        open_sources(spark, source).read(schemas.SERVICE_EVENTS)
    )
