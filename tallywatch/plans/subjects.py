"""The three reporting subject areas, each linking its raw tables, marts and daily series."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from tallywatch.functions.sql import literal
from tallywatch.operators import friction, turnover, usage
from tallywatch.operators.clustering import EntitySizes
from tallywatch.operators.days_and_months import filter_by_period
from tallywatch.operators.frames import (
    find_mismatched_days,
    union_by_name,
    null_safe_anti_join,
)
from tallywatch.operators.series import (
    FRICTION_SERIES,
    FUNNEL_SERIES,
    TURNOVER_SERIES,
    USAGE_SERIES,
    Series,
)
from tallywatch.periods import ALL_TIME, DAY, MONTH, DateRange, Days, DaySet, Period
from tallywatch.scratch import Saved, materialize, scratch_removed_after
from tallywatch.session import run_concurrently
from tallywatch.sources import tables
from tallywatch.sources.readers import Sources
from tallywatch.sources.schemas import (
    SERVICE_EVENTS,
    SESSIONS,
    TICKETS,
    TRANSACTIONS,
    UX_EVENTS,
    SourceTable,
    conform_to_schema,
)
from tallywatch.sources.store import Store, StoredTable


@dataclass(frozen=True)
class Mart:
    """A persisted table that aggregates raw tables by period."""

    table: tables.Table
    period: Period
    inputs: tuple[SourceTable, ...]
    summarise: Callable[..., DataFrame]

    def compute(
        self, sources: Sources, dates: Days = ALL_TIME, clustered: bool = False
    ) -> DataFrame:
        """Compute the mart's rows for whole periods directly from the raw tables.

        With ``clustered``, a daily mart is clustered by entity. Monthly marts benefit more from partial aggregation.
        """
        raw_dfs = sources.read_all(self.inputs, dates)
        return (
            self.summarise(*raw_dfs, clustered=True)
            if clustered and self.period == DAY
            else self.summarise(*raw_dfs)
        )

    def backfill(
        self,
        sources: Sources,
        store: Store,
        date_range: DateRange = ALL_TIME,
        real: DataFrame | None = None,
    ) -> int:
        """Recompute whole periods and drop their cold-start placeholders. Return the number of rows recomputed.

        If the ``real_rows`` of these periods are already materialized, pass them as ``real`` to skip the lookup.
        """
        return self.store_backfill(
            store, self.compute(sources, date_range, clustered=True), date_range, real
        )

    def store_backfill(
        self,
        store: Store,
        df: DataFrame,
        date_range: DateRange,
        real: DataFrame | None = None,
    ) -> int:
        """Write the recomputed rows of a ``backfill`` and return their count."""
        mart = store[self.table]
        if (placeholders := self._invented(store, date_range)) is None:
            return mart.upsert(df, date_range)
        with scratch_removed_after(store.spark):
            df, row_count = materialize(df, "recomputed")
            if real is None:
                real = materialize(self.real_rows(store, date_range), "real").rows
            real_days = self._days_of(real)
            on_real_days = self.table.dated_in(real_days)
            retained_df = materialize(
                null_safe_anti_join(real, df.filter(on_real_days), self.table.key),
                "staying",
            ).rows
            merged_df = conform_to_schema(
                union_by_name([df, retained_df]), self.table.name, self.table.schema
            )
            # All other days are new or contain only placeholders, so they are written without a comparison.
            changed = find_mismatched_days(
                merged_df.filter(on_real_days), mart.read(real_days), self.table.day()
            )
            mart.replace(merged_df, date_range, keeping=DaySet(real_days - changed))
            placeholders.replace(df.limit(0), date_range)
        return row_count

    def refresh(
        self,
        sources: Sources,
        store: Store,
        run_time: datetime | date,
        loaded_since: datetime | None = None,
    ) -> int:
        """Recompute the periods still open to late data, optionally only those with rows loaded since ``loaded_since``."""
        dates = self.period.open_at(run_time)
        if loaded_since is not None and not (
            dates := self._days_with_loads(sources, dates, loaded_since)
        ):
            return 0
        return self.upsert(store, self.compute(sources, dates), dates, whole_days=True)

    def upsert(
        self,
        store: Store,
        df: DataFrame,
        dates: Days,
        changed: DaySet | None = None,
        whole_days: bool = False,
    ) -> int:
        """Upsert real rows for the given days, delete their keys from the placeholder table and return the row count.

        See ``StoredTable.upsert`` for ``changed`` and ``whole_days``. Placeholders disable ``whole_days``, because
        the real rows are then only part of a day.
        """
        mart = store[self.table]
        key = list(self.table.key)
        if (placeholders := self._invented(store, dates)) is None:
            return mart.upsert(df, dates, changed=changed, whole_days=whole_days)
        with scratch_removed_after(store.spark):
            df = materialize(df, "recomputed").rows
            row_count = mart.upsert(df, dates, changed=changed)
            flagged_df = placeholders.read(dates).join(
                df.selectExpr(*key, "true AS is_overtaken"), key, "left"
            )
            flagged_df = materialize(flagged_df, "stand-ins", compression="zstd").rows
            if affected_days := self._days_of(flagged_df.filter("is_overtaken")):
                placeholders.replace(
                    flagged_df.filter("is_overtaken IS NULL"), affected_days
                )
        return row_count

    def stand_ins(self, store: Store, dates: Days = ALL_TIME) -> DataFrame:
        """Return the stored rows that are cold-start placeholders.

        Rows are matched to the placeholder table on all columns, because a job may have stopped between
        overwriting a row and deleting its placeholder entry.
        """
        stored_df = store[self.table].read(dates)
        placeholders = self._invented(store, dates)
        return (
            stored_df.limit(0)
            if placeholders is None
            else stored_df.intersect(placeholders.read(dates))
        )

    def real_rows(self, store: Store, dates: Days = ALL_TIME) -> DataFrame:
        """Return the stored non-placeholder rows, anti-joining only the days that differ from the placeholder table."""
        mart = store[self.table]
        placeholders = self._invented(store, dates)
        if placeholders is None:
            return mart.read(dates)
        mismatched_days = find_mismatched_days(
            mart.read(dates), placeholders.read(dates), self.table.day()
        )
        return null_safe_anti_join(
            mart.read(mismatched_days),
            placeholders.read(mismatched_days),
            self.table.schema.names,
        )

    def _days_of(self, df: DataFrame) -> DaySet:
        return DaySet(df.selectExpr(f"collect_set({self.table.day()})").first()[0])

    def _days_with_loads(
        self, sources: Sources, date_range: DateRange, since: datetime
    ) -> DaySet:
        """Return all days of the periods with rows loaded at or after ``since``. Scans only the two time columns."""
        periods_df = union_by_name(
            df.filter(f"loaded_at >= {literal(since)}").selectExpr(
                self.period.of(table.time_column)
            )
            for table, df in zip(
                self.inputs, sources.read_all(self.inputs, date_range), strict=True
            )
        )
        return self.period.all_days(
            periods_df.selectExpr(f"collect_set({self.period.column})").first()[0]
        )

    def _invented(self, store: Store, dates: Days) -> StoredTable | None:
        """Return the mart's placeholder table, or ``None`` if there are no placeholders on the given days."""
        table = tables.PLACEHOLDER_TABLES.get(self.table.name)
        return (
            store[table] if table is not None and store[table].folders(dates) else None
        )


@dataclass(frozen=True)
class SubjectArea:
    """A daily mart, an optional monthly mart, and the series that a detector derives from the daily mart.

    ``summarise_both`` returns the rows of both marts in one DataFrame, each with either a date or a month.
    ``entity_sizes`` computes ``sizes`` for several date ranges at once, so that each mart need not count its own.
    """

    name: str
    detector: str
    series: Series
    daily: Mart
    monthly: Mart | None = None
    roll_up: Callable[[DataFrame], DataFrame] | None = None
    summarise_both: Callable[..., DataFrame] | None = None
    entity_sizes: Callable[..., list[EntitySizes]] | None = None

    @property
    def marts(self) -> tuple[Mart, ...]:
        """The subject area's marts, daily first."""
        return (self.daily, self.monthly) if self.monthly else (self.daily,)

    def backfill(
        self,
        sources: Sources,
        store: Store,
        marts: Sequence[Mart],
        date_range: DateRange,
    ) -> dict[str, int]:
        """Backfill the given marts that belong to this subject area. Daily and monthly marts share a single shuffle."""
        selected_marts = [mart for mart in self.marts if mart in marts]
        if len(selected_marts) < 2 or self.summarise_both is None:
            return {
                mart.table.name: mart.backfill(sources, store, date_range)
                for mart in selected_marts
            }

        def write_mart(mart: Mart) -> tuple[str, int]:
            mart_df = filter_by_period(mart.period, combined_df).select(
                *mart.table.schema.names
            )
            return mart.table.name, mart.store_backfill(store, mart_df, date_range)

        with scratch_removed_after(store.spark):
            totals_df = self.summarise_both(
                *sources.read_all(self.daily.inputs, date_range)
            )
            sorted_df = totals_df.sortWithinPartitions(
                "is_daily", *self.daily.table.key, MONTH.column
            )
            combined_df = materialize(sorted_df, self.name, compression="zstd").rows
            return dict(run_concurrently(store.spark, write_mart, selected_marts))

    def refresh(
        self,
        sources: Sources,
        store: Store,
        run_time: datetime | date,
        monthly: bool = True,
        loaded_since: datetime | None = None,
    ) -> int:
        """Refresh the subject area's marts, or only the daily one. Return the number of rows recomputed."""
        marts = self.marts if monthly else [self.daily]
        sources = sources.for_several_reads(
            self.daily.inputs, marts[-1].period.open_at(run_time)
        )
        if monthly and loaded_since is None and self.entity_sizes is not None:
            return self._refresh_with_shared_sizes(sources, store, run_time)
        return sum(
            run_concurrently(
                store.spark,
                lambda mart: mart.refresh(sources, store, run_time, loaded_since),
                marts,
            )
        )

    def series_from(self, mart_df: DataFrame) -> DataFrame:
        """Derive the daily series from rows of the daily mart.

        A client has at most one mart row per day and service or funnel, regardless of event volume,
        so a single shuffle by client can serve both the roll-up and the downstream scoring.
        """
        return (
            self.roll_up(mart_df.repartition(self.series.entity))
            if self.roll_up
            else mart_df
        )

    def _refresh_with_shared_sizes(
        self, sources: Sources, store: Store, run_time: datetime | date
    ) -> int:
        """Refresh both marts using a single count of the raw rows, since the open months include the open days."""
        date_ranges = [mart.period.open_at(run_time) for mart in self.marts]
        mart_inputs = run_concurrently(
            store.spark,
            lambda dates: sources.read_all(self.daily.inputs, dates),
            date_ranges,
        )

        def refresh_mart(
            task: tuple[Mart, DateRange, list[DataFrame], EntitySizes],
        ) -> int:
            mart, date_range, raw_dfs, sizes = task
            return mart.upsert(
                store,
                mart.summarise(*raw_dfs, sizes=sizes),
                date_range,
                whole_days=True,
            )

        tasks = zip(
            self.marts,
            date_ranges,
            mart_inputs,
            self.entity_sizes(*mart_inputs[-1], date_ranges),
            strict=True,
        )
        return sum(run_concurrently(store.spark, refresh_mart, tasks))


TURNOVER = SubjectArea(
    "turnover",
    detector="turnover_detector",
    series=TURNOVER_SERIES,
    daily=Mart(tables.DAILY_TURNOVER, DAY, (TRANSACTIONS,), turnover.daily_turnover),
    monthly=Mart(
        tables.MONTHLY_TURNOVER, MONTH, (TRANSACTIONS,), turnover.monthly_turnover
    ),
    summarise_both=turnover.daily_and_monthly_turnover,
    entity_sizes=turnover.business_sizes,
)
USAGE = SubjectArea(
    "service_usage",
    detector="usage_drop_detector",
    series=USAGE_SERIES,
    roll_up=usage.usage_across_services,
    daily=Mart(
        tables.DAILY_SERVICE_USAGE, DAY, (SERVICE_EVENTS,), usage.daily_service_usage
    ),
    monthly=Mart(
        tables.MONTHLY_SERVICE_USAGE,
        MONTH,
        (SERVICE_EVENTS,),
        usage.monthly_service_usage,
    ),
    summarise_both=usage.daily_and_monthly_service_usage,
)
FRICTION = SubjectArea(
    "friction",
    detector="friction_detector",
    series=FRICTION_SERIES,
    roll_up=friction.friction_across_funnels,
    daily=Mart(
        tables.DAILY_FRICTION_STATS,
        DAY,
        (UX_EVENTS, SESSIONS, TICKETS),
        friction.daily_friction_stats,
    ),
)

SUBJECT_AREAS = (TURNOVER, USAGE, FRICTION)
MARTS = tuple(mart for subject in SUBJECT_AREAS for mart in subject.marts)


def backfill_marts(
    sources: Sources,
    store: Store,
    marts: Sequence[Mart] = MARTS,
    date_range: DateRange = ALL_TIME,
) -> dict[str, int]:
    """Backfill whole periods of several marts concurrently. Return the number of rows recomputed, by table name."""
    results = run_concurrently(
        store.spark,
        lambda subject: subject.backfill(sources, store, marts, date_range),
        SUBJECT_AREAS,
    )
    return {name: count for row_counts in results for name, count in row_counts.items()}


def get_subject_area(series: Series) -> SubjectArea:
    """Return the subject area whose mart the series is derived from."""
    return (
        FRICTION
        if series == FUNNEL_SERIES
        else next(subject for subject in SUBJECT_AREAS if subject.series == series)
    )


def read_series_from_mart(
    store: Store, series: Series, date_range: DateRange, entities: Saved | None = None
) -> DataFrame:
    """Read a daily series from its stored mart, scanning only ``date_range`` and optionally filtering by entity."""
    subject = get_subject_area(series)
    df = store[subject.daily.table].read(date_range)
    df = df if entities is None else entities.narrow(df, [series.entity])
    return (
        friction.aggregate_friction_across_clients(df)
        if series == FUNNEL_SERIES
        else subject.series_from(df)
    )


def build_series_from_raw(
    sources: Sources,
    series: Series,
    date_range: DateRange = ALL_TIME,
    clustered: bool = False,
) -> DataFrame:
    """Build a daily series from the raw tables, as if the marts were complete. Use ``clustered`` for long date ranges."""
    if series in (FRICTION_SERIES, FUNNEL_SERIES):
        # No metric depends on tickets, so they are not read.
        ux_events_df, sessions_df = sources.read_all([UX_EVENTS, SESSIONS], date_range)
        if series == FUNNEL_SERIES:
            return friction.funnel_daily_health(ux_events_df, sessions_df)
        return FRICTION.series_from(
            friction.join_ux_sessions(ux_events_df, sessions_df, clustered)
        )
    subject = get_subject_area(series)
    return subject.series_from(subject.daily.compute(sources, date_range, clustered))
