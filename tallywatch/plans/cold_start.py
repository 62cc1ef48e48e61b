"""Bootstrap daily marts that have no history with synthetic placeholder rows, so detection can start immediately.

Placeholders are written only by these jobs, or on request during initial startup. Marts with any history are
skipped, and existing rows are never overwritten. Placeholders are first recorded in a separate table, so that
a backfill or ``end_cold_start`` can remove them.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallywatch.defaults import COLD_START_DAYS, SEED, default_run_time
from tallywatch.functions.sql import literal
from tallywatch.functions.text import or_blank
from tallywatch.operators import cold_start
from tallywatch.operators.frames import union_by_name
from tallywatch.periods import DateRange, get_complete_days, get_scored_day
from tallywatch.plans import summaries
from tallywatch.plans.subjects import SUBJECT_AREAS, Mart
from tallywatch.scratch import materialize
from tallywatch.session import run_concurrently
from tallywatch.sources import tables
from tallywatch.sources.readers import Source, open_sources
from tallywatch.sources.store import Store, Target, open_store

# Maximum number of profiles of each type in a limited cold start.
PROFILE_LIMITS = {"business": 200, "usage": 1000, "ux": 500, "session": 500}

# The column in each daily mart that sums to its raw row count once all placeholders are removed.
RAW_ROW_COUNT_COLUMNS = {
    tables.DAILY_TURNOVER.name: "tx_count",
    tables.DAILY_SERVICE_USAGE.name: "event_count",
    tables.DAILY_FRICTION_STATS.name: "friction_event_count",
}


@dataclass(frozen=True)
class BootstrapSpec:
    """Configuration for generating a daily mart's placeholder history."""

    table: tables.Table
    profile: Callable[[SparkSession, Source], DataFrame]
    expand: Callable[[DataFrame, DateRange, int], DataFrame]

    def fill(
        self,
        source: Source,
        store: Store,
        run_time: datetime,
        seed: int = SEED,
        limit: int | None = None,
    ) -> int:
        """Bootstrap the mart if it has no rows before the run date. Return the number of rows written."""
        mart = store[self.table]
        if not mart.read(get_complete_days(run_time)).isEmpty():
            return 0
        profile_df = self.profile(store.spark, source)
        if limit is not None:
            key_columns = [
                name for name in self.table.key if name in profile_df.columns
            ]
            profile_df = cold_start.cap_profiles(profile_df, key_columns, limit)
        date_range = DateRange.ending(get_scored_day(run_time), COLD_START_DAYS)
        placeholder_table = store[tables.PLACEHOLDER_TABLES[self.table.name]]
        placeholder_table.replace(self.expand(profile_df, date_range, seed), date_range)
        return mart.append_unseen(placeholder_table.read(date_range))


TURNOVER_BOOTSTRAP_SPEC = BootstrapSpec(
    tables.DAILY_TURNOVER, summaries.business_profile, cold_start.bootstrap_turnover
)
USAGE_BOOTSTRAP_SPEC = BootstrapSpec(
    tables.DAILY_SERVICE_USAGE, summaries.usage_profile, cold_start.bootstrap_usage
)
FRICTION_BOOTSTRAP_SPEC = BootstrapSpec(
    tables.DAILY_FRICTION_STATS,
    summaries.friction_profile,
    cold_start.bootstrap_friction,
)
BOOTSTRAP_SPECS = (
    TURNOVER_BOOTSTRAP_SPEC,
    USAGE_BOOTSTRAP_SPEC,
    FRICTION_BOOTSTRAP_SPEC,
)


def bootstrap_turnover(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    run_time: datetime | None = None,
    seed: int = SEED,
    limit: int | None = None,
) -> DataFrame:
    """Populate an empty daily turnover mart with placeholder history, and return the mart."""
    run_time = run_time or default_run_time()
    store = open_store(spark, store)
    TURNOVER_BOOTSTRAP_SPEC.fill(source, store, run_time, seed, limit)
    return store[TURNOVER_BOOTSTRAP_SPEC.table].read()


def bootstrap_usage(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    run_time: datetime | None = None,
    seed: int = SEED,
    limit: int | None = None,
) -> DataFrame:
    """Populate an empty daily service usage mart with placeholder history, and return the mart."""
    run_time = run_time or default_run_time()
    store = open_store(spark, store)
    USAGE_BOOTSTRAP_SPEC.fill(source, store, run_time, seed, limit)
    return store[USAGE_BOOTSTRAP_SPEC.table].read()


def bootstrap_friction(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    run_time: datetime | None = None,
    seed: int = SEED,
    limit: int | None = None,
) -> DataFrame:
    """Populate an empty friction mart with placeholder history, and return the mart."""
    run_time = run_time or default_run_time()
    store = open_store(spark, store)
    FRICTION_BOOTSTRAP_SPEC.fill(source, store, run_time, seed, limit)
    return store[FRICTION_BOOTSTRAP_SPEC.table].read()


def end_cold_start(spark: SparkSession, source: Source, store: Target) -> DataFrame:
    """Replace placeholder history in the three daily marts with real data, and return a reconciliation report.

    For each mart and date, the report counts placeholders removed or replaced and real rows added or retained.
    ``control_total`` is the date's number of transactions, service events or UX events after the backfill.
    """
    sources, store = open_sources(spark, source), open_store(spark, store)

    def replace_placeholders(mart: Mart) -> DataFrame:
        table = mart.table
        before_df = store[table].read()
        stored_days = store[table].days()
        real_df = mart.real_rows(store)
        if store[tables.PLACEHOLDER_TABLES[table.name]].days():
            real_df = materialize(real_df, "real").rows
        mart.backfill(sources, store, real=real_df)
        after_df = store[table].read()
        report_df = cold_start.build_replacement_report(
            before_df,
            real_df,
            after_df,
            table.key,
            RAW_ROW_COUNT_COLUMNS[table.name],
            stored_days,
        )
        return materialize(
            report_df.selectExpr(f"{literal(table.name)} AS mart", "*"), "replacements"
        ).rows

    return union_by_name(
        run_concurrently(
            spark, replace_placeholders, (subject.daily for subject in SUBJECT_AREAS)
        )
    )


def cap_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the profiles selected for a limited cold start: the first N of each type, ordered by key."""
    sources = open_sources(spark, source)
    profile_specs = {
        "business": (summaries.business_profile, ["business_id"]),
        "usage": (summaries.usage_profile, ["client_id", "service_id"]),
        "ux": (summaries.ux_profile, ["client_id"]),
        "session": (summaries.session_profile, ["client_id"]),
    }

    def select_profile_keys(profile_type: str) -> DataFrame:
        build_profile, key_columns = profile_specs[profile_type]
        capped_df = cold_start.cap_profiles(
            build_profile(spark, sources).select(*key_columns),
            key_columns,
            PROFILE_LIMITS[profile_type],
        )
        return capped_df.selectExpr(
            f"{literal(profile_type)} AS profile", f"{key_columns[0]} AS entity_id", "*"
        )

    selected_df = union_by_name(
        run_concurrently(spark, select_profile_keys, profile_specs)
    )
    return selected_df.selectExpr(
        "profile", "position", "entity_id", or_blank("service_id")
    )


def stored_history(spark: SparkSession, store: Target, run_time: datetime) -> DataFrame:
    """Count each stored daily mart's rows before the run date, and flag the marts that need bootstrapping."""
    store = open_store(spark, store)
    counts = union_by_name(
        store[spec.table]
        .read(get_complete_days(run_time))
        .selectExpr(f"{literal(spec.table.name)} AS mart", "count(*) AS history_rows")
        for spec in BOOTSTRAP_SPECS
    )
    return counts.selectExpr("*", "history_rows = 0 AS needs_fill")


def history_coverage(
    spark: SparkSession,
    source: Source,
    store: Target = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Backfill the three daily marts, and report which still have no history."""
    run_time = run_time or default_run_time()
    sources, store = open_sources(spark, source), open_store(spark, store)
    run_concurrently(
        spark, lambda subject: subject.daily.backfill(sources, store), SUBJECT_AREAS
    )
    return stored_history(spark, store, run_time)
