"""Detect bursts of client friction events in near real time.

Spark's session windows emit a run of events only after it closes, two days later, and then evict its state.
Runs are therefore persisted in a table instead. Each batch appends the runs that it starts or extends, and
these supersede any earlier runs that they contain. This allows events to arrive in any order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallywatch.functions.dates import SECONDS_PER_HOUR, seconds_before, utc_date
from tallywatch.operators.bursts import (
    MAX_GAP_SECONDS,
    filter_bursts,
    merge_runs,
    build_partial_runs,
)
from tallywatch.operators.frames import union_by_name
from tallywatch.periods import DateRange
from tallywatch.scratch import materialize, scratch_removed_after
from tallywatch.sources.store import Store
from tallywatch.sources.tables import FRICTION_BURSTS, FRICTION_RUNS
from tallywatch.streaming.control import (
    AVAILABLE_NOW,
    StreamOptions,
    check_safe_to_start,
    start,
)

# Events loaded at least this long after their event time are dropped.
MAX_LATENESS_SECONDS = 48 * SECONDS_PER_HOUR


def stream_friction_bursts(
    ux_events: DataFrame, store: Store, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the friction bursts table, including bursts that are still open. A late event can merge two runs."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_removed_after(store.spark):
            merge_event_batch(batch, batch_id, store)

    check_safe_to_start(store, FRICTION_RUNS)
    lateness_cutoff = seconds_before("loaded_at", MAX_LATENESS_SECONDS)
    on_time_events = ux_events.filter(
        f"event_time <= loaded_at AND event_time > {lateness_cutoff}"
    )
    return start(on_time_events, FRICTION_RUNS.name, store, write_batch, options)


def merge_event_batch(events: DataFrame, batch_id: int, store: Store) -> None:
    """Merge a batch into its clients' stored runs. Only runs from earlier batches are read, so retries are idempotent."""
    partial_runs = materialize(build_partial_runs(events), "pieces", store.spark)
    if not partial_runs.row_count:
        return
    earliest_end = seconds_before("min(burst_start)", MAX_GAP_SECONDS)
    lookback_range = DateRange(
        partial_runs.rows.selectExpr(utc_date(earliest_end)).first()[0]
    )
    stored_runs = partial_runs.narrow(
        store[FRICTION_RUNS].read(lookback_range).filter(f"batch_id < {batch_id}"),
        ["client_id"],
    )
    previous_runs = _drop_superseded_runs(stored_runs)
    merged_runs = materialize(
        merge_runs(union_by_name([previous_runs, partial_runs.rows])), "runs"
    ).rows

    new_runs = merged_runs.subtract(previous_runs)
    store[FRICTION_RUNS].append_unseen(
        new_runs.selectExpr("*", f"{batch_id} AS batch_id")
    )
    store[FRICTION_BURSTS].upsert(
        filter_bursts(new_runs),
        removing=filter_bursts(previous_runs.subtract(merged_runs)),
    )


def _drop_superseded_runs(stored_runs: DataFrame) -> DataFrame:
    """Drop runs that are contained in a run from a later batch."""
    window_spec = "PARTITION BY client_id ORDER BY burst_start, batch_id DESC"
    prev_max_end = f"max(burst_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached"
    current_runs = stored_runs.selectExpr("*", prev_max_end).filter(
        "reached IS NULL OR reached < burst_end"
    )
    return current_runs.select(*FRICTION_BURSTS.schema.names)
