"""Sessionize each client's friction events into runs and detect bursts.

A run stores only its start time, end time and counts. That is enough to merge it with other
runs later, so the raw events need not be retained.
"""

from pyspark.sql import DataFrame

from tallywatch.functions.dates import MICROS_PER_SECOND, time_slot
from tallywatch.functions.sql import to_columns, literal
from tallywatch.vocabulary import RAGE_CLICK, UI_ERROR

# A gap longer than MAX_GAP_SECONDS ends a run. A run with at least MIN_BURST_EVENTS events is a burst.
MAX_GAP_SECONDS = 120
MIN_BURST_EVENTS = 5

_COUNT_COLUMNS = ("event_count", "rage_click_count", "ui_error_count")


def build_partial_runs(ux_events: DataFrame) -> DataFrame:
    """Pre-aggregate events by client and time slot. A slot is as long as the maximum gap, so its events share a run.

    This leaves at most one row per client and slot to sort, regardless of event volume.
    """
    aggs = to_columns(
        "min(event_time) AS burst_start",
        "max(event_time) AS burst_end",
        "count(*) AS event_count",
        f"count_if(event_type = {literal(RAGE_CLICK)}) AS rage_click_count",
        f"count_if(event_type = {literal(UI_ERROR)}) AS ui_error_count",
    )
    by_slot = ux_events.groupBy(
        *to_columns("client_id", f"{time_slot('event_time', MAX_GAP_SECONDS)} AS slot")
    )
    return by_slot.agg(*aggs).drop("slot")


def merge_runs(partial_runs: DataFrame) -> DataFrame:
    """Merge each client's partial or complete runs that overlap or are at most ``MAX_GAP_SECONDS`` apart."""
    window_spec = "PARTITION BY client_id ORDER BY burst_start"
    previous_max_end = f"max(burst_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    gap_micros = f"unix_micros(burst_start) - unix_micros({previous_max_end})"
    count_aggs = (f"sum({name}) AS {name}" for name in _COUNT_COLUMNS)
    return (
        partial_runs.selectExpr(
            "*",
            f"IF({gap_micros} <= {MAX_GAP_SECONDS * MICROS_PER_SECOND}, 0, 1) AS begins",
        )
        .selectExpr("*", f"sum(begins) OVER ({window_spec}) AS run")
        .groupBy("client_id", "run")
        .agg(
            *to_columns(
                "min(burst_start) AS burst_start",
                "max(burst_end) AS burst_end",
                *count_aggs,
            )
        )
        .drop("run")
    )


def filter_bursts(runs: DataFrame) -> DataFrame:
    """Keep runs with at least ``MIN_BURST_EVENTS`` events, which indicate a struggling client."""
    return runs.filter(f"event_count >= {MIN_BURST_EVENTS}")
