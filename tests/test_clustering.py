"""Test that multi-day batches cluster rows by entity and match unclustered aggregation."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name

from tallywatch.operators import clustering, turnover
from tallywatch.plans.alert_log import log_past_alerts
from tallywatch.plans.subjects import FRICTION, SUBJECT_AREAS, TURNOVER
from tallywatch.sources.readers import ParquetSources
from tallywatch.sources.schemas import TRANSACTIONS
from tallywatch.sources.store import Store, StoredTable
from tests.builders import (
    RUN_TIME,
    days_ending_on,
    write_source_files,
    make_df,
    service_event,
    session,
    ticket,
    transaction,
    ux_event,
)
from tests.comparing import collect_tuples

parametrize_daily_marts = pytest.mark.parametrize(
    "mart", [area.daily for area in SUBJECT_AREAS], ids=lambda mart: mart.table.name
)


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    """Return sources with one hot key and three small ones, with broadcast joins and partition coalescing disabled."""
    shuffle_session = spark.newSession()
    shuffle_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffle_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    visits = [
        (day, entity)
        for day in days_ending_on("2026-03-20", 10)
        for entity in ("a", "b", None, *["busy"] * 5)
    ]
    source_dir = write_source_files(
        tmp_path_factory.mktemp("visits"),
        bank_transactions=[
            transaction(day, business_id=entity, amount=day.day)
            for day, entity in visits
        ],
        service_events=[service_event(day, client_id=entity) for day, entity in visits],
        ux_events=[ux_event(day, client_id=entity) for day, entity in visits],
        ux_sessions=[
            session(day, client_id=entity, funnel_id=None) for day, entity in visits
        ],
        support_tickets=[
            ticket(day, client_id=entity) for day, entity in visits if day.day % 3
        ],
    )
    return ParquetSources(shuffle_session, source_dir)


def get_plan_operators(df, capsys):
    df.explain("formatted")
    operators = re.findall(
        r"^\(\d+\) (\w+)", capsys.readouterr().out, flags=re.MULTILINE
    )
    return " ".join(
        operator
        for operator in operators
        if operator not in ("Filter", "Project", "Union")
    )


@parametrize_daily_marts
def test_backfill_writes_each_entity_month_to_one_compressed_file(
    sources, tmp_path, mart
):
    store = Store(sources.spark, tmp_path)
    mart.backfill(sources, store)
    entity_files = collect_tuples(
        store[mart.table]
        .read()
        .select(mart.table.key[0], input_file_name().alias("file"))
        .distinct()
    )
    assert len(entity_files) == 4
    assert {Path(file).suffixes[-2] for _, file in entity_files} == {".zstd"}


@parametrize_daily_marts
def test_clustering_sorts_and_repartitions_only_small_entities_and_preserves_results(
    sources, monkeypatch, capsys, mart
):
    expected = collect_tuples(mart.compute(sources))
    monkeypatch.setattr(clustering, "MAX_ENTITY_ROWS", 30)
    monkeypatch.setattr(turnover, "MAX_SET_ROWS", 30)
    clustered_df = mart.compute(sources, clustered=True)
    plan = get_plan_operators(clustered_df, capsys)
    assert (
        plan.count("Scan Sort Exchange") == 1 and "Scan HashAggregate Exchange" in plan
    )
    assert collect_tuples(clustered_df) == expected


def test_business_size_is_classified_separately_for_open_months_and_open_days(
    sources, tmp_path, monkeypatch
):
    run_time = RUN_TIME.replace(month=3, day=20)
    store = Store(sources.spark, tmp_path)
    date_ranges = [mart.period.open_at(run_time) for mart in TURNOVER.marts]
    expected = [
        collect_tuples(mart.compute(sources, date_range))
        for mart, date_range in zip(TURNOVER.marts, date_ranges, strict=True)
    ]
    monkeypatch.setattr(turnover, "MAX_SET_ROWS", 30)
    sizes_by_range = turnover.business_sizes(sources.read(TRANSACTIONS), date_ranges)
    assert [(len(sizes.large), sizes.other_rows) for sizes in sizes_by_range] == [
        (0, 24),
        (1, 30),
    ]
    TURNOVER.refresh(sources, store, run_time)
    assert [
        collect_tuples(store[mart.table].read()) for mart in TURNOVER.marts
    ] == expected


def test_ticket_join_does_not_reshuffle_friction_rows(sources, capsys):
    friction_plan, _, tickets_plan = get_plan_operators(
        FRICTION.daily.compute(sources, clustered=True), capsys
    ).rpartition("Scan")
    assert friction_plan.count("Exchange") == 1 and tickets_plan.endswith(
        "SortMergeJoin AdaptiveSparkPlan"
    )


def test_alert_backfill_scores_rows_sorted_by_entity(
    sources, tmp_path, monkeypatch, capsys
):
    appended_dfs = []
    monkeypatch.setattr(
        StoredTable, "append_unseen", lambda _, df: appended_dfs.append(df)
    )
    log_past_alerts(sources.spark, sources, tmp_path)
    assert get_plan_operators(*appended_dfs, capsys).count("Scan Sort Exchange") == len(
        SUBJECT_AREAS
    )


def test_similar_counterparty_ids_are_counted_as_distinct(spark):
    # A synthetic UUID whose 16 bytes are the ASCII letters a to p.
    uuid = "61626364-6566-6768-696a-6b6c6d6e6f70"
    counterparty_ids = [
        uuid,
        uuid.upper(),
        uuid.replace("-", ""),
        f"{uuid}\n",
        "abcdefghijklmnop",
        "",
        "\0",
    ]
    transactions_df = make_df(
        spark,
        TRANSACTIONS,
        [
            transaction(RUN_TIME, counterparty_id=value)
            for value in [*counterparty_ids, uuid, None]
        ],
    )
    assert collect_tuples(
        turnover.monthly_turnover(transactions_df), "unique_counterparties"
    ) == [(len(counterparty_ids),)]
