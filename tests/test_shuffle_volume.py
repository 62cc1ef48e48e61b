"""Tests for mart shuffle volume, using Spark's stage metrics, and that shuffle optimizations preserve results."""

import pytest
from pyspark.sql.functions import xxhash64

from tallywatch.functions.text import stable_uuid
from tallywatch.operators import clustering, turnover, usage
from tallywatch.operators.clustering import EntitySizes
from tallywatch.plans import marts
from tallywatch.plans.subjects import MARTS
from tallywatch.sources.readers import ParquetSources
from tallywatch.sources.schemas import SERVICE_EVENTS, TRANSACTIONS
from tests.builders import (
    RUN_TIME,
    write_source_files,
    make_df,
    service_event,
    transaction,
)
from tests.comparing import collect_tuples


@pytest.fixture
def shuffled(spark):
    """Run a job and return its shuffle write record and byte counts."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids():
        context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    def run(job):
        previous_job_ids = get_job_ids()
        job()
        stage_ids = {
            stage_id
            for job_id in get_job_ids() - previous_job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        stages = [
            context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
        ]
        return sum(stage.shuffleWriteRecords() for stage in stages), sum(
            stage.shuffleWriteBytes() for stage in stages
        )

    return run


def test_skew_detection_does_not_shuffle_a_count_per_small_entity(spark, shuffled):
    df = spark.range(0, 101_000, numPartitions=2).selectExpr(
        "IF(id < 1000, 'busy', string(id)) AS client_id"
    )
    results = []
    row_count, _ = shuffled(
        lambda: results.append(EntitySizes.of(df, "client_id", max_rows=999))
    )
    assert results == [
        EntitySizes("client_id", [df.select(xxhash64("client_id")).first()[0]], 100_000)
    ]
    assert row_count < 10_000


def test_small_entities_sharing_a_hash_bucket_are_not_flagged_as_large(spark):
    df = spark.range(30_000).selectExpr("string(id DIV 3) AS client_id")
    assert EntitySizes.of(df, "client_id", max_rows=3) == EntitySizes(
        "client_id", [], 30_000
    )


def test_unique_uuids_are_shuffled_in_fewer_bytes_than_their_string_form(
    spark, shuffled
):
    df = spark.range(0, 20_000, numPartitions=1).selectExpr(
        f"{stable_uuid('id')} AS client_id"
    )
    clustered_df = EntitySizes("client_id", [], 20_000).clustered(df, [])
    row_count, byte_count = shuffled(
        clustered_df.write.format("noop").mode("append").save
    )
    assert row_count == 20_000 and byte_count < 24 * row_count


def test_ids_of_any_format_round_trip_through_shuffle(spark):
    # A synthetic UUID whose 16 bytes are the ASCII letters a to p, plus synthetic IDs that resemble it.
    uuid = "61626364-6566-6768-696a-6b6c6d6e6f70"
    ids = [
        uuid,
        uuid.upper(),
        uuid.replace("-", ""),
        f"{uuid}\n",
        "abcdefghijklmnop",
        "счёт",
        "",
        "\0",
        None,
    ]
    events_df = make_df(
        spark,
        SERVICE_EVENTS,
        [service_event(RUN_TIME, client_id=entity_id) for entity_id in ids],
    )
    transactions_df = make_df(
        spark,
        TRANSACTIONS,
        [transaction(RUN_TIME, business_id=entity_id) for entity_id in ids],
    )
    expected = collect_tuples(events_df, "client_id")
    assert (
        collect_tuples(
            usage.daily_service_usage(events_df, clustered=True), "client_id"
        )
        == expected
    )
    assert (
        collect_tuples(usage.monthly_service_usage(events_df), "client_id") == expected
    )
    assert (
        collect_tuples(turnover.monthly_turnover(transactions_df), "business_id")
        == expected
    )
    numeric_id_df = clustering.aggregate_clustered(
        spark.range(2), "id", [], lambda df: df.groupBy("id").count()
    )
    assert collect_tuples(numeric_id_df) == [(0, 1), (1, 1)]


def test_backfill_shuffles_raw_rows_once_for_daily_and_monthly_marts(
    spark, inbox, store, shuffled, monkeypatch
):
    monkeypatch.setattr(
        EntitySizes, "of", lambda df, entity, max_rows: EntitySizes(entity, [], 100)
    )
    transactions = [transaction(RUN_TIME, business_id=f"b{i}") for i in range(100)]
    events = [service_event(RUN_TIME, client_id=f"c{i}") for i in range(100)]
    source_dir = write_source_files(
        inbox, bank_transactions=transactions, service_events=events
    )
    row_count, _ = shuffled(lambda: marts.backfill(spark, source_dir, store))
    assert [store[mart.table].read().count() for mart in MARTS] == [
        100,
        100,
        100,
        100,
        0,
    ]
    assert 200 <= row_count < 250


def test_backfill_matches_marts_computed_individually(spark, odd, store, monkeypatch):
    sources = ParquetSources(spark, odd)
    expected = [
        collect_tuples(mart.compute(sources), *mart.table.schema.names)
        for mart in MARTS
    ]
    monkeypatch.setattr(clustering, "MAX_ENTITY_ROWS", 10)
    monkeypatch.setattr(turnover, "MAX_SET_ROWS", 10)
    marts.backfill(spark, sources, store)
    assert [collect_tuples(store[mart.table].read()) for mart in MARTS] == expected


def test_backfill_rejects_null_event_time(spark, inbox, store):
    source_dir = write_source_files(
        inbox, service_events=[{**service_event(RUN_TIME), "event_time": None}]
    )
    with pytest.raises(ValueError, match="have no date"):
        marts.backfill(spark, source_dir, store)
