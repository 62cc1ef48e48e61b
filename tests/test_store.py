"""Tests for stored tables: upserts, appends, recovery from interrupted writes, and file cleanup."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tallywatch.folders import HadoopFileSystem
from tallywatch.periods import DateRange, DaySet
from tallywatch.session import run_concurrently
from tallywatch.sources.schemas import BIGINT, DATE, TEXT, SchemaError, columns
from tallywatch.sources.store import GRACE_WRITES, Store
from tallywatch.sources.tables import Partitioning, Table
from tests.builders import days_ending_on, make_df
from tests.comparing import collect_tuples

COUNTS = Table(
    "counts",
    columns(date=DATE, id=TEXT, count=BIGINT),
    key=("id", "date"),
    dated_by="date",
)
NAMES = Table(
    "names", columns(id=TEXT, name=TEXT, edition=BIGINT), key=("id",), version="edition"
)

JAN_31 = date(2024, 1, 31)
FEB_1 = date(2024, 2, 1)
FEB_14 = date(2024, 2, 14)
MAR_1 = date(2024, 3, 1)
STORED_ROWS = [(JAN_31, "a", 1), (FEB_1, "a", 1), (FEB_14, "a", 1)]


@pytest.fixture
def batch(spark):
    def build(*rows, table=COUNTS):
        return make_df(
            spark,
            table,
            [dict(zip(table.schema.names, row, strict=True)) for row in rows],
        )

    return build


@pytest.fixture
def counts(store, batch):
    store[COUNTS].upsert(batch(*STORED_ROWS))
    return store[COUNTS]


def list_store_files(store):
    return sorted(Path(store.root).rglob("*"))


def test_missing_table_reads_as_empty_with_declared_schema(store):
    df = store[COUNTS].read()
    assert df.schema == COUNTS.schema and df.isEmpty()


def test_upsert_replaces_by_key_and_preserves_rest_of_month(counts, batch):
    january_dirs = counts.folders(DateRange(last=JAN_31))
    assert (
        counts.upsert(batch((FEB_14, "a", 2), (FEB_14, "b", 3), (MAR_1, "a", 4))) == 3
    )
    assert collect_tuples(counts.read()) == [
        *STORED_ROWS[:2],
        (FEB_14, "a", 2),
        (FEB_14, "b", 3),
        (MAR_1, "a", 4),
    ]
    assert counts.folders(DateRange(last=JAN_31)) == january_dirs


def test_upsert_ignores_rows_outside_date_range(counts, batch):
    assert (
        counts.upsert(batch((FEB_1, "a", 2), (FEB_14, "a", 2)), DateRange(FEB_14)) == 1
    )
    assert collect_tuples(counts.read()) == [*STORED_ROWS[:2], (FEB_14, "a", 2)]


def test_upsert_writes_only_changed_days(spark, store, counts, batch):
    files_before, (version, _) = list_store_files(store), counts.changes_since(None)
    assert (
        counts.upsert(batch(*STORED_ROWS)) == 3
        and list_store_files(store) == files_before
    )

    counts.upsert(batch(*STORED_ROWS, (FEB_14, "b", 2)))
    new_files = [
        str(file)
        for file in list_store_files(store)
        if file not in files_before and file.suffix == ".parquet"
    ]
    assert collect_tuples(spark.read.parquet(*new_files)) == [
        STORED_ROWS[2],
        (FEB_14, "b", 2),
    ]
    assert counts.changes_since(version)[1] == {FEB_14}
    assert counts.changes_since("v000000001-another-store")[1] == {
        JAN_31,
        FEB_1,
        FEB_14,
    }


@pytest.mark.parametrize(
    "counted, changes",
    [
        ({"a": 1, None: None}, False),
        ({None: None}, False),
        ({None: 2}, True),
        ({"a": None, None: 1}, True),
        ({"a": 1, None: None, "": 1}, True),
    ],
)
def test_whole_day_upsert_writes_only_on_change_and_preserves_existing_keys(
    counts, batch, counted, changes
):
    counts.append(batch((FEB_14, None, None)))
    version, _ = counts.changes_since(None)
    counts.upsert(
        batch(STORED_ROWS[1], *((FEB_14, *row) for row in counted.items())),
        whole_days=True,
    )
    assert (
        dict(collect_tuples(counts.read(DateRange(FEB_14)), "id", "count"))
        == {"a": 1, None: None} | counted
    )
    assert counts.changes_since(version)[1] == ({FEB_14} if changes else set())


def test_sparse_updates_across_many_days_are_written_as_monthly_partitions(
    store, batch
):
    days = days_ending_on(FEB_14, 40)
    initial_rows = [(day, name, 1) for day in days for name in "abcdefgh"]
    updates = [(day, name, 2) for day in days for name in "az"]
    for rows in (initial_rows, updates):
        store[COUNTS].upsert(batch(*rows))
    assert collect_tuples(store[COUNTS].read()) == sorted(
        [row for row in initial_rows if row[1] != "a"] + updates
    )
    assert [Path(folder).name for folder in store[COUNTS].folders()] == [
        "year_month=202401",
        "year_month=202402",
    ]


def test_upsert_can_delete_rows_missing_from_batch(counts, batch):
    counts.upsert(batch(STORED_ROWS[2]), removing=batch(*STORED_ROWS[1:]))
    assert collect_tuples(counts.read()) == [STORED_ROWS[0], STORED_ROWS[2]]


def test_latest_version_is_found_without_listing_all_versions(
    spark, store, counts, batch, monkeypatch
):
    versions_dir = Path(store.root, "counts", "_versions")
    for version in range(2, 3000):
        manifest_path = (
            versions_dir / f"{version // 1000:06d}" / f"{version % 1000:03d}.json"
        )
        manifest_path.parent.mkdir(exist_ok=True)
        manifest_path.write_bytes((versions_dir / "000000" / "001.json").read_bytes())
    original_names_in = HadoopFileSystem.names_in
    listed_names = []
    monkeypatch.setattr(
        HadoopFileSystem,
        "names_in",
        lambda *args: listed_names.extend(names := original_names_in(*args)) or names,
    )

    for count in (2, 3):
        Store(spark, store.root)[COUNTS].upsert(batch((FEB_14, "a", count)))
    assert collect_tuples(counts.read()) == [*STORED_ROWS[:2], (FEB_14, "a", 3)]
    assert len(listed_names) < 20 and (versions_dir / "000003" / "001.json").exists()


def test_registered_table_reflects_latest_version(spark, store, batch):
    store.register("kept", [COUNTS, NAMES])
    reader = spark.newSession()
    assert (
        reader.table("kept.counts").schema == COUNTS.schema
        and reader.table("kept.counts").isEmpty()
    )

    for rows in (STORED_ROWS, [(FEB_14, "a", 2)], [(FEB_14, "b", 3), (MAR_1, "a", 4)]):
        Store(spark, store.root)[COUNTS].upsert(batch(*rows))
    store[NAMES].upsert(batch(("a", "stored", 1), table=NAMES))
    assert collect_tuples(reader.table("kept.counts")) == [
        *STORED_ROWS[:2],
        (FEB_14, "a", 2),
        (FEB_14, "b", 3),
        (MAR_1, "a", 4),
    ]
    assert collect_tuples(reader.table("kept.names")) == [("a", "stored", 1)]


def test_read_prunes_monthly_partitions(counts):
    df = counts.read(DateRange(FEB_14, MAR_1))
    assert collect_tuples(df) == STORED_ROWS[2:]
    assert {Path(file).parent.name for file in df.inputFiles()} == {"year_month=202402"}


def test_partitions_by_year(store, batch):
    yearly_table = store[
        Table("yearly", COUNTS.schema, COUNTS.key, "date", Partitioning.YEAR)
    ]
    yearly_table.upsert(batch(*STORED_ROWS, (date(1970, 1, 1), "a", 1)))
    assert [Path(folder).name for folder in yearly_table.folders()] == [
        "year=1970",
        "year=2024",
    ]


def test_upsert_keeps_highest_version_and_prefers_incoming_row_on_ties(store, batch):
    store[NAMES].upsert(
        batch(("a", "stored", 2), ("b", "stored", 2), ("c", "stored", 2), table=NAMES)
    )
    store[NAMES].upsert(
        batch(("a", "older", 1), ("b", "as old", 2), ("c", None, 3), table=NAMES)
    )
    assert collect_tuples(store[NAMES].read()) == [
        ("a", "stored", 2),
        ("b", "as old", 2),
        ("c", None, 3),
    ]


def test_empty_batch_writes_nothing(store, counts, batch):
    store[NAMES].upsert(batch(("a", "stored", 1), table=NAMES))
    files_before = list_store_files(store)
    assert (
        counts.upsert(batch())
        == counts.append(batch())
        == counts.append_unseen(batch())
        == 0
    )
    assert store[NAMES].upsert(batch(table=NAMES)) == 0
    assert list_store_files(store) == files_before


def test_append_unseen_skips_existing_keys_with_null_safe_matching(counts, batch):
    df = batch((FEB_14, "a", 9), (FEB_14, None, 2))
    assert (counts.append_unseen(df), counts.append_unseen(df)) == (1, 0)
    assert collect_tuples(counts.read()) == [
        *STORED_ROWS[:2],
        (FEB_14, None, 2),
        STORED_ROWS[2],
    ]


def test_batch_with_small_overlap_is_rewritten_only_on_duplicate_key(
    store, batch, monkeypatch
):
    table = store[COUNTS]
    original_save = store[COUNTS]._save
    save_calls = []
    monkeypatch.setattr(
        table, "_save", lambda *args: save_calls.append(args) or original_save(*args)
    )
    first, second, third = (
        [(day, name, 1) for name in "abcdefgh"] for day in (FEB_1, FEB_14, MAR_1)
    )
    late_row = (FEB_1, None, 1)
    appended_counts = [
        table.append_unseen(batch(*rows))
        for rows in (first, [late_row, *second], [late_row, *third])
    ]
    assert (appended_counts, len(save_calls)) == ([8, 9, 8], 4)
    assert collect_tuples(table.read()) == [late_row, *first, *second, *third]


def test_upsert_merges_with_appended_rows(counts, batch):
    counts.append(batch((FEB_14, "b", 2), (FEB_14, "c", 2)))
    counts.upsert(batch((FEB_14, "b", 3)))
    assert collect_tuples(counts.read()) == [
        *STORED_ROWS,
        (FEB_14, "b", 3),
        (FEB_14, "c", 2),
    ]


def test_compaction_preserves_rows_and_reduces_file_count(counts, batch):
    for name in "bcd":
        counts.append(batch((FEB_14, name, 2)))
    rows_before = collect_tuples(counts.read())
    counts.compact(DateRange(FEB_14))
    assert collect_tuples(counts.read()) == rows_before
    assert len(counts.read(DateRange(FEB_1)).inputFiles()) == 1


def test_replace_can_empty_a_monthly_partition(counts, batch):
    counts.replace(batch((FEB_1, "b", 2), (MAR_1, "outside", 2)), DateRange(last=FEB_1))
    assert collect_tuples(counts.read()) == [(FEB_1, "b", 2), STORED_ROWS[2]]
    counts.replace(batch())
    assert counts.read().isEmpty()


def test_replace_can_preserve_selected_days(counts, batch):
    version, _ = counts.changes_since(None)
    counts.replace(
        batch((FEB_1, "ignored", 2), (MAR_1, "b", 2)), keeping=DaySet([FEB_1])
    )
    assert collect_tuples(counts.read()) == [STORED_ROWS[1], (MAR_1, "b", 2)]
    assert counts.days() == {FEB_1, MAR_1} and counts.changes_since(version)[1] == {
        JAN_31,
        FEB_14,
        MAR_1,
    }
    with pytest.raises(ValueError, match="have no date"):
        counts.replace(batch((None, "b", 2)), keeping=DaySet([FEB_1]))


def test_read_has_snapshot_isolation(counts, batch):
    snapshot_df = counts.read()
    counts.upsert(batch((FEB_14, "a", 2)))
    assert collect_tuples(snapshot_df) == STORED_ROWS


def test_failed_task_leaves_rows_and_files_unchanged(spark, store, counts):
    files_before = list_store_files(store)
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "DATE'2024-02-14' AS date",
        "string(id) AS id",
        "IF(id < 0, id, raise_error('lost')) AS count",
    )
    with pytest.raises(PySparkException, match="lost"):
        counts.upsert(failing_df)
    assert collect_tuples(counts.read()) == STORED_ROWS
    assert [file for file in list_store_files(store) if file.is_file()] == [
        file for file in files_before if file.is_file()
    ]


@pytest.mark.parametrize("characters_written", [None, 0, 20])
def test_crash_during_write_causes_no_data_loss_or_duplicates(
    spark, store, counts, batch, monkeypatch, characters_written
):
    def simulate_crash(_, path, text):
        if characters_written is not None:
            Path(path).write_text(text[:characters_written])
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(HadoopFileSystem, "write_text", simulate_crash)
        patch.setattr(HadoopFileSystem, "remove", lambda *_: None)
        counts.upsert(batch((FEB_14, "a", 2)))

    reopened_table = Store(spark, store.root)[COUNTS]
    assert collect_tuples(reopened_table.read()) == STORED_ROWS
    reopened_table.upsert(batch((FEB_14, "a", 2)))
    assert collect_tuples(reopened_table.read()) == [*STORED_ROWS[:2], (FEB_14, "a", 2)]


def test_concurrent_write_from_another_process_is_detected(
    spark, store, counts, batch, monkeypatch
):
    original_merge = counts._merge

    def merge_with_concurrent_write(*args):
        Store(spark, store.root)[COUNTS].upsert(batch((FEB_14, "other", 5)))
        return original_merge(*args)

    monkeypatch.setattr(counts, "_merge", merge_with_concurrent_write)
    with pytest.raises(RuntimeError, match="Another process"):
        counts.upsert(batch((FEB_14, "a", 2)))
    assert collect_tuples(counts.read()) == [*STORED_ROWS, (FEB_14, "other", 5)]


def test_writes_from_concurrent_threads_are_serialized(spark, counts, batch):
    appended_counts = run_concurrently(
        spark,
        lambda name: counts.append_unseen(batch((FEB_1, name, 1), (FEB_1, "all", 1))),
        "xyz",
    )
    assert sum(appended_counts) == counts.read().count() - len(STORED_ROWS) == 4


def test_run_deletes_only_its_own_superseded_files(spark, store, counts, batch):
    previous_run_files = list_store_files(store)
    (previous_february_dir,) = counts.folders(DateRange(FEB_1))
    reopened_table = Store(spark, store.root)[COUNTS]
    for count in range(GRACE_WRITES + 3):
        reopened_table.upsert(batch((FEB_1, "a", 0), (FEB_14, "a", count)))

    assert collect_tuples(reopened_table.read()) == [
        STORED_ROWS[0],
        (FEB_1, "a", 0),
        (FEB_14, "a", GRACE_WRITES + 2),
    ]
    assert all(file.exists() for file in previous_run_files)
    assert (
        len(list(Path(store.root).glob(f"counts/v*/*/day={FEB_14}")))
        == GRACE_WRITES + 1
    )
    assert reopened_table.superseded() == [previous_february_dir]


def test_schema_mismatch_in_batch_or_stored_table_is_rejected(
    spark, store, counts, batch
):
    with pytest.raises(SchemaError, match="count is missing"):
        counts.upsert(batch().drop("count"))
    with pytest.raises(SchemaError, match="count is bigint, not string"):
        Store(spark, store.root)[Table("counts", columns(count=TEXT))].create()
