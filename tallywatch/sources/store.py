"""Versioned Parquet tables with upserts and atomic commits.

Overwriting a Parquet partition in place loses the rest of its month if the job fails mid-write, and
deletes files that readers may still be using. Instead, every write goes to a new directory that contains
only the changed days. A small manifest, written last, commits the write by mapping directories to days::

    daily_turnover/v000000001-3fa2c1d9/year_month=202603/part-0.parquet    (superseded for 31 March)
    daily_turnover/v000000002-77b0e4aa/year_month=202603/day=2026-03-31/part-0.parquet
    daily_turnover/_versions/000000/002.json

A run cleans up only its own writes; ``superseded`` lists obsolete directories from earlier runs. Only one
process may write to a table at a time.
"""

import json
import os
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import asdict
from datetime import date, timedelta
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallywatch.folders import HadoopFileSystem
from tallywatch.functions.sql import to_columns, literal
from tallywatch.operators.frames import (
    find_days_with_new_rows,
    get_latest_by_key,
    union_by_name,
    null_safe_anti_join,
)
from tallywatch.operators.sieve import Sieve
from tallywatch.periods import ALL_TIME, Days, DaySet
from tallywatch.scratch import new_scratch_path
from tallywatch.sources.schemas import check_schema, conform_to_schema
from tallywatch.sources.tables import ALL_TABLES, Table

_VERSIONS_DIR = "_versions"
_VERSIONS_PER_FOLDER = 1000
_SCHEMA_FILE = "_schema.json"
_DATABASES_DIR = "_databases"

# Placeholder date for all rows of a table that has no date column.
_UNDATED_PARTITION_DATE = date(1970, 1, 1)

# Retain superseded files for this many further writes so that in-flight queries can finish.
GRACE_WRITES = 5

# Upserts that change more days than this are partitioned by month or year only, as daily partitions need a full shuffle.
MAX_DAY_PARTITIONS = 31


class _Part(NamedTuple):
    """A data directory, relative to the table root, with its active days and its superseded days."""

    folder: str
    days: DaySet
    replaced: DaySet = DaySet()

    def without(self, days: DaySet) -> "_Part":
        return _Part(
            self.folder,
            DaySet(self.days - days),
            DaySet(self.replaced | self.days & days),
        )


class _TableVersion(NamedTuple):
    """A committed table snapshot, or a staged write with its row count that is not yet visible to readers."""

    write: str = ""
    parts: Sequence[_Part] = ()
    row_count: int = 0

    @property
    def days(self) -> DaySet:
        return DaySet(day for part in self.parts for day in part.days)

    def sources(self) -> set[tuple[date, str]]:
        return {(day, part.folder) for part in self.parts for day in part.days}


class StoredTable:
    """A versioned Parquet table in a store."""

    def __init__(
        self,
        spark: SparkSession,
        fs: HadoopFileSystem,
        path: str,
        table: Table,
        list_databases: Callable[[], list[str]],
    ) -> None:
        self._spark = spark
        self._files = fs
        self._path = path
        self._table = table
        self._databases = list_databases
        self._day = table.day() if table.dated_by else literal(_UNDATED_PARTITION_DATE)
        self._writing = threading.Lock()
        self._created = False
        self._next_number = 0
        self._own_writes: set[str] = set()

    def create(self) -> None:
        """Create an empty table if none exists; otherwise validate the stored schema against the declared one."""
        if self._created:
            return
        schema_file = f"{self._path}/{_SCHEMA_FILE}"
        if not self._files.exists(schema_file):
            self._files.write_text(schema_file, self._table.schema.json())
        elif stored_schema := _read_json(self._files, schema_file):
            check_schema(
                self._table.name, StructType.fromJson(stored_schema), self._table.schema
            )
        self._created = True

    def read(self, period: Days = ALL_TIME) -> DataFrame:
        """Read the current snapshot for ``period``, scanning only the matching directories."""
        return self._rows(self._current(), period)

    def folders(self, period: Days = ALL_TIME) -> list[str]:
        """Return the Parquet directories that hold the current rows for ``period``."""
        return [
            f"{self._path}/{part.folder}"
            for part in self._holding(self._current(), period)
        ]

    def days(self) -> DaySet:
        """Return the days that currently have rows, without opening any Parquet files."""
        return self._current().days

    def changes_since(self, write_id: str | None) -> tuple[str, DaySet]:
        """Return the latest write ID and the days changed since ``write_id``, or all days if that ID is unknown."""
        current = self._current()
        previous = (
            self._version(int(write_id[1:].partition("-")[0])) if write_id else None
        )
        previous_sources = (
            previous.sources() if previous and previous.write == write_id else set()
        )
        return current.write, DaySet(
            day for day, _ in current.sources() ^ previous_sources
        )

    def upsert(
        self,
        rows: DataFrame,
        period: Days = ALL_TIME,
        removing: DataFrame | None = None,
        changed: DaySet | None = None,
        whole_days: bool = False,
    ) -> int:
        """Upsert rows by key and return the batch's row count.

        The batch must have unique keys, and rows outside ``period`` are ignored. Stored rows in
        ``removing`` are deleted unless their key is also in the batch. Only changed days are rewritten,
        so replaying a batch adds no files. Rows whose key cannot be on both sides bypass the join.

        Pass ``changed`` if the changed days are already known, to avoid a second comparison.
        Set ``whole_days`` if the batch has most stored keys of its days, to compare by checksum instead of a join.
        """
        with (
            self._exclusive() as base_version,
            self._draft(self._inside(rows, period)) as batch,
        ):
            if removing is None and batch.days.isdisjoint(base_version.days):
                return self._finish(batch, base_version)
            incoming, stored = self._rows(batch), self._rows(base_version, batch.days)
            if (
                whole_days
                and removing is None
                and not (
                    changed := find_days_with_new_rows(incoming, stored, self._day)
                )
            ):
                return batch.row_count
            key_filter = self._shared_keys(incoming, stored)
            diff = union_by_name(
                [
                    key_filter.misses(incoming),
                    key_filter.hits(incoming).subtract(key_filter.hits(stored)),
                ]
            )
            if removing is not None:
                removing = self._without_keys_of(removing, incoming)
                diff = union_by_name([diff, removing])
            if changed is None:
                changed = DaySet(
                    diff.selectExpr(f"collect_set({self._day})").first()[0]
                )
            if changed:
                incoming, stored = self._rows(batch, changed), self._rows(
                    base_version, changed
                )
                retained = (
                    stored
                    if removing is None
                    else self._without_keys_of(stored, removing)
                )
                merged = self._merge(
                    key_filter.hits(retained), key_filter.hits(incoming)
                )
                rows = union_by_name(
                    [key_filter.misses(retained), key_filter.misses(incoming), merged]
                )
                with self._draft(
                    rows, by_day=len(changed) <= MAX_DAY_PARTITIONS
                ) as staged:
                    self._finish(staged, base_version, instead_of=changed)
            return batch.row_count

    def append(self, rows: DataFrame) -> int:
        """Append rows without checking for existing keys, and return the number written."""
        with self._exclusive() as base_version, self._draft(rows) as batch:
            return self._finish(batch, base_version)

    def append_unseen(self, rows: DataFrame) -> int:
        """Append rows with new keys and return the number written. Key comparison is null-safe.

        The batch must have unique keys. Stored rows are never updated, so the operation is idempotent.
        The batch's days are scanned, but on days where either side is small, only candidate matches
        are shuffled. A batch with no existing keys is written only once.
        """
        with self._exclusive() as base_version, self._draft(rows) as batch:
            if batch.days.isdisjoint(base_version.days):
                return self._finish(batch, base_version)
            incoming = self._rows(batch)
            stored = self._rows(base_version, batch.days)
            key_filter = self._shared_keys(incoming, stored)
            unmatched = self._without_keys_of(
                key_filter.hits(incoming), key_filter.hits(stored)
            )
            rows = union_by_name([key_filter.misses(incoming), unmatched])
            if key_filter.words is not None and rows.count() == batch.row_count:
                return self._finish(batch, base_version)
            with self._draft(rows) as staged:
                return self._finish(staged, base_version)

    def replace(
        self, rows: DataFrame, period: Days = ALL_TIME, keeping: DaySet = DaySet()
    ) -> None:
        """Overwrite ``period`` with ``rows``, deleting any stored rows that are not in ``rows``.

        Days in ``keeping`` are excluded from the write and left unchanged.
        """
        if keeping:
            rows = rows.filter(f"{self._table.dated_in(keeping)} IS NOT TRUE")
        with (
            self._exclusive() as base_version,
            self._draft(self._inside(rows, period)) as staged,
        ):
            self._finish(
                staged,
                base_version,
                instead_of=DaySet(self._among(base_version.days, period) - keeping),
            )

    def compact(self, period: Days = ALL_TIME) -> None:
        """Compact the month or year partitions that overlap ``period`` into as few files as their size allows."""
        with self._exclusive() as base_version:
            partitions = set(
                map(
                    self._table.partitioning.number,
                    self._among(base_version.days, period),
                )
            )
            days = DaySet(
                day
                for day in base_version.days
                if self._table.partitioning.number(day) in partitions
            )
            rows = (
                self._rows(base_version, days)
                .withColumn("day", expr(self._day))
                .hint("rebalance", "day")
            )
            with self._draft(rows) as compacted:
                self._finish(compacted, base_version, instead_of=days)

    def show_in(self, database: str) -> None:
        """Create or replace this table's catalog view in ``database``, pointing it at the current snapshot."""

        def build_select(folders: list[str], condition: str) -> str:
            return f"SELECT {select_list} FROM parquet.`{path}/{{{','.join(folders)}}}/*.parquet` WHERE {condition}"

        path = self._files.qualified(self._path)
        select_list = ", ".join(f"`{name}`" for name in self._table.schema.names)
        query = " UNION ALL ".join(
            build_select(*scan) for scan in self._scans(self._current().parts)
        )
        self._spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.`{self._table.name}` AS {query or self._no_rows()}"
        )

    def superseded(self) -> list[str]:
        """List old manifest directories and data directories unreferenced for the last ``GRACE_WRITES`` writes."""
        write_ids = [
            name for name in self._files.names_in(self._path) if name.startswith("v")
        ]
        old_versions = [
            f"{_VERSIONS_DIR}/{name}"
            for name in self._files.names_in(f"{self._path}/{_VERSIONS_DIR}")[:-2]
        ]
        return [
            f"{self._path}/{folder}"
            for folder in [*self._superseded(write_ids), *old_versions]
        ]

    def _shared_keys(self, batch: DataFrame, stored: DataFrame) -> Sieve:
        return (
            Sieve.of_shared(batch, stored, self._table.key, self._day)
            if self._table.dated_by
            else Sieve()
        )

    def _merge(self, stored: DataFrame, batch: DataFrame) -> DataFrame:
        if self._table.version is None:
            return union_by_name([self._without_keys_of(stored, batch), batch])
        combined = union_by_name(
            [
                stored.selectExpr("*", "false AS incoming"),
                batch.selectExpr("*", "true AS incoming"),
            ]
        )
        return get_latest_by_key(
            combined, self._table.key, self._table.version, "incoming"
        )

    def _without_keys_of(self, rows: DataFrame, excluded: DataFrame) -> DataFrame:
        return null_safe_anti_join(rows, excluded, self._table.key)

    @contextmanager
    def _exclusive(self) -> Iterator[_TableVersion]:
        """Acquire the in-process write lock, yield the base version, and refresh the catalog views afterwards."""
        with self._writing:
            self.create()
            self._next_number = self._last_number() + 1
            yield next(self._versions(self._next_number - 1), _TableVersion())
            for database in self._databases():
                self.show_in(database)

    @contextmanager
    def _draft(self, rows: DataFrame, by_day: bool = False) -> Iterator[_TableVersion]:
        """Stage rows in a new directory, and delete it on exit unless the write was committed."""
        write_id = f"v{self._next_number:09d}-{uuid.uuid4().hex[:12]}"
        try:
            yield self._save(
                conform_to_schema(rows, self._table.name, self._table.schema),
                write_id,
                by_day,
            )
        finally:
            if write_id not in self._own_writes:
                self._files.remove(f"{self._path}/{write_id}")

    def _save(self, rows: DataFrame, write_id: str, by_day: bool) -> _TableVersion:
        """Write rows as Parquet. ``by_day`` also partitions by day, since updated days tend to be updated again."""
        table = self._table
        observation = Observation()
        partition_cols = []
        if table.dated_by:
            rows = rows.selectExpr("*", table.partition())
            partition_cols = [table.partitioning.value]
            if by_day:
                rows = rows.selectExpr("*", f"{self._day} AS day").hint(
                    "rebalance", "day"
                )
                partition_cols = [*partition_cols, "day"]
        days_expr = f"to_json(collect_set(unix_date({self._day}))) AS days"
        rows = rows.observe(
            observation,
            *to_columns(
                "count(*) AS row_count", f"count({self._day}) AS dated", days_expr
            ),
        )
        # Sort by key so that single-entity lookups can skip most Parquet pages.
        rows = (
            rows.sortWithinPartitions(*partition_cols, *table.key)
            if table.key
            else rows
        )
        rows.write.partitionBy(*partition_cols).parquet(
            f"{self._path}/{write_id}", compression="zstd"
        )

        metrics = observation.get
        days_by_folder = defaultdict(list)
        if metrics["dated"] < metrics["row_count"]:
            raise ValueError(f"Some rows for {table.name} have no {table.dated_by}.")
        for day in (
            _UNDATED_PARTITION_DATE + timedelta(days=epoch_day)
            for epoch_day in json.loads(metrics["days"])
        ):
            partition_dirs = [
                f"{table.partitioning.value}={table.partitioning.number(day)}",
                f"day={day}",
            ]
            days_by_folder[
                "/".join([write_id, *partition_dirs[: len(partition_cols)]])
            ].append(day)
        return _TableVersion(
            write_id,
            [_Part(folder, DaySet(days)) for folder, days in days_by_folder.items()],
            metrics["row_count"],
        )

    def _finish(
        self,
        staged: _TableVersion,
        base_version: _TableVersion,
        instead_of: DaySet = DaySet(),
    ) -> int:
        """Commit a staged write, unless it is a no-op, and return its row count."""
        if not staged.parts and not instead_of:
            return 0
        if self._files.exists(manifest_path := self._version_file(self._next_number)):
            raise RuntimeError(
                f"Another process has written to {self._path} meanwhile. Run the job again."
            )
        self._own_writes.add(staged.write)
        parts = [
            *(part.without(instead_of) for part in base_version.parts),
            *staged.parts,
        ]
        entries = sorted(
            (part.folder, sorted(part.days), sorted(part.replaced))
            for part in parts
            if part.days
        )
        self._files.write_text(
            manifest_path,
            json.dumps({"write": staged.write, "parts": entries}, default=str),
        )
        if len(self._own_writes) > GRACE_WRITES + 1:
            for folder in self._superseded(sorted(self._own_writes)):
                self._files.remove(f"{self._path}/{folder}")
                self._own_writes.discard(folder)
        return staged.row_count

    def _superseded(self, write_ids: Sequence[str]) -> Iterator[str]:
        def find_unreferenced(folder: str) -> Iterator[str]:
            if folder in referenced_folders:
                return
            if not any(other.startswith(f"{folder}/") for other in referenced_folders):
                yield folder
                return
            for name in self._files.names_in(f"{self._path}/{folder}"):
                yield from find_unreferenced(f"{folder}/{name}") if "=" in name else ()

        retained_versions = list(
            islice(self._versions(self._last_number()), GRACE_WRITES + 1)
        )
        referenced_folders = {
            part.folder for version in retained_versions for part in version.parts
        }
        for write_id in write_ids:
            if retained_versions and write_id < retained_versions[-1].write:
                yield from find_unreferenced(write_id)

    def _version_file(self, version_number: int) -> str:
        folder_index, file_index = divmod(version_number, _VERSIONS_PER_FOLDER)
        return f"{self._path}/{_VERSIONS_DIR}/{folder_index:06d}/{file_index:03d}.json"

    def _last_number(self) -> int:
        """Return the latest version number, or 0 if there is none. Numbers are contiguous, so binary search works."""
        folders = self._files.names_in(f"{self._path}/{_VERSIONS_DIR}")
        if not folders:
            return 0
        first_number = int(folders[-1]) * _VERSIONS_PER_FOLDER
        low = max(first_number - 1, 0)
        high = first_number + _VERSIONS_PER_FOLDER
        while (mid := (low + high) // 2) > low:
            low, high = (
                (mid, high)
                if self._files.exists(self._version_file(mid))
                else (low, mid)
            )
        return low

    def _version(self, version_number: int) -> _TableVersion | None:
        if (
            manifest := _read_json(self._files, self._version_file(version_number))
        ) is None:
            return None
        parts = [
            _Part(
                folder,
                DaySet(map(date.fromisoformat, days)),
                DaySet(map(date.fromisoformat, replaced)),
            )
            for folder, days, replaced in manifest["parts"]
        ]
        return _TableVersion(manifest["write"], parts)

    def _versions(self, max_version: int) -> Iterator[_TableVersion]:
        """Iterate over the committed versions up to ``max_version``, newest first."""
        return filter(None, map(self._version, range(max_version, 0, -1)))

    def _current(self) -> _TableVersion:
        return next(self._versions(self._last_number()), _TableVersion())

    def _covers_all(self, period: Days) -> bool:
        return period == ALL_TIME or self._table.dated_by is None

    def _among(self, days: DaySet, period: Days) -> DaySet:
        return (
            days
            if self._covers_all(period)
            else DaySet(day for day in days if day in period)
        )

    def _holding(self, version: _TableVersion, period: Days) -> list[_Part]:
        return [part for part in version.parts if self._among(part.days, period)]

    def _inside(self, rows: DataFrame, period: Days) -> DataFrame:
        return (
            rows
            if self._covers_all(period)
            else rows.filter(self._table.dated_in(period))
        )

    def _scans(self, parts: Sequence[_Part]) -> list[tuple[list[str], str]]:
        """Group directories into scans, each with a predicate that excludes its superseded days."""
        folder_groups = defaultdict(list)
        for part in parts:
            folder_groups[part.replaced].append(part.folder)
        return [
            (folders, f"NOT {self._table.dated_in(days)}" if days else "true")
            for days, folders in folder_groups.items()
        ]

    def _rows(self, version: _TableVersion, period: Days = ALL_TIME) -> DataFrame:
        reader = self._spark.read.schema(self._table.schema)
        scans = [
            reader.parquet(*(f"{self._path}/{folder}" for folder in folders)).filter(
                condition
            )
            for folders, condition in self._scans(self._holding(version, period))
        ]
        return (
            self._inside(union_by_name(scans), period)
            if scans
            else self._spark.sql(self._no_rows())
        )

    def _no_rows(self) -> str:
        null_cols = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self._table.schema
        )
        return f"SELECT {', '.join(null_cols)} LIMIT 0"


def _read_json(fs: HadoopFileSystem, path: str) -> list | dict | None:
    """Parse a small JSON file. Return ``None`` if it is missing or was only partially written."""
    if fs.exists(path):
        with suppress(json.JSONDecodeError):
            return json.loads(fs.read_text(path))
    return None


class Store:
    """A root directory that holds one subdirectory per table, streaming checkpoints and fitted models."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike) -> None:
        self.spark = spark
        self.root = os.fspath(root).rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)
        self._tables: dict[str, StoredTable] = {}

    def __getitem__(self, table: Table) -> StoredTable:
        stored_table = StoredTable(
            self.spark, self._files, f"{self.root}/{table.name}", table, self._databases
        )
        return self._tables.setdefault(table.name, stored_table)

    def register(self, database: str, tables: Sequence[Table] = ALL_TABLES) -> None:
        """Register the tables in the session's catalog as ``<database>.<table>``.

        Each is a view of the current snapshot. The store records the database, and every later write
        atomically refreshes its table's view.
        """
        if not database.isidentifier():
            raise ValueError(f"{database!r} is not the name of a database.")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        self._files.make(f"{self.root}/{_DATABASES_DIR}/{database}")
        for table in tables:
            self[table].show_in(database)

    def _databases(self) -> list[str]:
        return list(
            filter(
                self.spark.catalog.databaseExists,
                self._files.names_in(f"{self.root}/{_DATABASES_DIR}"),
            )
        )

    def create_views(self) -> None:
        """Create a temporary view of each table's current snapshot for use with ``spark.sql``."""
        for table in ALL_TABLES:
            self[table].read().createOrReplaceTempView(table.name)

    def progress_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. It is stored with the tables because the two must stay in sync."""
        return f"{self.root}/progress/{stream_name}"

    def has_progress(self, stream_name: str) -> bool:
        """Return whether the stream's checkpoint shows that it has started a batch in this store."""
        return self._files.has_entries(f"{self.progress_folder(stream_name)}/offsets")

    def new_model_folder(self, model_name: str) -> str:
        """Return the path for a model's next version. Versions are numbered, and earlier ones are retained."""
        model_dir = f"{self.root}/models/{model_name}"
        versions = [
            int(name) for name in self._files.names_in(model_dir) if name.isdigit()
        ]
        return f"{model_dir}/{max(versions, default=0) + 1:06d}"

    def save_parameters(self, model_name: str, parameters: object) -> None:
        """Save a small dataclass of fitted model parameters as JSON."""
        self._files.write_text(
            f"{self.new_model_folder(model_name)}/parameters.json",
            json.dumps(asdict(parameters)),
        )

    def load_parameters[Model](
        self, model_name: str, model_class: type[Model]
    ) -> Model:
        """Load the latest model parameters saved by ``save_parameters``."""
        model_dir = f"{self.root}/models/{model_name}"
        for version in reversed(self._files.names_in(model_dir)):
            if (
                parameters := _read_json(
                    self._files, f"{model_dir}/{version}/parameters.json"
                )
            ) is not None:
                return model_class(**parameters)
        raise FileNotFoundError(
            f"The model {model_name} has not been fitted in {self.root}."
        )


type Target = Store | str | os.PathLike | None


def open_store(spark: SparkSession, store: Target = None) -> Store:
    """Resolve a store or path to a ``Store``. ``None`` creates one in the session's shared scratch directory."""
    if isinstance(store, Store):
        return store
    return Store(spark, new_scratch_path(spark, "store") if store is None else store)
