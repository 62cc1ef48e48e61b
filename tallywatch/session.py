"""Build the Spark session, ship code to its executors and run independent jobs concurrently."""

import uuid
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results. They mitigate data skew, reduce planning time and display timestamps in UTC.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_PACKAGE = Path(__file__).resolve().parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("tallywatch")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors, once per SparkContext, so that they do not need it installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    archive_path = (
        Path(SparkFiles.getRootDirectory()) / f"{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    )
    with zipfile.ZipFile(archive_path, "x") as archive:
        for source_file in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(_PACKAGE.parent).as_posix(),
                source_file.read_bytes(),
            )
    spark.sparkContext.addPyFile(str(archive_path))
    _shipped_contexts.add(spark.sparkContext)


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on all items concurrently, so that one job's straggler tasks do not leave the cluster idle.

    Results are returned in input order. If a job fails, its exception is raised after all jobs have finished.
    """
    items = list(items)
    if len(items) <= 1:
        return list(map(job, items))
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
