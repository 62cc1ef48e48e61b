"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tallywatch.defaults import RUN_TIME_VARIABLE, default_run_time
from tallywatch.plans import (
    alert_history,
    alert_log,
    baselines,
    cold_start,
    cycle,
    dashboards,
    detection,
    dimensions,
    estimates,
    housekeeping,
    investigations,
    learning,
    marts,
    publishing,
    quality,
    summaries,
)
from tallywatch.scratch import scratch_removed_after
from tallywatch.session import build_session
from tallywatch.sources.database import Database, DatabaseSources
from tallywatch.streaming import jobs as streaming_jobs

_JOB_MODULES = (
    cycle,
    marts,
    dimensions,
    detection,
    baselines,
    cold_start,
    alert_history,
    alert_log,
    investigations,
    summaries,
    dashboards,
    estimates,
    learning,
    quality,
    publishing,
    housekeeping,
    streaming_jobs,
)

_HELP = {
    "source": "a folder of <table>.parquet, catalog:<database>, or a JSON file that describes the live databases",
    "store": "the folder of the kept tables; where it may be left out, nothing is kept without it",
    "run_time": f"the ISO time to report for, in UTC unless it names a zone (default: {RUN_TIME_VARIABLE} or now)",
    "rules": "a JSON file of alert rules",
    "database": "a JSON file that describes the mart database",
}


def discover_jobs() -> dict[str, Callable]:
    """Map command names to jobs: public functions in the job modules whose first parameter is ``spark``."""
    return {
        name.replace("_", "-"): job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(job).parameters)) == "spark"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallywatch", description="Reporting marts and anomaly detection."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--shown-rows",
            type=int,
            default=20,
            help="how many rows to show (default: 20)",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single job. If a cycle has a failed step, output its report and then raise."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    num_rows = options.pop("shown_rows")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallywatch").setLevel(logging.INFO)

    spark = build_session()
    if options.get("source", "").endswith(".json"):
        options["source"] = _load_database_sources(spark, options["source"])
    with scratch_removed_after(spark):
        match job(spark, **options):
            case DataFrame() as result_df:
                _show_or_write(result_df, output_path, num_rows)
            case cycle.CycleReport() as report:
                _show_or_write(
                    report.to_frame(spark),
                    output_path,
                    max(num_rows, len(report.steps)),
                )
                report.raise_if_failed()
            case list() as lines:
                sys.stdout.writelines(f"{line}\n" for line in lines)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = (get_args(parameter.annotation) or (parameter.annotation,))[0]
    converters = {
        int: int,
        float: float,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        Database: lambda path: Database(**_read_settings(path)),
    }
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if param_type is bool
        else {"type": converters.get(param_type, str)}
    )
    required = parameter.default is parameter.empty and parameter.name != "run_time"
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=(
            default_run_time() if parameter.name == "run_time" else argparse.SUPPRESS
        ),
        help=_HELP.get(
            parameter.name, None if required else f"(default: {parameter.default})"
        ),
        **kwargs,
    )


def _read_settings(path: str) -> dict:
    """Load a JSON config file, expanding ``$NAME`` environment variables so secrets can stay out of the file."""

    def expand_env_vars(entries: dict) -> dict:
        return {
            key: os.path.expandvars(value) if isinstance(value, str) else value
            for key, value in entries.items()
        }

    return json.loads(
        Path(path).read_text(encoding="utf-8"), object_hook=expand_env_vars
    )


def _load_database_sources(spark: SparkSession, path: str) -> DatabaseSources:
    config = _read_settings(path)
    facts_db = Database(**config["facts"])
    registries_db = Database(**config["registries"])
    return DatabaseSources(spark, facts_db, registries_db, config.get("table_names"))


def _show_or_write(df: DataFrame, output_path: str | None, num_rows: int) -> None:
    if output_path is None:
        df.show(num_rows, truncate=80)
    else:
        df.write.parquet(output_path)
