"""Tests for the command-line interface."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest

from tallywatch import cli
from tallywatch.defaults import RUN_TIME_VARIABLE
from tests.builders import days_ending_on, write_source_files, transaction
from tests.comparing import collect_tuples


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for arguments in [[], *([name] for name in cli.discover_jobs())]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*arguments, "--help"])
        assert "usage: tallywatch" in capsys.readouterr().out


def test_options_are_typed_and_run_time_defaults_to_now(monkeypatch):
    monkeypatch.delenv(RUN_TIME_VARIABLE)
    options = cli.build_parser().parse_args(
        ["rolling-anomalies", "--source", "raw", "--first-date", "2026-03-01"]
    )
    assert options.first_date == date(2026, 3, 1)
    assert abs(datetime.now(UTC) - options.run_time) < timedelta(minutes=1)


def test_database_settings_read_secrets_from_environment(tmp_path, monkeypatch):
    # The URL and password are dummy test values.
    monkeypatch.setenv("MART_PASSWORD", 'with "quotes"')
    settings_path = tmp_path / "mart.json"
    settings = {
        "url": "jdbc:postgresql://db.invalid/marts",
        "options": {"password": "$MART_PASSWORD"},
    }
    settings_path.write_text(json.dumps(settings))
    options = cli.build_parser().parse_args(
        ["publish-tables", "--store", "kept", "--database", str(settings_path)]
    )
    assert options.database.options == {"password": 'with "quotes"'}


def test_end_to_end_from_raw_rows_to_alert(spark, inbox, store, tmp_path, capsys):
    amounts = dict(
        zip(days_ending_on("2024-02-14", 7), [8, 12, 8, 12, 8, 12, 13], strict=True)
    )
    source = write_source_files(
        inbox,
        bank_transactions=[
            transaction(day, amount=amount) for day, amount in amounts.items()
        ],
    )
    cli.main(["backfill", "--source", source, "--store", store.root])
    assert "daily_turnover" in capsys.readouterr().out

    output_path = str(tmp_path / "alerts")
    cli.main(
        [
            "detect",
            "--store",
            store.root,
            "--run-time",
            "2024-02-15",
            "--threshold",
            "1.5",
            "--output",
            output_path,
        ]
    )
    assert collect_tuples(
        spark.read.parquet(output_path), "metric_name", "deviation_sigma"
    ) == [("inflow_sum", 1.5)]

    cli.main(["compact-table", "--store", store.root, "--table", "daily_turnover"])
    cli.main(["superseded-folders", "--store", store.root])
    assert capsys.readouterr().out == ""
    cli.main(
        [
            "read-table",
            "--store",
            store.root,
            "--table",
            "daily_turnover",
            "--first-date",
            "2024-02-14",
        ]
    )
    assert capsys.readouterr().out.count("2024-02-") == 1

    store.create_views()
    assert spark.sql("SELECT sum(inflow_sum) FROM monthly_turnover").first()[0] == sum(
        amounts.values()
    )


@pytest.mark.usefixtures("spark")
def test_cycle_with_failed_steps_prints_report_and_raises(store, tmp_path, capsys):
    with pytest.raises(RuntimeError, match="Step turnover failed"):
        cli.main(
            [
                "run-cycle",
                "--source",
                str(tmp_path / "missing"),
                "--store",
                store.root,
                "--no-sync-dimensions",
            ]
        )
    assert "friction_detector" in capsys.readouterr().out
