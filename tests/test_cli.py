"""Tests for the CLI, including end-to-end runs from raw inputs."""

import signal
from pathlib import Path

import pytest

from pacegate import cli
from pacegate.plans.catalog import get_all_jobs
from tests.results import assert_matches_reference_sql, list_data_files


@pytest.fixture(autouse=True)
def test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    monkeypatch.setattr(signal, "signal", lambda *_: None)


def parse_args(*args):
    return vars(cli.build_parser().parse_args(args))


def test_options_are_parsed_by_type():
    options = parse_args(
        "stream_detect_violations", "in", "--every", "2.5", "--batches", "3", "--echo"
    )
    assert (
        options.items()
        >= {"every": 2.5, "batches": 3, "echo": True, "broker": None}.items()
    )
    assert (
        parse_args("violations_for_hour", "in", "--day", "d", "--hour", "none")["hour"]
        is None
    )
    assert (
        parse_args("violations_at_camera", "in", "--camera-id", "7")["camera_id"] == 7
    )
    with pytest.raises(SystemExit):
        parse_args("backfill_daily_records", "in", "--method", "guess")


@pytest.mark.parametrize(
    "job", ["expire_old_records", "violation_by_id", "predict_hotspots"]
)
def test_required_options_do_not_default_to_example_values(job, capsys):
    with pytest.raises(SystemExit):
        parse_args(job, "in")
    assert "arguments are required" in capsys.readouterr().err


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    usage = cli.build_parser().format_help()
    assert [
        name
        for name in get_all_jobs()
        if f"`{name}`" not in readme or name not in usage
    ] == []


def test_result_is_printed_when_not_saved(odd, capsys):
    assert cli.main(["camera_segments", odd]) == 0
    assert "min_legal_seconds" in capsys.readouterr().out


def test_end_to_end_restart_preserves_stored_data(spark, odd, output, tmp_path):
    command = ["run_enforcement_end_to_end", odd, "--output", output, "--batches", "1"]
    command += ["--progress", str(tmp_path / "progress")]
    assert cli.main([*command, "--until", "2024-02-23T00:00:00"]) == 0
    historic_files = {
        file for file in list_data_files(output, "violation_docs") if "=2020-" in file
    }

    assert cli.main([*command, "--save", str(tmp_path / "result")]) == 0

    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_reference_sql("run_enforcement_end_to_end", result_df, odd)
    assert historic_files and historic_files <= list_data_files(
        output, "violation_docs"
    )
    assert (
        get_all_jobs()["violations_with_owner"](spark, output)
        .filter("is_registered")
        .count()
        > 0
    )


def test_failed_stage_returns_failure_exit_code(tmp_path, caplog):
    assert cli.main(["run_enforcement_end_to_end", str(tmp_path)]) == cli.EXIT_FAILURE
    assert "run_enforcement_end_to_end failed" in caplog.text
