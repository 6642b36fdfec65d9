"""Tests for the command-line interface."""

import pytest

from hazecast.cli import build_parser, discover_commands, main
from tests.compare import read_csv_parts


def test_every_command_has_help(capsys):
    parser = build_parser()
    assert all(name in parser.format_help() for name in discover_commands())
    for name in discover_commands():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out


def test_job_accepts_input_folders_pollutants_and_years(spark, rough_csv, tmp_path):
    input_folders = [
        f"{rough_csv}/daily_pollutant files",
        f"{rough_csv}/daily_weather files",
    ]
    options = ["--pollutants", "44201", "--years", "2015", "2016", "--single-file"]
    main(
        ["state_features", *input_folders, "--output", str(tmp_path / "out"), *options]
    )
    (csv_rows,) = read_csv_parts(tmp_path / "out")
    assert (tmp_path / "out" / "parameter=44201").is_dir()
    assert {row["year"] for row in csv_rows} == {"2015", "2016"}


def test_report_is_written_as_csv(spark, rough, tmp_path):
    main(
        [
            "worst_forecast_counties",
            rough,
            "--places",
            "1",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert {row["place"] for part in read_csv_parts(tmp_path) for row in part} == {"1"}


def test_query_result_is_printed_to_stdout(spark, rough, capsys):
    query = (
        "SELECT am_temp FROM features WHERE state_code = :state AND parameter = :code"
    )
    main(
        [
            "stage_sql",
            rough,
            "--query",
            query,
            "--arguments",
            "state=70",
            'code="44201"',
        ]
    )
    assert "|3.5 " in capsys.readouterr().out
